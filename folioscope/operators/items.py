"""Item-level parts reconciliation: sales against purchases per ``(folio, descripcion)``.

Every operator here derives from one aggregation, :func:`item_sides`, which
sums each side and records which sides are present.  Matching then becomes a
filter on the flags instead of an anti or full outer join, so the whole
reconciliation costs one scan and one shuffle and never fans lines out.
An item whose folio or name is NULL matches nothing, because the ledger
compares keys with plain equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.functions.labels import is_part_purchase, is_part_sale

KEY = ["folio", "descripcion"]


def _null_key() -> Column:
    return F.col("folio").isNull() | F.col("descripcion").isNull()


def item_sides(core: DataFrame) -> DataFrame:
    """One row per ``(folio, descripcion)`` among part lines, with both sides summed.

    ``venta_ref`` and ``costo_ref`` are NULL when that side is absent or all
    its amounts are NULL; ``sold`` and ``bought`` say whether the side exists,
    so an item with NULL amounts still counts as present.
    """
    sale, buy = is_part_sale(), is_part_purchase()
    return (
        core.filter(sale | buy)
        .groupBy(*KEY)
        .agg(
            F.sum(F.when(sale, F.col("monto"))).alias("venta_ref"),
            F.sum(F.when(buy, F.col("monto"))).alias("costo_ref"),
            F.bool_or(sale).alias("sold"),
            F.bool_or(buy).alias("bought"),
        )
    )


def part_sales_by_item(core: DataFrame) -> DataFrame:
    """Parts revenue per order and item, ``venta_ref``."""
    sale = is_part_sale()
    return core.filter(sale).groupBy(*KEY).agg(F.sum("monto").alias("venta_ref"))


def part_costs_by_item(core: DataFrame) -> DataFrame:
    """Parts purchase cost per order and item, ``costo_ref``."""
    buy = is_part_purchase()
    return core.filter(buy).groupBy(*KEY).agg(F.sum("monto").alias("costo_ref"))


def unmatched_sold() -> Column:
    """Flag of an item sold with no purchase under equal, non-NULL keys."""
    return F.col("sold") & (_null_key() | ~F.col("bought"))


def unmatched_bought() -> Column:
    """Flag of an item bought with no sale under equal, non-NULL keys."""
    return F.col("bought") & (_null_key() | ~F.col("sold"))


def sold_not_purchased(core: DataFrame) -> DataFrame:
    """Items sold as parts on an order with no matching part purchase."""
    return item_sides(core).filter(unmatched_sold()).select(*KEY, "venta_ref")


def purchased_not_sold(core: DataFrame) -> DataFrame:
    """Items bought as parts for an order with no matching part sale."""
    return item_sides(core).filter(unmatched_bought()).select(*KEY, "costo_ref")


def item_reconciliation(core: DataFrame) -> DataFrame:
    """Each item's revenue paired with its cost, one-sided items kept.

    Items with non-NULL keys give one row with both sides.  An item with a
    NULL folio or name cannot match, so it gives one row per side present.
    """
    null = F.lit(None).cast("decimal(28,2)")
    both = F.struct(F.col("venta_ref"), F.col("costo_ref"), F.col("sold"), F.col("bought"))
    sold_only = F.struct(F.col("venta_ref"), null.alias("costo_ref"), F.lit(True).alias("sold"),
                         F.lit(False).alias("bought"))
    bought_only = F.struct(null.alias("venta_ref"), F.col("costo_ref"), F.lit(False).alias("sold"),
                           F.lit(True).alias("bought"))
    rows = F.when(
        _null_key(),
        F.filter(
            F.array(F.when(F.col("sold"), sold_only), F.when(F.col("bought"), bought_only)),
            lambda r: r.isNotNull(),
        ),
    ).otherwise(F.array(both))
    return item_sides(core).select(*KEY, F.inline(rows))


def reconcile_parts(core: DataFrame) -> DataFrame:
    """Same as :func:`item_reconciliation`: each item's revenue and cost, one-sided items kept."""
    return item_reconciliation(core)


def count_sold_not_purchased(core: DataFrame) -> DataFrame:
    """Per order, the number of distinct items sold without a matching purchase; zero orders absent."""
    return (item_sides(core).filter(unmatched_sold()).groupBy("folio")
            .agg(F.count(F.lit(1)).alias("piezas_sin_compra")))


def count_purchased_not_sold(core: DataFrame) -> DataFrame:
    """Per order, the number of distinct items bought without a matching sale; zero orders absent."""
    return (item_sides(core).filter(unmatched_bought()).groupBy("folio")
            .agg(F.count(F.lit(1)).alias("piezas_sin_venta")))


def count_unmatched(sides: DataFrame) -> DataFrame:
    """Per folio, the number of unmatched sold and bought items (zero counts kept)."""
    return sides.groupBy("folio").agg(
        F.count_if(unmatched_sold()).alias("piezas_sin_compra"),
        F.count_if(unmatched_bought()).alias("piezas_sin_venta"),
    )


def unmatched_item_counts(core: DataFrame) -> DataFrame:
    """Per order, distinct items sold without purchase and purchased without sale.

    Orders with neither are absent; the NULL folio is an ordinary group here.
    """
    return count_unmatched(item_sides(core)).filter(
        (F.col("piezas_sin_compra") > 0) | (F.col("piezas_sin_venta") > 0)
    )


# Reference SQL (DuckDB dialect) over a ``ledger_core`` table, written with
# joins and NOT EXISTS rather than side flags.  Tests compare the jobs with it.
_SALES = """SELECT folio, descripcion, sum(monto) AS venta_ref FROM ledger_core
  WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'VENTA' GROUP BY folio, descripcion"""
_BUYS = """SELECT folio, descripcion, sum(monto) AS costo_ref FROM ledger_core
  WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'COMPRA' GROUP BY folio, descripcion"""

PART_SALES_BY_ITEM_SQL = _SALES
PART_COSTS_BY_ITEM_SQL = _BUYS
SOLD_NOT_PURCHASED_SQL = f"""
WITH s AS ({_SALES}), b AS ({_BUYS})
SELECT s.* FROM s WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.folio = s.folio AND b.descripcion = s.descripcion)
"""
PURCHASED_NOT_SOLD_SQL = f"""
WITH s AS ({_SALES}), b AS ({_BUYS})
SELECT b.* FROM b WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE b.folio = s.folio AND b.descripcion = s.descripcion)
"""
ITEM_RECONCILIATION_SQL = f"""
WITH s AS (SELECT *, true AS present FROM ({_SALES})),
     b AS (SELECT *, true AS present FROM ({_BUYS}))
SELECT coalesce(s.folio, b.folio) AS folio, coalesce(s.descripcion, b.descripcion) AS descripcion,
       s.venta_ref, b.costo_ref, coalesce(s.present, false) AS sold, coalesce(b.present, false) AS bought
FROM s FULL JOIN b ON s.folio = b.folio AND s.descripcion = b.descripcion
"""
UNMATCHED_ITEM_COUNTS_SQL = f"""
WITH s AS ({_SALES}), b AS ({_BUYS}),
only_s AS (SELECT folio, 1 AS a, 0 AS z FROM s WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.folio = s.folio AND b.descripcion = s.descripcion)),
only_b AS (SELECT folio, 0 AS a, 1 AS z FROM b WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE b.folio = s.folio AND b.descripcion = s.descripcion))
SELECT folio, CAST(sum(a) AS BIGINT) AS piezas_sin_compra, CAST(sum(z) AS BIGINT) AS piezas_sin_venta
FROM (SELECT * FROM only_s UNION ALL SELECT * FROM only_b) GROUP BY folio
"""
