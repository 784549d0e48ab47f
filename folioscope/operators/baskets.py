"""Parts bought together: frequent pairs of part names on the same service order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import COUNTER_FOLIO
from folioscope.functions.labels import is_part_sale
from folioscope.session import stored


def item_pairs(core: DataFrame, min_orders: int = 20, exclude_folio: str = COUNTER_FOLIO) -> DataFrame:
    """Pairs of part names sold together on at least ``min_orders`` orders, counter sales left out.

    Names sold on fewer orders cannot be in such a pair, so they go before orders
    are paired with themselves.  ``support`` divides by the number of orders with
    a named part; ``confidence_ab`` by those with ``item_a``.
    """
    lines = core.filter(is_part_sale() & (F.col("folio") != exclude_folio) & F.col("descripcion").isNotNull())
    # Stored tables let adaptive execution split very common names and very long orders.
    sold = stored(lines.select("folio", "descripcion").distinct(), "sold")
    orders = sold.agg(F.countDistinct("folio")).first()[0]
    common = sold.groupBy("descripcion").agg(F.count(F.lit(1)).alias("with")).filter(F.col("with") >= min_orders)
    # Pairs are counted by number, which takes far less memory than by name.
    common = stored(common.withColumn("id", F.monotonically_increasing_id()), "common-items")
    sold = stored(sold.join(common, "descripcion").select("folio", "id"), "commonly-sold")
    pairs = sold.withColumnRenamed("id", "x").join(sold.withColumnRenamed("id", "y"), "folio").filter("x < y")
    counted = pairs.groupBy("x", "y").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= min_orders)
    for end in ("x", "y"):
        counted = counted.join(common.select(F.col("id").alias(end), F.struct("descripcion", "with").alias(f"item_{end}")), end)
    a, b = F.least("item_x", "item_y"), F.greatest("item_x", "item_y")
    return counted.select(a["descripcion"].alias("item_a"), b["descripcion"].alias("item_b"), "orders",
                          (F.col("orders") / max(1, orders)).alias("support"), (F.col("orders") / a["with"]).alias("confidence_ab"))


# Reference SQL (DuckDB dialect) over a ``ledger_core`` table, counting pairs
# exactly with a self-join.
ITEM_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT folio, descripcion FROM ledger_core
  WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'VENTA' AND folio IS NOT NULL
    AND folio <> 'MOSTRADOR' AND descripcion IS NOT NULL),
n AS (SELECT count(DISTINCT folio) AS baskets FROM b),
s AS (SELECT descripcion AS item_a, count(*) AS with_a FROM b GROUP BY descripcion),
p AS (SELECT x.descripcion AS item_a, y.descripcion AS item_b, count(*) AS orders
      FROM b x JOIN b y ON x.folio = y.folio AND x.descripcion < y.descripcion
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.item_a, p.item_b, p.orders, p.orders / n.baskets AS support, p.orders / s.with_a AS confidence_ab
FROM p JOIN s USING (item_a), n
"""
