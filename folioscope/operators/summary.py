"""The per-order profitability and parts-reconciliation summary.

One row per folio with revenue, cost, labor payout, profit, margin and the
number of unmatched part names on each side.  Money and reconciliation come
from two hash aggregations -- per ``(folio, descripcion)``, summing each side
and flagging which sides exist, then per folio -- that read only the label,
item and amount columns.  Dates and names come from one aggregation per
folio over the other columns.  Every aggregation combines map-side, so a
folio holding a large share of all lines costs one partial row per task, and
the two per-folio results are both hash-partitioned by folio, so joining them
needs no further shuffle.  The join uses plain equality, which is what gives
the NULL folio its attributes and dates but all-zero measures.

Reports that select a few columns take the same summary by another plan: money
is summed per folio together with dates and names, and only the counts of
unmatched part names group by item.  Spark leaves that grouping and its join out
when nobody selects the counts.  For whole rows the first plan stays better, as
it sorts narrower rows to find the greatest names.

The definition is Spark SQL text so it can serve both as a DataFrame
transformation and as the stored ``mart`` view that recomputes from the core
table on every read.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.config import LABOR, LABOR_RATE, PART, PURCHASE, SALE
from folioscope.sources.layers import publish_view

_ORDERS_BY_ITEM = """
WITH lines AS (
  SELECT folio, descripcion, monto,
         coalesce(upper(concepto) = '{part}' AND upper(movimiento) = '{sale}', false)     AS part_sale,
         coalesce(upper(concepto) = '{part}' AND upper(movimiento) = '{purchase}', false) AS part_purchase,
         coalesce(upper(concepto) = '{labor}' AND upper(movimiento) = '{sale}', false)    AS labor_sale
  FROM {{core}}
),
items AS (
  SELECT folio, descripcion,
         sum(CASE WHEN part_sale THEN monto END)     AS v,
         sum(CASE WHEN part_purchase THEN monto END) AS c,
         sum(CASE WHEN labor_sale THEN monto END)    AS l,
         bool_or(part_sale)     AS sold,
         bool_or(part_purchase) AS bought
  FROM lines
  GROUP BY folio, descripcion
),
measures AS (
  SELECT folio,
         CAST(coalesce(sum(v), 0) AS decimal(28,2)) AS v,
         CAST(coalesce(sum(c), 0) AS decimal(28,2)) AS c,
         CAST(coalesce(sum(l), 0) AS decimal(28,2)) AS l,
         count_if(sold AND (descripcion IS NULL OR NOT bought)) AS piezas_ref_sin_compra,
         count_if(bought AND (descripcion IS NULL OR NOT sold)) AS piezas_ref_sin_venta
  FROM items
  GROUP BY folio
),
meta AS (
  SELECT folio,
         max(cliente) AS cliente, max(vehiculo) AS vehiculo, max(mecanico) AS mecanico,
         min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin
  FROM {{core}}
  GROUP BY folio
),
orders AS (
  SELECT meta.*,
         coalesce(m.v, CAST(0 AS decimal(28,2))) AS v,
         coalesce(m.c, CAST(0 AS decimal(28,2))) AS c,
         coalesce(m.l, CAST(0 AS decimal(28,2))) AS l,
         coalesce(m.piezas_ref_sin_compra, 0) AS piezas_ref_sin_compra,
         coalesce(m.piezas_ref_sin_venta, 0) AS piezas_ref_sin_venta
  FROM meta LEFT JOIN measures m ON meta.folio = m.folio
)
"""

_ORDERS_FOR_FEW_COLUMNS = """
WITH lines AS (
  SELECT folio, descripcion, monto, cliente, vehiculo, mecanico, fecha,
         CASE WHEN folio IS NULL THEN NULL
              WHEN upper(concepto) = '{part}' AND upper(movimiento) = '{sale}' THEN 'sold'
              WHEN upper(concepto) = '{part}' AND upper(movimiento) = '{purchase}' THEN 'bought'
              WHEN upper(concepto) = '{labor}' AND upper(movimiento) = '{sale}' THEN 'labor' END AS kind
  FROM {{core}}
),
totals AS (
  SELECT folio,
         max(cliente) AS cliente, max(vehiculo) AS vehiculo, max(mecanico) AS mecanico,
         min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin,
         CAST(coalesce(sum(CASE WHEN kind = 'sold' THEN monto END), 0) AS decimal(28,2))   AS v,
         CAST(coalesce(sum(CASE WHEN kind = 'bought' THEN monto END), 0) AS decimal(28,2)) AS c,
         CAST(coalesce(sum(CASE WHEN kind = 'labor' THEN monto END), 0) AS decimal(28,2))  AS l
  FROM lines
  GROUP BY folio
),
items AS (
  SELECT folio, descripcion, bool_or(kind = 'sold') AS sold, bool_or(kind = 'bought') AS bought
  FROM lines
  WHERE kind IN ('sold', 'bought')
  GROUP BY folio, descripcion
),
unmatched AS (
  SELECT folio,
         count_if(sold AND (descripcion IS NULL OR NOT bought)) AS piezas_ref_sin_compra,
         count_if(bought AND (descripcion IS NULL OR NOT sold)) AS piezas_ref_sin_venta
  FROM items
  GROUP BY folio
),
orders AS (
  SELECT totals.*,
         coalesce(u.piezas_ref_sin_compra, 0) AS piezas_ref_sin_compra,
         coalesce(u.piezas_ref_sin_venta, 0) AS piezas_ref_sin_venta
  FROM totals LEFT JOIN unmatched u ON totals.folio = u.folio
)
"""

_COLUMNS = """
SELECT folio, cliente, vehiculo, mecanico, fecha_inicio, fecha_fin,{billed}
       CAST(v AS decimal(38,2))                         AS venta_refacciones,
       CAST(c AS decimal(38,2))                         AS costo_refacciones,
       CAST(v - c AS decimal(38,2))                     AS utilidad_refacciones,
       CAST(l AS decimal(38,2))                         AS venta_mano_obra,
       CAST(l * {rate} AS decimal(38,4))                AS pago_mecanico,
       CAST(l * {keep} AS decimal(38,4))                AS utilidad_mano_obra,
       CAST(v + l AS decimal(38,2))                     AS total_venta,
       CAST(c + l * {rate} AS decimal(38,4))            AS total_costos,
       CAST(v - c + l * {keep} AS decimal(38,4))        AS utilidad_total,
       CASE WHEN v + l > 0
            THEN CAST(v - c + l * {keep} AS double) / CAST(v + l AS double)
            ELSE CAST(0 AS double) END                  AS pct_utilidad,
       piezas_ref_sin_compra,
       piezas_ref_sin_venta
FROM orders
{order}
"""

_BILLED_COLUMN = "\n       CAST(v + l AS decimal(38,2))                     AS total_cobrado_cliente,"
_ORDER = "ORDER BY fecha_inicio ASC NULLS LAST, folio ASC NULLS LAST"


def summary_sql(rate: Decimal = LABOR_RATE, billed: bool = False, sort: bool = True, few_columns: bool = False) -> str:
    """The summary as Spark SQL over a relation named ``{core}``.

    ``rate`` is the mechanic's share of labor revenue.  ``billed`` adds
    ``total_cobrado_cliente`` (parts plus labor sales) after ``fecha_fin``.
    ``few_columns`` gives the same rows by the plan for reports that select few of them.
    """
    rate = Decimal(rate)
    return ((_ORDERS_FOR_FEW_COLUMNS if few_columns else _ORDERS_BY_ITEM) + _COLUMNS).format(
        part=PART, sale=SALE, purchase=PURCHASE, labor=LABOR,
        rate=f"CAST({rate} AS decimal(10,6))", keep=f"CAST({Decimal(1) - rate} AS decimal(10,6))",
        billed=_BILLED_COLUMN if billed else "",
        order=_ORDER if sort else "",
    )


def order_summary(core: DataFrame, rate: Decimal = LABOR_RATE, sort: bool = True, few_columns: bool = False) -> DataFrame:
    """One summary row per folio of the typed ledger, by start date then folio.

    NULL folios form one row whose measures are all 0.  Labels match after
    upper-casing only; item names match exactly; a NULL item name never
    matches and counts once on each side it appears on.  Callers that go on with
    a few of the columns set ``few_columns``, which changes the plan but no row.
    """
    return core.sparkSession.sql(summary_sql(rate, sort=sort, few_columns=few_columns), core=core)


def order_summary_billed(core: DataFrame, rate: Decimal = LABOR_RATE) -> DataFrame:
    """The summary with ``total_cobrado_cliente`` as its seventh column."""
    return core.sparkSession.sql(summary_sql(rate, billed=True), core=core)


def publish_summary_view(spark: SparkSession, core_table: str, view: str,
                         rate: Decimal = LABOR_RATE) -> DataFrame:
    """Store ``view`` as a catalog view that recomputes the summary from ``core_table`` on read."""
    return publish_view(spark, view, summary_sql(rate).replace("{core}", core_table))


def item_totals(core: DataFrame) -> DataFrame:
    """Per ``(folio, descripcion)``: side sums, side flags, date range and name maxima.

    Every column is a mergeable aggregate (sum, or, min, max), so totals of
    separate batches of lines combine into the totals of all lines.  Lines of
    a NULL folio carry no money or flags, matching the summary's rule that
    the NULL folio's measures are all 0.
    """
    known = F.col("folio").isNotNull()
    up_con, up_mov = F.upper("concepto"), F.upper("movimiento")
    sale = F.coalesce(known & (up_con == PART) & (up_mov == SALE), F.lit(False))
    buy = F.coalesce(known & (up_con == PART) & (up_mov == PURCHASE), F.lit(False))
    labor = F.coalesce(known & (up_con == LABOR) & (up_mov == SALE), F.lit(False))
    return core.groupBy("folio", "descripcion").agg(
        F.sum(F.when(sale, F.col("monto"))).alias("v"),
        F.sum(F.when(buy, F.col("monto"))).alias("c"),
        F.sum(F.when(labor, F.col("monto"))).alias("l"),
        F.bool_or(sale).alias("sold"),
        F.bool_or(buy).alias("bought"),
        F.min("fecha").alias("fecha_inicio"),
        F.max("fecha").alias("fecha_fin"),
        F.max("cliente").alias("cliente"),
        F.max("vehiculo").alias("vehiculo"),
        F.max("mecanico").alias("mecanico"),
    )


def merge_item_totals(totals: DataFrame) -> DataFrame:
    """One row per ``(folio, descripcion)`` from :func:`item_totals` of several batches of lines."""
    merge = {"v": F.sum, "c": F.sum, "l": F.sum, "sold": F.bool_or, "bought": F.bool_or, "fecha_inicio": F.min}
    rest = [c for c in totals.columns if c not in ("folio", "descripcion")]
    return totals.groupBy("folio", "descripcion").agg(*[merge.get(c, F.max)(c).alias(c) for c in rest])


_FROM_ITEMS_TEMPLATE = """
WITH orders AS (
  SELECT folio,
         max(cliente) AS cliente, max(vehiculo) AS vehiculo, max(mecanico) AS mecanico,
         min(fecha_inicio) AS fecha_inicio, max(fecha_fin) AS fecha_fin,
         CAST(coalesce(sum(v), 0) AS decimal(28,2)) AS v,
         CAST(coalesce(sum(c), 0) AS decimal(28,2)) AS c,
         CAST(coalesce(sum(l), 0) AS decimal(28,2)) AS l,
         count_if(sold AND (descripcion IS NULL OR NOT bought)) AS piezas_ref_sin_compra,
         count_if(bought AND (descripcion IS NULL OR NOT sold)) AS piezas_ref_sin_venta
  FROM {items}
  GROUP BY folio
)
"""


def summary_from_items(items: DataFrame, rate: Decimal = LABOR_RATE) -> DataFrame:
    """The order summary (unsorted) from :func:`item_totals` rows of whole orders."""
    body = summary_sql(rate, sort=False)
    final_select = body[body.index("SELECT folio, cliente, vehiculo, mecanico, fecha_inicio, fecha_fin,"):]
    return items.sparkSession.sql(_FROM_ITEMS_TEMPLATE + final_select, items=items)
