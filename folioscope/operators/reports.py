"""Business reports over the order summary and the ledger.

Reports that describe orders start from the unsorted order summary, so the
summary's aggregation is computed once per report and its final sort is
skipped, as are the parts whose columns the report does not select.  Windows
are only partitioned by keys whose groups are bounded by the calendar or the
workforce (months, years, mechanics, a customer's months); ordering that could
concentrate a large group uses
:func:`folioscope.operators.positions.positions` instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.labels import is_billed, is_labor_sale, is_part_purchase, is_part_sale
from folioscope.functions.measures import guarded_ratio
from folioscope.operators.items import item_sides, unmatched_bought, unmatched_sold
from folioscope.operators.positions import positions
from folioscope.operators.summary import order_summary

MONEY = "decimal(38,2)"
MONEY4 = "decimal(38,4)"


def _orders(core: DataFrame) -> DataFrame:
    return order_summary(core, sort=False, few_columns=True)


def _month(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def monthly_profit(core: DataFrame) -> DataFrame:
    """Orders, revenue, cost, profit and margin per month in which orders started."""
    return (
        _orders(core)
        .groupBy(_month("fecha_inicio").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_venta").cast(MONEY).alias("total_venta"),
            F.sum("total_costos").cast(MONEY4).alias("total_costos"),
            F.sum("utilidad_total").cast(MONEY4).alias("utilidad_total"),
        )
        .withColumn("margin", guarded_ratio(F.col("utilidad_total"), F.col("total_venta")))
    )


def mechanic_payouts(core: DataFrame) -> DataFrame:
    """Labor billed and mechanic payout per mechanic and month of order completion."""
    return (
        _orders(core)
        .groupBy("mecanico", _month("fecha_fin").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("venta_mano_obra").cast(MONEY).alias("venta_mano_obra"),
            F.sum("pago_mecanico").cast(MONEY4).alias("pago_mecanico"),
        )
    )


def customer_value(core: DataFrame) -> DataFrame:
    """Lifetime orders, revenue, profit, margin and first and last visit per customer name."""
    return (
        _orders(core)
        .groupBy("cliente")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("fecha_inicio").alias("first_visit"),
            F.max("fecha_fin").alias("last_visit"),
            F.sum("total_venta").cast(MONEY).alias("total_venta"),
            F.sum("utilidad_total").cast(MONEY4).alias("utilidad_total"),
        )
        .withColumn("margin", guarded_ratio(F.col("utilidad_total"), F.col("total_venta")))
    )


def vehicle_profit(core: DataFrame) -> DataFrame:
    """Orders, revenue, labor revenue, profit and margin per vehicle description."""
    return (
        _orders(core)
        .groupBy("vehiculo")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_venta").cast(MONEY).alias("total_venta"),
            F.sum("venta_mano_obra").cast(MONEY).alias("venta_mano_obra"),
            F.sum("utilidad_total").cast(MONEY4).alias("utilidad_total"),
        )
        .withColumn("margin", guarded_ratio(F.col("utilidad_total"), F.col("total_venta")))
    )


def negative_margin_orders(core: DataFrame) -> DataFrame:
    """Orders whose total profit is below zero."""
    return (
        _orders(core)
        .filter(F.col("utilidad_total") < 0)
        .select("folio", "cliente", "mecanico", "fecha_inicio", "total_venta", "total_costos", "utilidad_total")
    )


def _top(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank; each task keeps only its own top ``k``."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_items_by_margin(core: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` part names with the largest parts margin across all orders."""
    sale, buy = is_part_sale(), is_part_purchase()
    per_order = (
        core.filter(F.col("descripcion").isNotNull() & (sale | buy))
        .groupBy("descripcion", "folio")
        .agg(
            F.sum(F.when(sale, F.col("monto"))).alias("v"),
            F.sum(F.when(buy, F.col("monto"))).alias("c"),
            F.bool_or(sale).alias("sold"),
        )
    )
    items = per_order.groupBy("descripcion").agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast(MONEY).alias("venta"),
        F.coalesce(F.sum("c"), F.lit(0)).cast(MONEY).alias("costo"),
        F.count_if(F.col("sold") & F.col("folio").isNotNull()).alias("orders"),
    ).withColumn("margen", (F.col("venta") - F.col("costo")).cast(MONEY))
    return _top(items, k, [F.desc("margen"), F.asc("descripcion")]).select(
        "rank", "descripcion", "venta", "costo", "margen", "orders"
    )


def top_customers(core: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total billed revenue."""
    customers = (
        _orders(core)
        .filter(F.col("cliente").isNotNull())
        .groupBy("cliente")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_venta").cast(MONEY).alias("total_venta"))
    )
    return _top(customers, k, [F.desc("total_venta"), F.asc("cliente")]).select(
        "rank", "cliente", "orders", "total_venta"
    )


def unreconciled_orders(core: DataFrame) -> DataFrame:
    """Orders with parts sold but never bought or bought but never sold, with the names involved."""
    named = F.col("descripcion").isNotNull()
    return (
        item_sides(core)
        .filter(F.col("folio").isNotNull() & (unmatched_sold() | unmatched_bought()))
        .groupBy("folio")
        .agg(
            F.count_if(unmatched_sold()).alias("piezas_ref_sin_compra"),
            F.count_if(unmatched_bought()).alias("piezas_ref_sin_venta"),
            F.sort_array(F.collect_list(F.when(unmatched_sold() & named, F.col("descripcion")))).alias("sold_only"),
            F.sort_array(F.collect_list(F.when(unmatched_bought() & named, F.col("descripcion")))).alias("bought_only"),
        )
    )


def daily_revenue(core: DataFrame) -> DataFrame:
    """Billed revenue (part and labor sales) per entry date of orders."""
    return (
        core.filter(F.col("fecha").isNotNull() & F.col("folio").isNotNull() & is_billed())
        .groupBy(F.col("fecha").alias("day"))
        .agg(F.coalesce(F.sum("monto"), F.lit(0)).cast(MONEY).alias("revenue"))
    )


def running_daily_revenue(core: DataFrame) -> DataFrame:
    """Billed revenue per entry date with its running total within the calendar year."""
    ytd = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily_revenue(core).withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast(MONEY))


def customer_visit_gaps(core: DataFrame) -> DataFrame:
    """Each customer's orders numbered in time, with the days since the previous visit."""
    visits = _orders(core).filter(
        F.col("folio").isNotNull() & F.col("cliente").isNotNull() & F.col("fecha_inicio").isNotNull()
    ).select("folio", "cliente", "fecha_inicio")
    numbered = positions(visits, ["cliente"], ["fecha_inicio", "folio"], name="visit_number")
    previous = numbered.select(
        "cliente", (F.col("visit_number") + 1).alias("visit_number"), F.col("fecha_inicio").alias("prev")
    )
    return (
        numbered.join(previous, ["cliente", "visit_number"], "left")
        .select("folio", "cliente", "fecha_inicio", F.col("visit_number").cast("int").alias("visit_number"),
                F.datediff("fecha_inicio", "prev").alias("days_since_previous"))
    )


def purchase_to_sale_lag(core: DataFrame) -> DataFrame:
    """Days from an item's first purchase to its first sale on the same order."""
    sale, buy = is_part_sale(), is_part_purchase()
    return (
        core.filter(F.col("folio").isNotNull() & F.col("descripcion").isNotNull()
                    & F.col("fecha").isNotNull() & (sale | buy))
        .groupBy("folio", "descripcion")
        .agg(F.min(F.when(buy, F.col("fecha"))).alias("first_purchase"),
             F.min(F.when(sale, F.col("fecha"))).alias("first_sale"))
        .filter(F.col("first_purchase").isNotNull() & F.col("first_sale").isNotNull())
        .withColumn("lag_days", F.datediff("first_sale", "first_purchase"))
    )


def customer_cohorts(core: DataFrame) -> DataFrame:
    """Customers of each first-visit month who return in each later month.

    Orders are first reduced to distinct (customer, month) pairs, so the
    per-customer window holds at most one row per calendar month.
    """
    months = (
        _orders(core)
        .filter(F.col("cliente").isNotNull() & F.col("fecha_inicio").isNotNull())
        .select("cliente", _month("fecha_inicio").alias("month"))
        .distinct()
    )
    with_cohort = months.withColumn("cohort", F.min("month").over(Window.partitionBy("cliente")))
    active = with_cohort.groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"))
    sizes = active.filter(F.col("months_since") == 0).select("cohort", F.col("customers").alias("cohort_size"))
    return active.join(sizes, "cohort").withColumn(
        "retention", F.col("customers").cast("double") / F.col("cohort_size").cast("double")
    )


def _rank_counts(df: DataFrame, col: str) -> DataFrame:
    """Per distinct value of ``col``: rows with a strictly smaller and strictly greater value."""
    total = df.count()
    ranked = positions(df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")), [], [col], count="_n")
    return ranked.select(
        col, (F.col("pos") - F.col("_n")).alias(f"{col}_below"), (F.lit(total) - F.col("pos")).alias(f"{col}_above"))


def rfm_scores(core: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every customer.

    A score is ``1 + floor(5 * k / n)`` where ``k`` counts customers strictly
    worse on that measure, so equal values always share a score.
    """
    orders = (_orders(core).filter(F.col("cliente").isNotNull() & F.col("fecha_inicio").isNotNull())
              .select("cliente", "fecha_inicio", "total_venta").checkpoint(eager=True))
    ref = orders.agg(F.max("fecha_inicio")).first()[0]
    customers = orders.groupBy("cliente").agg(
        F.datediff(F.lit(ref), F.max("fecha_inicio")).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total_venta").cast(MONEY).alias("monetary"),
    ).checkpoint(eager=True)
    n = customers.count()

    def score(worse: Column) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * worse / F.lit(n))).cast("int")

    out = customers
    for col in ("recency_days", "frequency", "monetary"):
        out = out.join(_rank_counts(customers, col), col)
    return out.select(
        "cliente", "recency_days", "frequency", "monetary",
        score(F.col("recency_days_above")).alias("r_score"),
        score(F.col("frequency_below")).alias("f_score"),
        score(F.col("monetary_below")).alias("m_score"),
    )


def mechanic_monthly_rank(core: DataFrame) -> DataFrame:
    """Mechanics ranked within each month by the labor revenue of the orders they completed."""
    monthly = (
        _orders(core)
        .filter(F.col("mecanico").isNotNull() & F.col("fecha_fin").isNotNull())
        .groupBy(_month("fecha_fin").alias("month"), "mecanico")
        .agg(F.sum("venta_mano_obra").cast(MONEY).alias("venta_mano_obra"))
    )
    by_month = Window.partitionBy("month").orderBy(F.desc("venta_mano_obra"))
    return monthly.withColumn("rank", F.rank().over(by_month).cast("int"))


def order_duration_percentiles(core: DataFrame) -> DataFrame:
    """Median, 90th percentile, maximum and mean order duration in days, per month of start.

    Durations are whole days, so each month is reduced to a histogram of
    distinct durations before the cumulative window runs over it.
    """
    durations = (
        _orders(core)
        .filter(F.col("fecha_inicio").isNotNull() & F.col("fecha_fin").isNotNull())
        .select(_month("fecha_inicio").alias("month"),
                F.datediff("fecha_fin", "fecha_inicio").alias("d"))
    )
    hist = durations.groupBy("month", "d").agg(F.count(F.lit(1)).alias("k"))
    upto = Window.partitionBy("month").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("month")
    cum = hist.withColumn("cum", F.sum("k").over(upto)).withColumn("n", F.sum("k").over(whole))
    return cum.groupBy("month").agg(
        F.first("n").alias("orders"),
        F.min(F.when(F.col("cum") * 2 >= F.col("n"), F.col("d"))).alias("p50"),
        F.min(F.when(F.col("cum") * 10 >= F.col("n") * 9, F.col("d"))).alias("p90"),
        F.max("d").alias("max_days"),
        (F.sum(F.col("d") * F.col("k")) / F.sum("k")).cast("double").alias("mean_days"),
    )


def revenue_rollup(core: DataFrame) -> DataFrame:
    """Billed revenue by day with month, year and grand subtotals."""
    lines = core.filter(F.col("fecha").isNotNull() & is_billed()).select(
        F.year("fecha").alias("year"), F.month("fecha").alias("month"), F.col("fecha").alias("day"), "monto"
    )
    level = (
        F.when(F.grouping_id() == 0, "day").when(F.grouping_id() == 1, "month")
        .when(F.grouping_id() == 3, "year").otherwise("all")
    )
    return lines.rollup("year", "month", "day").agg(
        level.alias("level"),
        F.coalesce(F.sum("monto"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    ).select("level", "year", "month", "day", "revenue", "lines")


def open_orders_by_day(core: DataFrame) -> DataFrame:
    """How many orders each mechanic had open on each day.

    Orders become +1 / -1 change points, summed per (mechanic, day); a running
    sum per mechanic (at most one row per calendar day) gives the open count,
    which is then spread over the days until the next change point.  Work
    grows with mechanics times days, not with orders times their durations.
    """
    orders = _orders(core).filter(
        F.col("folio").isNotNull() & F.col("mecanico").isNotNull()
        & F.col("fecha_inicio").isNotNull() & F.col("fecha_fin").isNotNull()
    )
    changes = orders.select("mecanico", F.col("fecha_inicio").alias("day"), F.lit(1).alias("delta")).unionByName(
        orders.select("mecanico", F.date_add("fecha_fin", 1).alias("day"), F.lit(-1).alias("delta"))
    ).groupBy("mecanico", "day").agg(F.sum("delta").alias("delta"))
    per_mechanic = Window.partitionBy("mecanico").orderBy("day")
    steps = changes.withColumns({
        "open_orders": F.sum("delta").over(per_mechanic.rowsBetween(Window.unboundedPreceding, 0)),
        "next_day": F.lead("day").over(per_mechanic),
    }).filter(F.col("open_orders") > 0)
    return steps.select(
        "mecanico",
        F.explode(F.sequence(F.col("day"), F.date_sub("next_day", 1))).alias("day"),
        F.col("open_orders").cast("bigint").alias("open_orders"),
    )


# Reference SQL (DuckDB dialect) over a ``ledger_core`` table.
_BILLED = "upper(movimiento) = 'VENTA' AND upper(concepto) IN ('REFACCION', 'MANO DE OBRA')"

TOP_ITEMS_BY_MARGIN_SQL = """
WITH i AS (
  SELECT descripcion,
    CAST(coalesce(sum(CASE WHEN upper(movimiento) = 'VENTA' THEN monto END), 0) AS DECIMAL(38,2)) AS venta,
    CAST(coalesce(sum(CASE WHEN upper(movimiento) = 'COMPRA' THEN monto END), 0) AS DECIMAL(38,2)) AS costo,
    count(DISTINCT CASE WHEN upper(movimiento) = 'VENTA' THEN folio END) AS orders
  FROM ledger_core
  WHERE descripcion IS NOT NULL AND upper(concepto) = 'REFACCION' AND upper(movimiento) IN ('VENTA', 'COMPRA')
  GROUP BY descripcion)
SELECT CAST(row_number() OVER (ORDER BY venta - costo DESC, descripcion) AS INTEGER) AS rank,
       descripcion, venta, costo, CAST(venta - costo AS DECIMAL(38,2)) AS margen, orders
FROM i ORDER BY rank LIMIT 20
"""
UNRECONCILED_ORDERS_SQL = """
WITH s AS (SELECT DISTINCT folio, descripcion FROM ledger_core
           WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'VENTA'),
b AS (SELECT DISTINCT folio, descripcion FROM ledger_core
      WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'COMPRA'),
x AS (
  SELECT folio, descripcion, 1 AS a, 0 AS z FROM s WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE b.folio = s.folio AND b.descripcion = s.descripcion)
  UNION ALL
  SELECT folio, descripcion, 0, 1 FROM b WHERE NOT EXISTS (
    SELECT 1 FROM s WHERE b.folio = s.folio AND b.descripcion = s.descripcion))
SELECT folio, CAST(sum(a) AS BIGINT) AS piezas_ref_sin_compra, CAST(sum(z) AS BIGINT) AS piezas_ref_sin_venta,
       coalesce(list_sort(list(descripcion) FILTER (WHERE a = 1 AND descripcion IS NOT NULL)), []) AS sold_only,
       coalesce(list_sort(list(descripcion) FILTER (WHERE z = 1 AND descripcion IS NOT NULL)), []) AS bought_only
FROM x WHERE folio IS NOT NULL GROUP BY folio
"""
RUNNING_DAILY_REVENUE_SQL = f"""
WITH d AS (SELECT fecha AS day, CAST(coalesce(sum(monto), 0) AS DECIMAL(38,2)) AS revenue FROM ledger_core
           WHERE fecha IS NOT NULL AND folio IS NOT NULL AND {_BILLED} GROUP BY fecha)
SELECT day, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(day) ORDER BY day) AS DECIMAL(38,2)) AS ytd_revenue
FROM d
"""
PURCHASE_TO_SALE_LAG_SQL = """
WITH s AS (SELECT folio, descripcion, min(fecha) AS first_sale FROM ledger_core
           WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'VENTA' AND fecha IS NOT NULL
           GROUP BY folio, descripcion),
b AS (SELECT folio, descripcion, min(fecha) AS first_purchase FROM ledger_core
      WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'COMPRA' AND fecha IS NOT NULL
      GROUP BY folio, descripcion)
SELECT folio, descripcion, first_purchase, first_sale, CAST(first_sale - first_purchase AS INTEGER) AS lag_days
FROM s JOIN b USING (folio, descripcion)
"""
REVENUE_ROLLUP_SQL = f"""
WITH l AS (SELECT year(fecha) AS year, month(fecha) AS month, fecha AS day, monto FROM ledger_core
           WHERE fecha IS NOT NULL AND {_BILLED})
SELECT CASE grouping(year, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END
         AS level,
       CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, day,
       CAST(coalesce(sum(monto), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
FROM l GROUP BY ROLLUP (year, month, day)
"""


def mechanic_weekly_load(core: DataFrame) -> DataFrame:
    """Per mechanic and week: labor billed, and average and peak open orders, to balance workloads.

    Open orders come from :func:`open_orders_by_day` (an order belongs to its
    greatest mechanic name); labor comes from the order lines each mechanic
    is named on (lines without a folio count nowhere, as in the summary).
    Weeks start on Monday.
    """
    week = F.date_trunc("week", F.col("day")).cast("date")
    load = open_orders_by_day(core).groupBy("mecanico", week.alias("week")).agg(
        (F.sum("open_orders") / F.lit(7.0)).alias("avg_open_orders"),
        F.max("open_orders").alias("peak_open_orders"),
    )
    labor = (
        core.filter(F.col("mecanico").isNotNull() & F.col("fecha").isNotNull() & F.col("folio").isNotNull()
                    & is_labor_sale())
        .groupBy("mecanico", F.date_trunc("week", F.col("fecha")).cast("date").alias("week"))
        .agg(F.coalesce(F.sum("monto"), F.lit(0)).cast(MONEY).alias("labor_revenue"))
    )
    return load.join(labor, ["mecanico", "week"], "full").select(
        "mecanico", "week",
        F.coalesce(F.col("labor_revenue"), F.lit(0).cast(MONEY)).alias("labor_revenue"),
        F.coalesce(F.col("avg_open_orders"), F.lit(0.0)).alias("avg_open_orders"),
        F.coalesce(F.col("peak_open_orders"), F.lit(0)).cast("bigint").alias("peak_open_orders"),
    )
