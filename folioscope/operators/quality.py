"""Data-quality views of the ledger: repeats, label spellings, late lines, gaps, outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import COUNTER_FOLIO, LABOR, LEDGER_COLUMNS, PART, PURCHASE, SALE
from folioscope.functions.labels import is_part_sale, label_is
from folioscope.functions.text import name_key
from folioscope.operators.positions import positions
from folioscope.session import stored


def duplicate_lines(core: DataFrame) -> DataFrame:
    """Lines identical in all nine columns (NULL equal to NULL) that occur at least twice.

    Hashes of the lines are counted first, so that only lines whose hash repeats
    are held in memory whole.
    """
    lines = core.withColumn("_hash", F.xxhash64(*LEDGER_COLUMNS))
    repeated = stored(lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("_hash"), "repeated")
    return (
        lines.join(repeated, "_hash", "left_semi")
        .groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def label_variants(core: DataFrame) -> DataFrame:
    """Every exact spelling of the movement and concept labels, its line count and what it counts as.

    Both columns are unpivoted in one pass, so the ledger is scanned once.
    """
    pairs = F.array(
        F.struct(F.lit("movimiento").alias("field"), F.col("movimiento").alias("value")),
        F.struct(F.lit("concepto").alias("field"), F.col("concepto").alias("value")),
    )
    counts = core.select(F.inline(pairs)).groupBy("field", "value").agg(F.count(F.lit(1)).alias("lines"))
    up = F.upper(F.col("value"))
    counts_as = (
        F.when((F.col("field") == "movimiento") & up.isin(SALE, PURCHASE), up)
        .when((F.col("field") == "concepto") & up.isin(PART, LABOR), up)
    )
    return counts.withColumn("counts_as", counts_as)


def label_cube(core: DataFrame) -> DataFrame:
    """Line counts and amounts for every combination of upper-cased labels, with all subtotals."""
    labelled = core.select(
        F.upper("movimiento").alias("movimiento"), F.upper("concepto").alias("concepto"), "monto"
    )
    return labelled.cube("movimiento", "concepto").agg(
        (F.grouping("movimiento") == 1).alias("all_movimiento"),
        (F.grouping("concepto") == 1).alias("all_concepto"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("monto").cast("decimal(38,2)").alias("amount"),
    ).select("movimiento", "concepto", "all_movimiento", "all_concepto", "lines", "amount")


def item_name_variants(core: DataFrame) -> DataFrame:
    """Part names within an order that differ only in case, accents or spacing.

    The spelling key is computed once per distinct name.
    """
    part_line = label_is("concepto", PART) & (label_is("movimiento", SALE) | label_is("movimiento", PURCHASE))
    spellings = (
        core.filter(part_line & F.col("folio").isNotNull() & F.col("descripcion").isNotNull())
        .groupBy("folio", "descripcion")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    names = stored(spellings.select("descripcion").distinct().withColumn("name_key", name_key("descripcion")), "names")
    return (
        spellings.join(names, "descripcion").groupBy("folio", "name_key")
        .agg(F.sort_array(F.collect_list("descripcion")).alias("spellings"), F.sum("lines").alias("lines"))
        .filter(F.size("spellings") >= 2)
    )


def order_start(core: DataFrame) -> DataFrame:
    """Earliest non-NULL entry date of each non-NULL folio."""
    return (
        core.filter(F.col("folio").isNotNull())
        .groupBy("folio")
        .agg(F.min("fecha").alias("fecha_inicio"))
    )


def late_entries(core: DataFrame, days: int = 30) -> DataFrame:
    """Lines dated more than ``days`` after their order's first date, repeats kept.

    The per-order starts are stored before they are joined back on folio, so
    that adaptive execution can split a hot folio's lines over several tasks.
    """
    lines = core.filter(F.col("folio").isNotNull() & F.col("fecha").isNotNull())
    return (
        lines.join(stored(order_start(core), "order-starts"), "folio")
        .withColumn("days_late", F.datediff("fecha", "fecha_inicio"))
        .filter(F.col("days_late") > days)
        .select("folio", "fecha", "fecha_inicio", "days_late", "movimiento", "concepto", "descripcion", "monto")
    )


def folio_gaps(core: DataFrame) -> DataFrame:
    """Missing numbers between consecutive numeric folios, as ranges.

    Folios of ASCII digits only count, leading zeros allowed.  Each number is
    paired with its successor through exact positions, so no single task has
    to hold the whole sorted sequence.  An end or size beyond the range of bigint
    is NULL, and ranges that start beyond it are left out.
    """
    largest = F.lit("9" * 38).cast("decimal(38,0)")
    numbers = (
        core.select("folio")
        .filter(F.col("folio").rlike("^[0-9]+\\z"))
        .select(F.coalesce(F.col("folio").try_cast("decimal(38,0)"), largest).alias("n"))
        .distinct()
    )
    ranked = positions(numbers, [], ["n"])
    nxt = ranked.select(F.col("n").alias("b"), (F.col("pos") - 1).alias("pos"))
    return (
        ranked.filter(F.col("n") < (1 << 63) - 1).join(nxt, "pos")
        .filter(F.col("b") - F.col("n") > 1)
        .select(
            (F.col("n") + 1).cast("bigint").alias("gap_start"),
            (F.col("b") - 1).try_cast("bigint").alias("gap_end"),
            (F.col("b") - F.col("n") - 1).try_cast("bigint").alias("missing"),
        )
    )


def item_medians(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``group``: the middle value, or the mean of the two middle ones (``low`` and ``high``)."""
    distinct = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_same"))
    counts = values.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = positions(distinct, [group], [value], count="_same").join(counts, group)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    # A value takes the positions after those of the smaller values, up to its own.
    middle = ranked.filter((F.col("pos") >= lo) & (F.col("pos") - F.col("_same") < hi))
    return middle.groupBy(group).agg(
        F.avg(F.col(value).cast("double")).alias("median"), F.first("_n").alias("lines"),
        F.min(value).alias("low"), F.max(value).alias("high"))


def price_outliers(core: DataFrame, factor: int = 10, min_lines: int = 5) -> DataFrame:
    """Part sale lines priced more than ``factor`` times above or below their item's median.

    Only items with at least ``min_lines`` positive-priced sale lines are judged.
    """
    sales = core.filter(is_part_sale() & F.col("descripcion").isNotNull() & (F.col("monto") > 0))
    medians = item_medians(sales, "descripcion", "monto").filter(F.col("lines") >= min_lines)
    medians = stored(medians.select("descripcion", "low", "high", F.col("median").alias("median_monto")), "medians")
    m = F.col("median_monto")
    return (
        sales.join(medians, "descripcion")
        # Twice the median as a decimal: a price of exactly ``factor`` medians must not count.
        .filter((2 * F.col("monto") > factor * (F.col("low") + F.col("high")))
                | (2 * factor * F.col("monto") < F.col("low") + F.col("high")))
        .select("folio", "fecha", "descripcion", "monto", "median_monto",
                (F.col("monto").cast("double") / m).alias("ratio"))
    )


def ledger_folio_overlap(core: DataFrame, raw: DataFrame) -> DataFrame:
    """Which folios appear in the typed ledger, the raw ledger or both, with line counts."""
    tagged = core.select("folio", F.lit(1).alias("c"), F.lit(0).alias("r")).unionByName(
        raw.select("folio", F.lit(0).alias("c"), F.lit(1).alias("r"))
    )
    counts = (
        tagged.filter(F.col("folio").isNotNull())
        .groupBy("folio")
        .agg(F.sum("c").cast("bigint").alias("core_lines"), F.sum("r").cast("bigint").alias("raw_lines"))
    )
    present = (
        F.when((F.col("core_lines") > 0) & (F.col("raw_lines") > 0), "both")
        .when(F.col("core_lines") > 0, "core")
        .otherwise("raw")
    )
    return counts.withColumn("present_in", present)


def counter_sales_daily(core: DataFrame, folio: str = COUNTER_FOLIO) -> DataFrame:
    """Daily parts sold and bought on the counter-sales folio."""
    sale, buy = label_is("movimiento", SALE), label_is("movimiento", PURCHASE)
    money = "decimal(38,2)"
    return (
        core.filter((F.col("folio") == folio) & F.col("fecha").isNotNull() & label_is("concepto", PART))
        .groupBy(F.col("fecha").alias("day"))
        .agg(
            F.coalesce(F.sum(F.when(sale, F.col("monto"))), F.lit(0)).cast(money).alias("sold"),
            F.coalesce(F.sum(F.when(buy, F.col("monto"))), F.lit(0)).cast(money).alias("bought"),
            F.count_if(sale).alias("sale_lines"),
            F.count_if(buy).alias("purchase_lines"),
        )
        .withColumn("margin", (F.col("sold") - F.col("bought")).cast(money))
        .select("day", "sold", "bought", "margin", "sale_lines", "purchase_lines")
    )


# Reference SQL (DuckDB dialect) over ``ledger_core`` / ``ledger_raw`` tables,
# using plain windows where the jobs use skew-safe positions.
DUPLICATE_LINES_SQL = """
SELECT fecha, folio, cliente, vehiculo, mecanico, movimiento, concepto, descripcion, monto,
       count(*) AS copies
FROM ledger_core
GROUP BY fecha, folio, cliente, vehiculo, mecanico, movimiento, concepto, descripcion, monto
HAVING count(*) >= 2
"""
LABEL_VARIANTS_SQL = """
SELECT 'movimiento' AS field, movimiento AS value, count(*) AS lines,
       CASE WHEN upper(movimiento) IN ('VENTA', 'COMPRA') THEN upper(movimiento) END AS counts_as
FROM ledger_core GROUP BY movimiento
UNION ALL
SELECT 'concepto', concepto, count(*),
       CASE WHEN upper(concepto) IN ('REFACCION', 'MANO DE OBRA') THEN upper(concepto) END
FROM ledger_core GROUP BY concepto
"""
LABEL_CUBE_SQL = """
SELECT m AS movimiento, c AS concepto, grouping(m) = 1 AS all_movimiento, grouping(c) = 1 AS all_concepto,
       count(*) AS lines, CAST(sum(monto) AS DECIMAL(38,2)) AS amount
FROM (SELECT upper(movimiento) AS m, upper(concepto) AS c, monto FROM ledger_core)
GROUP BY CUBE (m, c)
"""
ITEM_NAME_VARIANTS_SQL = r"""
WITH p AS (
  SELECT folio, descripcion,
         regexp_replace(regexp_replace(lower(strip_accents(descripcion)), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'),
                        '[\s\p{Z}]+', ' ', 'g') AS name_key
  FROM ledger_core
  WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) IN ('VENTA', 'COMPRA')
    AND folio IS NOT NULL AND descripcion IS NOT NULL)
SELECT folio, name_key, list_sort(list_distinct(list(descripcion))) AS spellings, count(*) AS lines
FROM p GROUP BY folio, name_key HAVING count(DISTINCT descripcion) >= 2
"""
LATE_ENTRIES_SQL = """
WITH s AS (SELECT folio, min(fecha) AS fecha_inicio FROM ledger_core WHERE folio IS NOT NULL GROUP BY folio)
SELECT l.folio, l.fecha, s.fecha_inicio, CAST(l.fecha - s.fecha_inicio AS INTEGER) AS days_late,
       l.movimiento, l.concepto, l.descripcion, l.monto
FROM ledger_core l JOIN s ON l.folio = s.folio
WHERE l.fecha IS NOT NULL AND l.fecha - s.fecha_inicio > 30
"""
FOLIO_GAPS_SQL = """
WITH n AS (SELECT DISTINCT CAST(folio AS DECIMAL(38,0)) AS n FROM ledger_core
           WHERE regexp_matches(folio, '^[0-9]+$')),
s AS (SELECT n, lead(n) OVER (ORDER BY n) AS b FROM n)
SELECT CAST(n + 1 AS BIGINT) AS gap_start, CAST(b - 1 AS BIGINT) AS gap_end, CAST(b - n - 1 AS BIGINT) AS missing
FROM s WHERE b - n > 1
"""
PRICE_OUTLIERS_SQL = """
WITH s AS (SELECT * FROM ledger_core WHERE upper(concepto) = 'REFACCION' AND upper(movimiento) = 'VENTA'
           AND descripcion IS NOT NULL AND monto > 0),
m AS (SELECT descripcion, median(CAST(monto AS DOUBLE)) AS median_monto FROM s
      GROUP BY descripcion HAVING count(*) >= 5)
SELECT s.folio, s.fecha, s.descripcion, s.monto, m.median_monto, CAST(s.monto AS DOUBLE) / m.median_monto AS ratio
FROM s JOIN m USING (descripcion)
WHERE s.monto > m.median_monto * 10 OR s.monto < m.median_monto / 10
"""
LEDGER_FOLIO_OVERLAP_SQL = """
WITH c AS (SELECT folio, count(*) AS n FROM ledger_core WHERE folio IS NOT NULL GROUP BY folio),
r AS (SELECT folio, count(*) AS n FROM ledger_raw WHERE folio IS NOT NULL GROUP BY folio)
SELECT coalesce(c.folio, r.folio) AS folio, coalesce(c.n, 0) AS core_lines, coalesce(r.n, 0) AS raw_lines,
       CASE WHEN c.n IS NOT NULL AND r.n IS NOT NULL THEN 'both' WHEN c.n IS NOT NULL THEN 'core' ELSE 'raw' END
         AS present_in
FROM c FULL JOIN r ON c.folio = r.folio
"""
COUNTER_SALES_DAILY_SQL = """
SELECT fecha AS day,
  CAST(coalesce(sum(CASE WHEN upper(movimiento) = 'VENTA' THEN monto END), 0) AS DECIMAL(38,2)) AS sold,
  CAST(coalesce(sum(CASE WHEN upper(movimiento) = 'COMPRA' THEN monto END), 0) AS DECIMAL(38,2)) AS bought,
  CAST(coalesce(sum(CASE WHEN upper(movimiento) = 'VENTA' THEN monto END), 0)
       - coalesce(sum(CASE WHEN upper(movimiento) = 'COMPRA' THEN monto END), 0) AS DECIMAL(38,2)) AS margin,
  count(*) FILTER (WHERE upper(movimiento) = 'VENTA') AS sale_lines,
  count(*) FILTER (WHERE upper(movimiento) = 'COMPRA') AS purchase_lines
FROM ledger_core
WHERE folio = 'MOSTRADOR' AND fecha IS NOT NULL AND upper(concepto) = 'REFACCION'
GROUP BY fecha
"""
