"""What the worksheet said at earlier times: versions of its rows, and figures restated month by month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.config import LEDGER_COLUMNS
from folioscope.functions.labels import is_billed
from folioscope.operators.cleaning import type_in_place
from folioscope.session import stored
from folioscope.sources.sheets import map_headers

VERSION_COLUMNS = ["fila", "version", "export_id", "valid_from", "valid_to", "changed", *LEDGER_COLUMNS]


def merge_row_history(history: DataFrame | None, exports: DataFrame) -> DataFrame:
    """Add worksheet exports to the history of the worksheet's rows.

    A version of a row lasts from the first export that holds its text to the next
    one in which any ledger column differs; ``changed`` names these columns.
    Exports come in the order of ``exported_at``, then ``export_id``, one at a time
    or many at once.  Copies, and exports added before, change nothing.  Only rows
    that ``exports`` hold are worked out anew.
    """
    new = map_headers(exports, keep=("fila", "export_id", "exported_at")).withColumnRenamed("exported_at", "valid_from")
    new = new.dropDuplicates(["export_id", "fila"])
    if history is not None:
        new = stored(new, "export-rows")
        rows = new.select("fila").distinct()
        untouched = history.join(rows, "fila", "left_anti")
        known = history.join(rows, "fila", "left_semi").select(*new.columns)
        # An export that began a version may come again.
        new = known.unionByName(new.join(known.select("export_id", "fila"), ["export_id", "fila"], "left_anti"))
    in_time = Window.partitionBy("fila").orderBy("valid_from", "export_id")  # as many rows as exports at most
    differs = lambda c: ~F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in sorted(LEDGER_COLUMNS)]))
    compared = new.withColumn("_before", F.lag(F.struct(*LEDGER_COLUMNS)).over(in_time)).withColumn(
        "changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    begun = compared.filter(F.col("_before").isNull() | (F.size("changed") > 0))
    versions = begun.withColumns({"version": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
    versions = versions.select(*VERSION_COLUMNS)
    return versions if history is None else untouched.select(*VERSION_COLUMNS).unionByName(versions)


def monthly_changes(exports: DataFrame) -> DataFrame:
    """What each month's exports changed in the worksheet: ``as_of``, ``sign`` and the typed ledger columns.

    A row's text at the end of a month counts with ``sign`` 1 in the first month it
    is so, and with -1 in the month that replaces it.  So all changes up to a
    month add up to the worksheet as it stood then.
    """
    rows = map_headers(exports, keep=("fila", "export_id", "exported_at"))
    as_of = F.trunc("exported_at", "month").alias("as_of")
    latest = rows.groupBy("fila", as_of).agg(F.max(F.struct("exported_at", "export_id", *LEDGER_COLUMNS)).alias("row"))
    months = Window.partitionBy("fila").orderBy("as_of")  # one row for each calendar month at most
    signed = lambda sign, row: F.struct(F.lit(sign).alias("sign"), row.alias("row"))
    both = F.array(signed(1, F.col("row")), signed(-1, F.lag("row").over(months)))
    return type_in_place(latest.select("as_of", both.alias("both")).select("as_of", F.inline("both")).filter(
        "row is not null").select("as_of", "sign", *[f"row.{c}" for c in LEDGER_COLUMNS]))


def with_quiet_months(changes: DataFrame, exports: DataFrame, key: str) -> DataFrame:
    """``changes`` with a row for every month of exports from a key's first one on; figures are NULL in added ones."""
    months = [r[0] for r in exports.select(F.trunc("exported_at", "month")).distinct().collect()]  # calendar months
    later: Column = F.filter(F.array(*[F.lit(m) for m in sorted(months)]).cast("array<date>"), lambda m: m >= F.col("first"))
    every = changes.groupBy(key).agg(F.min("as_of").alias("first")).select(key, F.explode(later).alias("as_of"))
    return every.join(changes, [key, "as_of"], "left")


def revenue_restatements(exports: DataFrame) -> DataFrame:
    """Each month's billed revenue as it stood at the end of every later month, and what had changed since the one before.

    Lines without a date count in no month; amounts that are NULL add nothing.
    """
    billed = monthly_changes(exports).filter(is_billed() & F.col("fecha").isNotNull())
    amount = F.coalesce("monto", F.lit(0)) * F.col("sign")
    changes = billed.groupBy(F.trunc("fecha", "month").alias("month"), "as_of").agg(
        F.sum("sign").alias("lines"), F.sum(amount).cast("decimal(38,2)").alias("change"))
    upto = Window.partitionBy("month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce("change", F.lit(0)).cast("decimal(38,2)")
    return with_quiet_months(stored(changes, "revenue-changes"), exports, "month").select(
        "as_of", "month", F.coalesce(F.sum("lines").over(upto), F.lit(0)).alias("lines"),
        F.sum(change).over(upto).cast("decimal(38,2)").alias("revenue"), change.alias("change"))
