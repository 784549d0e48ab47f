"""One spelling per name, plain labels and tidy folios, so that equal things are written equally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.amounts import clean_amount
from folioscope.functions.dates import read_date
from folioscope.functions.text import tidy_spaces, without_marks
from folioscope.operators.cleaning import TEXT_COLUMNS
from folioscope.session import stored

LABELS = ["movimiento", "concepto"]
NAMES = ["cliente", "vehiculo", "mecanico", "descripcion"]


#: A text on so many lines is common: all its lines together would burden one task.
COMMON = 10_000


def spellings(lines: DataFrame) -> DataFrame:
    """``field, spelling, lines, written`` for every cell text: how often it occurs and how it is written.

    Lines are counted per spelling before anything is shuffled, and Python sees
    each spelling once.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("spelling")) for c in LABELS + NAMES])
    counts = lines.select(F.inline(cells)).filter("spelling is not null").groupBy("field", "spelling").agg(F.count("*").alias("lines"))
    plain = stored(counts.withColumn("plain", without_marks("spelling")), "spellings")
    names = plain.filter(F.col("field").isin(NAMES)).withColumn("name", F.lower("plain"))
    # The smallest of equally frequent spellings comes first.
    usual = names.groupBy("field", "name").agg(F.min(F.struct(-F.col("lines"), "spelling"))["spelling"].alias("written"))
    found = names.join(usual, ["field", "name"]).select("field", "spelling", "lines", "written").unionByName(
        plain.filter(F.col("field").isin(LABELS)).select("field", "spelling", "lines", tidy_spaces(F.upper("plain")).alias("written")))
    return found.filter((F.col("lines") >= COMMON) | ~F.col("spelling").eqNullSafe(F.col("written")))


def normalize_text(ledger: DataFrame) -> DataFrame:
    """The ledger with its text columns normalised, every line kept; ``fecha`` and ``monto`` stay.

    White space is tidied, and blank text becomes NULL.  Labels lose their accents
    and are upper-cased.  Names that differ only in case or accents get the
    spelling that most lines have, or the smallest of equally frequent ones.
    Folios of digits lose leading zeros.  A second pass changes nothing.

    Common texts are few, so they go to all tasks.  Rare ones are joined only to
    lines that no common text has settled; the other lines are dealt evenly.
    """
    lines = ledger.withColumns({c: tidy_spaces(c) for c in TEXT_COLUMNS})
    lines = lines.withColumn("folio", F.regexp_replace("folio", "^0+(?=[0-9]+$)", ""))
    known = stored(spellings(lines), "other-spellings")
    # Stored apart, so that the size of each is known before the lines are joined.
    common = stored(known.filter(F.col("lines") >= COMMON), "common-spellings")
    for c in LABELS + NAMES:
        often = common.filter(F.col("field") == c).select(F.col("spelling").alias(c), F.struct("written").alias("_often"))
        rare = stored(known.filter((F.col("field") == c) & (F.col("lines") < COMMON)).select(
            F.col("spelling").alias("_open"), F.lit(0).cast("long").alias("_deal"), F.struct("written").alias("_seldom")), f"rare-{c}")
        lines = lines.join(often, c, "left").withColumn("_open", F.when(F.col("_often").isNull(), F.col(c)))
        settled = F.xxhash64("fecha", "monto", *TEXT_COLUMNS)
        lines = lines.withColumn("_deal", F.when(F.col("_open").isNull(), settled).otherwise(0)).join(rare, ["_open", "_deal"], "left")
        new = F.coalesce("_often", "_seldom")
        lines = lines.withColumn(c, F.when(new.isNull(), F.col(c)).otherwise(new["written"])).select(ledger.columns)
    return lines


def normalize_ledger(raw: DataFrame) -> DataFrame:
    """The typed and normalised core ledger of a raw one, with dates read in every layout people type."""
    typed = raw.withColumns({"fecha": read_date(tidy_spaces("fecha")), "monto": clean_amount("monto")})
    return normalize_text(typed)
