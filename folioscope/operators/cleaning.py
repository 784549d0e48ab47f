"""Typing the raw all-text ledger, and finding the lines that will not type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.config import LABOR, LEDGER_COLUMNS, PART, PURCHASE, SALE
from folioscope.functions.amounts import clean_amount, is_bad_amount, is_blank
from folioscope.functions.dates import parse_fecha

TEXT_COLUMNS = [c for c in LEDGER_COLUMNS if c not in ("fecha", "monto")]


def type_in_place(df: DataFrame) -> DataFrame:
    """Parse ``fecha`` and ``monto`` of any frame holding them, leaving every other column as is."""
    return df.withColumns({"fecha": parse_fecha("fecha"), "monto": clean_amount("monto")})


def to_core(raw: DataFrame) -> DataFrame:
    """Type the raw ledger: parse ``fecha`` and ``monto``, keep every line and every other cell.

    Nothing is trimmed, case-folded, deduplicated or dropped; cells that do
    not parse become NULL.
    """
    return raw.select(
        parse_fecha("fecha").alias("fecha"),
        *TEXT_COLUMNS,
        clean_amount("monto").alias("monto"),
    )


def invalid_amounts(raw: DataFrame) -> DataFrame:
    """Raw lines whose amount text would abort a validated load, repeats kept."""
    return raw.filter(is_bad_amount("monto")).select(*LEDGER_COLUMNS)


# Quarantine reasons, in the sorted order they are reported.
REASONS = ("bad_amount", "bad_date", "no_folio", "unknown_label")


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Tag every raw line with the sorted reasons it fails, and whether it is quarantined.

    ``bad_amount`` / ``bad_date``: a non-blank cell that types to NULL;
    ``no_folio``: folio NULL or blank; ``unknown_label``: a movement or concept
    that is not one of the known labels after upper-casing (NULL included).
    """
    mov, con = F.upper(F.col("movimiento")), F.upper(F.col("concepto"))
    known = F.coalesce(mov.isin(SALE, PURCHASE) & con.isin(PART, LABOR), F.lit(False))
    checks = {
        "bad_amount": ~is_blank("monto") & clean_amount("monto").isNull(),
        "bad_date": ~is_blank("fecha") & parse_fecha("fecha").isNull(),
        "no_folio": is_blank("folio"),
        "unknown_label": ~known,
    }
    reasons = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS]), lambda r: r.isNotNull()
    )
    return raw.select(*LEDGER_COLUMNS, reasons.alias("reasons")).withColumn(
        "quarantined", F.size("reasons") > 0
    )


def write_quarantine(tagged: DataFrame, path: str) -> tuple[str, str]:
    """Write tagged lines in one pass, split by ``quarantined``.

    Returns the paths of the clean lines (the input of the core ledger) and of
    the quarantine table; both are folders of Parquet files.
    """
    tagged.write.mode("errorifexists").partitionBy("quarantined").parquet(path)
    return f"{path}/quarantined=false", f"{path}/quarantined=true"


# Reference SQL (DuckDB dialect) over a ``ledger_raw`` table.  RE2 has no
# Unicode-aware \s, so outer whitespace is matched as [\s\p{Z}].
_STRIPPED_AMOUNT = r"regexp_replace(replace(replace(monto, '$', ''), ',', ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')"
TYPED_DATE_SQL_EXPR = r"""CASE WHEN regexp_matches(fecha, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN CAST(try_strptime(fecha, '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(fecha, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN CAST(try_strptime(fecha, '%d/%m/%Y') AS DATE) END"""
TYPED_AMOUNT_SQL_EXPR = (
    r"CASE WHEN regexp_matches(" + _STRIPPED_AMOUNT + r", '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    r"THEN TRY_CAST(" + _STRIPPED_AMOUNT + r" AS DECIMAL(18,2)) END"
)
BAD_AMOUNT_SQL_EXPR = (
    r"(monto IS NOT NULL AND regexp_replace(monto, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') <> '' AND NOT regexp_matches("
    + _STRIPPED_AMOUNT
    + r", '^[+-]?(([0-9](_?[0-9])*(\.([0-9](_?[0-9])*)?)?|\.[0-9](_?[0-9])*)([eE][+-]?[0-9](_?[0-9])*)?|(?i:nan|inf|infinity))$'))"
)
BUILD_CORE_LEDGER_SQL = f"""
SELECT {TYPED_DATE_SQL_EXPR} AS fecha, folio, cliente, vehiculo, mecanico, movimiento, concepto, descripcion,
       {TYPED_AMOUNT_SQL_EXPR} AS monto
FROM ledger_raw
"""
INVALID_AMOUNTS_SQL = f"""
SELECT fecha, folio, cliente, vehiculo, mecanico, movimiento, concepto, descripcion, monto
FROM ledger_raw WHERE {BAD_AMOUNT_SQL_EXPR}
"""
_BLANK = r"({c} IS NULL OR regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') = '')"
QUARANTINE_BAD_ROWS_SQL = f"""
WITH t AS (
  SELECT *, list_filter([
    CASE WHEN NOT {_BLANK.format(c='monto')} AND ({TYPED_AMOUNT_SQL_EXPR}) IS NULL THEN 'bad_amount' END,
    CASE WHEN NOT {_BLANK.format(c='fecha')} AND ({TYPED_DATE_SQL_EXPR}) IS NULL THEN 'bad_date' END,
    CASE WHEN {_BLANK.format(c='folio')} THEN 'no_folio' END,
    CASE WHEN coalesce(upper(movimiento) IN ('VENTA', 'COMPRA') AND upper(concepto) IN ('REFACCION', 'MANO DE OBRA'),
                       false) THEN NULL ELSE 'unknown_label' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM ledger_raw)
SELECT fecha, folio, cliente, vehiculo, mecanico, movimiento, concepto, descripcion, monto,
       reasons, len(reasons) > 0 AS quarantined
FROM t
"""
