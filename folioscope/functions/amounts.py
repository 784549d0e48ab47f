"""Amount text: cleaning into decimals and the load-time validity gate.

Both are plain column expressions, so they stay inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope.config import AMOUNT_TYPE

# Leading or trailing Unicode whitespace (tab and no-break space included).
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal literal: sign, digits with an optional point and fraction
# (either side may be empty but not both), optional exponent.
_DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# What a float() call accepts: digits may be separated by single underscores,
# and nan / inf / infinity are spelled in any case.
_DIGITS = r"[0-9](_?[0-9])*"
_FLOAT_LITERAL = (
    r"^[+-]?((" + _DIGITS + r"(\.(" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"([eE][+-]?" + _DIGITS + r")?|(?i:nan|inf|infinity))$"
)


def strip_outer(col: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def amount_text(col) -> Column:
    """Delete every ``$`` and comma, then strip outer whitespace."""
    return strip_outer(F.translate(F.col(col) if isinstance(col, str) else col, "$,", ""))


def clean_amount(col) -> Column:
    """Typed amount of a cell: ``decimal(18,2)`` rounded half up, NULL when it will not parse.

    Blanks, ``nan``, ``inf``, underscores and values beyond ``decimal(18,2)``
    all give NULL.
    """
    text = amount_text(col)
    return F.when(text.rlike(_DECIMAL_LITERAL), text.try_cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)


def clean_amounts(df, col: str = "monto"):
    """``df`` with ``col`` typed by :func:`clean_amount`; blank or unparseable cells become NULL."""
    return df.withColumn(col, clean_amount(col))


def is_blank(col) -> Column:
    """True for NULL or whitespace-only text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_outer(c) == "")


def is_bad_amount(col) -> Column:
    """True when the cell would abort a validated load.

    A cell is bad when it is not blank after stripping, and once every ``$``
    and comma is deleted and it is stripped again it is not a float literal.
    NULL and blank cells are never bad.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        (strip_outer(c) != "") & ~amount_text(c).rlike(_FLOAT_LITERAL), F.lit(False)
    )
