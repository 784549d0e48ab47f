"""Movement and concept label tests.

Labels only count after upper-casing: accents, inner and trailing spaces all
matter, and NULL never matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from folioscope.config import LABOR, PART, PURCHASE, SALE


def label_is(col: str, value: str) -> Column:
    """``upper(col) = value``, with NULL treated as no match."""
    return F.coalesce(F.upper(F.col(col)) == F.lit(value), F.lit(False))


def is_line(concept: str, movement: str) -> Column:
    """Lines whose upper-cased concepto and movimiento equal the given labels."""
    return label_is("concepto", concept) & label_is("movimiento", movement)


def filter_lines(core, concept: str, movement: str):
    """Lines of ``core`` whose upper-cased concept and movement equal the given labels."""
    return core.filter(is_line(concept, movement))


def is_part_sale() -> Column:
    return is_line(PART, SALE)


def is_part_purchase() -> Column:
    return is_line(PART, PURCHASE)


def is_labor_sale() -> Column:
    return is_line(LABOR, SALE)


def is_billed() -> Column:
    """Lines billed to the customer: a part or labor sale."""
    return label_is("movimiento", SALE) & (label_is("concepto", PART) | label_is("concepto", LABOR))
