"""Name normalisation for matching spellings.

Spark has no Unicode decomposition function, so the key is computed in an
Arrow-batched pandas UDF.  Callers apply it after aggregating to distinct
values, so Python sees each spelling once per group rather than once per line.
The UDF is built inside a function so its code travels with the task: Python
workers do not need this package installed.
"""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _name_key_udf():
    def keys(names: pd.Series) -> pd.Series:
        import unicodedata

        def one(value):
            decomposed = unicodedata.normalize("NFD", value)
            stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
            return " ".join(stripped.lower().split())

        return names.map(one, na_action="ignore")

    return F.pandas_udf(keys, StringType())


def _without_marks_udf():
    def plain(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(value):
            return "".join(ch for ch in unicodedata.normalize("NFD", value) if not unicodedata.category(ch).startswith("M"))

        return values.map(one, na_action="ignore")

    return F.pandas_udf(plain, StringType())


def without_marks(col) -> Column:
    """NFD-decomposed text without combining marks, so ``REFACCIÓN`` becomes ``REFACCION``."""
    return _without_marks_udf()(F.col(col) if isinstance(col, str) else col)


def tidy_spaces(col) -> Column:
    """Outer Unicode white space removed, inner stretches of it as one space, and NULL if nothing is left."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")), F.lit(""))


def name_key(col) -> Column:
    """NFD-decompose, drop combining marks, lower-case, strip, collapse inner whitespace."""
    return _name_key_udf()(F.col(col) if isinstance(col, str) else col)
