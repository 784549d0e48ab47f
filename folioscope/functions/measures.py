"""Money measures that several reports share."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double when ``den > 0``, else 0 (also for negative revenue)."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))
