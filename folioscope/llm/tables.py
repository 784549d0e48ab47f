"""Intermediate tables in the cluster's shared folder, and rows numbered in a global order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.session import stored

# An explicit broadcast is used only for id sets up to this many rows (16 bytes each).
BROADCAST_ROWS = 1_000_000


def sized(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be broadcast in a join if it has few enough rows."""
    return F.broadcast(ids) if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else ids


def only_ids(df: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``ids``, or with "left_anti" the others."""
    return df.join(sized(ids), column, how)


def numbered(df: DataFrame, keys: list[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: each row's place, from 0, in the global order of ``keys``.

    Rows are range-partitioned and sorted, so no task holds more than its
    range; only one count per partition is added up centrally.
    """
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_range", F.shiftright("_row", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    local = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    # One row per partition of the sort: small however many rows there are.
    return rows.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + local).drop(
        "_range", "_row", "_start")
