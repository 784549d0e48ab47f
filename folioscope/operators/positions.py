"""Exact positions of rows within groups, without putting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY x)`` sends every row of
a group to one task, so a group holding a large share of the data becomes
the bottleneck.  Here rows are range-partitioned on ``(g, x)``, which splits
a large group across partitions; each partition numbers its slice locally and
adds the sizes of the same group's slices in earlier partitions.  The
offsets table has at most one row per (partition, group) slice.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, group_cols, order_cols, name: str = "pos",
              partitions: int | None = None, count: str | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group in ``order_cols`` order.

    ``order_cols`` should make the order total (add tie-breakers); rows that
    tie get distinct consecutive positions.  Groups may contain NULL keys.
    With ``count``, a column that tells how many equal rows a row stands for, the
    position is that of the last of them.  Values that repeat often should come
    in this way: range partitioning cannot split equal rows.
    The range-partitioned input is checkpointed so partition numbers stay
    fixed if a task is recomputed.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = [F.asc_nulls_first(c) for c in group_cols + order_cols]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges; merged partitions still cover contiguous ranges in order.
    spread = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (
        spread
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    slice_cols = ["_pid", *group_cols]
    rows = F.col(count) if count else F.lit(1)
    in_slice = Window.partitionBy(*slice_cols).orderBy(*[F.asc_nulls_first(c) for c in order_cols])
    local = ranged.withColumn("_local", F.sum(rows).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    sizes = ranged.groupBy(*slice_cols).agg(F.sum(rows).alias("_size"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window
    earlier = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    cond = [local[c].eqNullSafe(offsets[c]) for c in slice_cols]
    return (
        local.join(offsets, cond, "inner")
        .select(local["*"], offsets["_offset"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_offset")
    )


def lower_medians(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """The smallest ``value`` of each group that at least half of its values don't exceed.

    Equal values are counted first, and large groups are spread over many tasks.
    Groups with a NULL key and NULL values are not expected.  Without ``group_cols``
    there is one row, or none for an empty table.
    """
    counts = df.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))
    upto = positions(counts, group_cols, [value], "_upto", count="_n")
    half = upto.groupBy(*group_cols).agg((F.max("_upto") / 2).alias("_half"))
    reached = upto.join(half, group_cols) if group_cols else upto.join(F.broadcast(half), F.col("_upto") >= F.col("_half"))
    return reached.filter("_upto >= _half").groupBy(*group_cols).agg(F.min(value).alias(value)).filter(F.col(value).isNotNull())
