"""Deal rows into shards along a Hilbert curve through their metadata.

Rows with similar metadata land in the same shard, in the same stretch of it, so
a filter on any of the dimensions can skip most files and row groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.llm.hilbert import hilbert_index
from folioscope.llm.tables import numbered
from folioscope.operators.positions import positions

BITS = 5
CELLS = 1 << BITS


def _cell(rows: DataFrame, column: str) -> Column:
    """The cell of a text dimension, as a number from 0.  Whole values count, and equal ones share a cell."""
    counts = rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranked = positions(counts, [], ["value"], "upto", count="rows")
    n = rows.agg(F.count(column)).first()[0]
    passed = lambda upto: F.least(F.lit(CELLS - 1), F.floor(upto * CELLS / max(1, n)))
    # A value is a cut as often as the share of rows up to it passes a multiple of 1 / CELLS.
    cuts = ranked.select("value", (passed(F.col("upto")) - passed(F.col("upto") - F.col("rows"))).alias("times"))
    cell = F.lit(0.0)
    for value, times in cuts.filter("times > 0").collect():
        cell += F.when(F.col(column) >= F.lit(value), float(times)).otherwise(0.0)
    return cell


def hilbert_shards(rows: DataFrame, dimensions: list[str], keys: list[str], shards: int) -> DataFrame:
    """Add ``curve``, ``shard`` (from 0) and ``slot`` (place in the shard, from 0).

    Each of ``dimensions`` is cut into equally full cells, and rows are sorted by
    the curve through the cells, then by ``keys``, which should tell rows apart.
    Shards are runs of that order whose sizes differ by one row at most.  NULLs
    have a cell at the low end.  Repeated rows stand side by side.  Columns of the
    new names are replaced.
    """
    rows = rows.drop("curve", "shard", "slot")
    texts = {d for d in dimensions if rows.schema[d].dataType.simpleString() == "string"}
    numbers = [_cell(rows, d) if d in texts else F.col(d).cast("double") for d in dimensions]
    shares, measured = [i / CELLS for i in range(1, CELLS)], [d for d in dimensions if d not in texts]
    n, *cuts = rows.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col(d).cast("double"), shares) for d in measured]).first()
    bounds = [range(1, CELLS) if d in texts else cuts[measured.index(d)] for d in dimensions]

    @F.arrow_udf("long")
    def place(points: pa.Array) -> pa.Array:
        values = points.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(points), len(bounds))
        cells = [np.searchsorted(b or [], np.nan_to_num(v, nan=-np.inf), "right") for b, v in zip(bounds, values.T)]
        return pa.array(hilbert_index(np.stack(cells, axis=1), BITS))

    order = numbered(rows.withColumn("curve", place(F.array(*numbers))), ["curve", *keys], "_place")
    shard = F.expr(f"_place * {shards} div {max(1, n)}")
    return order.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.expr(f"_place - (shard * {n}L + {shards - 1}) div {shards}")).drop("_place")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder for each shard, its rows in order, so that file statistics are narrow."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
