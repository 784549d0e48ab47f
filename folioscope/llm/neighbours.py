"""Nearest neighbours by cosine, found along several shifted Hilbert curves.

Vectors are projected to a few dimensions and sorted along one curve for each
shift.  A query compares with the vectors around its place on every curve.  What
it found so far bounds the rest: runs of the first curve are summed up as balls,
and only balls that may hold something nearer are searched too.  So results are
exact, and the better the curves, the fewer runs are read.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.llm.hilbert import hilbert_index
from folioscope.llm.tables import numbered
from folioscope.session import stored

AXES, BITS = 6, 8
#: Vectors in a run of a curve; a query sees the runs within half a run of it.
RUN = 512
#: Queries and balls that meet in one task.
QUERIES, BALLS = 16_384, 4_096


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # squares of tiny or huge numbers would be 0 or infinite
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows`` for each of ``queries``, as ``query_id, vec_id, score``."""
    out = []
    if len(queries) and len(rows):
        own, theirs, ids = _unit(queries.vector), _unit(rows.vector), rows.id.to_numpy()
        for low in range(0, len(own), 1024):
            for query_id, query, near in zip(queries.id.to_numpy()[low:], own[low:low + 1024], own[low:low + 1024] @ theirs.T):
                near[ids == query_id] = -2
                least = np.partition(near, -k)[-k] if len(near) > k else -1.5
                at = np.flatnonzero(near >= max(least - 1e-12, -1.5))
                # Summed row by row, so that equal vectors have equal scores.
                score = np.clip((theirs[at] * query).sum(axis=1), -1, 1)
                best = np.lexsort((ids[at], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, curves: int = 4, vec_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest cosine to each query row.

    ``is_query`` marks the queries among ``vectors``; all rows but the query's own
    id are candidates.  Ties go to the smaller id.  Rows with a NULL id, and
    vectors that are NULL, empty, zero, of an unusual length, or hold a NULL or
    non-finite component take no part.  Of equal vectors only the smallest ids
    can be among the nearest, so large groups of copies cost no more than small ones.
    Repeated rows count once.  An id with several vectors stands for the one that
    sorts first, and asks if any of its rows does.
    """
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    size = rows.agg(F.mode(F.size("vector"))).first()[0] or 1
    rows = stored(rows.filter(F.size("vector") == size).groupBy("id").agg(
        F.min("vector").alias("vector"), F.max("asks").alias("asks")), "vectors")
    queries = rows.filter("asks").select("id", "vector")
    copies = Window.partitionBy("vector").orderBy("id")
    rows = stored(rows.select("id", "vector").withColumn("copy", F.row_number().over(copies)).filter(
        F.col("copy") <= k + 1).drop("copy"), "distinct-vectors")

    axes = np.random.default_rng(11).normal(size=(size, AXES))

    @F.arrow_udf("array<long>")
    def places(batch: pa.Array) -> pa.Array:
        points = _unit(pd.Series(batch.to_numpy(zero_copy_only=False))) @ axes
        even = 1 / (1 + np.exp(-1.7 * points))  # about evenly spread, as the points are about normal
        keys = [hilbert_index(((even + i / curves) / 2 * (1 << BITS)).astype(int), BITS) for i in range(curves)]
        return pa.array(list(np.stack(keys, axis=1)), pa.list_(pa.int64()))

    # Queries stand on the curves too, as rows of their own.
    both = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
    on_curves = both.select("id", "vector", "asks", F.posexplode(places("vector")).alias("curve", "key"))
    order = stored(numbered(on_curves, ["curve", "key", "id", "asks"], "at").withColumn("run", F.expr(f"at div {RUN}")), "curves")
    around = F.array_distinct(F.array(F.expr(f"(at - {RUN // 2}) div {RUN}"), F.expr(f"(at + {RUN // 2}) div {RUN}")))
    near = order.filter("not asks").select("run", "id", "vector", "asks").unionByName(
        order.filter("asks").select(F.explode(around).alias("run"), "id", "vector", "asks"))
    result = "query_id long, vec_id long, score double"
    found = stored(near.groupBy("run").applyInPandas(
        lambda pdf: _nearest(pdf[pdf.asks], pdf[~pdf.asks], k), result), "near")

    members = order.filter("not asks and curve = 0").select("run", "id", "vector")

    def ball(pdf: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(pdf.vector)
        centre = unit.mean(axis=0)
        centre /= max(np.linalg.norm(centre), 1e-300)
        return pd.DataFrame({"run": [pdf.run.iloc[0]], "centre": [centre], "radius": [np.arccos(np.clip(unit @ centre, -1, 1)).max()]})

    balls = stored(members.groupBy("run").applyInPandas(ball, "run long, centre array<double>, radius double"), "balls")
    worst = found.select("query_id", "vec_id", "score").distinct().groupBy("query_id").agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    slices, parts = (max(1, -(-t.count() // n)) for t, n in ((queries, QUERIES), (balls, BALLS)))
    asking = stored(queries.join(worst, F.col("id") == F.col("query_id"), "left").select(
        "id", "vector", F.coalesce(F.get("scores", F.lit(k - 1)), F.lit(-2.0)).alias("least"),
        F.pmod(F.xxhash64("id"), F.lit(slices)).alias("slice")), "queries")

    def visits(queries: pd.DataFrame, balls: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(balls):
            return pd.DataFrame({"run": [], "slice": [], "id": []})
        angle = np.arccos(np.clip(_unit(queries.vector) @ np.stack(balls.centre.to_numpy()).T, -1, 1))
        reach = np.arccos(np.clip(queries.least.to_numpy(), -1, 1))[:, None] + balls.radius.to_numpy() + 1e-6
        query, run = np.nonzero(angle <= reach)
        return pd.DataFrame({"run": balls.run.to_numpy()[run], "slice": queries["slice"].to_numpy()[query],
                             "id": queries.id.to_numpy()[query]})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    left = asking.withColumn("part", every(parts)).groupBy("slice", "part")
    right = balls.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(parts))).withColumn("slice", every(slices)).groupBy("slice", "part")
    todo = stored(left.cogroup(right).applyInPandas(visits, "run long, slice long, id long"), "visits")
    again = todo.join(asking.select("id", "vector"), "id").groupBy("run", "slice")
    wanted = todo.select("run", F.col("slice").alias("asked")).distinct()
    searched = members.join(wanted, "run").groupBy("run", F.col("asked").alias("slice"))
    more = again.cogroup(searched).applyInPandas(lambda q, r: _nearest(q, r, k), result)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.unionByName(more).dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
