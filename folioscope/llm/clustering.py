"""Centroid clustering of vectors in whole numbers, by Lloyd's rounds with Shallot search.

Each vector remembers its centroid, the second-nearest one, and how far it can
be from the first and must be from all others (Borgelt, "Even Faster Exact
k-Means Clustering", 2020).  Where these bounds no longer decide, the search
starts at the closer of the two remembered centroids and goes through that one's
neighbours from near to far, as long as they lie within a ball that shrinks with
every closer centroid found.  Distances are compared as integers, so results
don't depend on how rows are spread over tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.session import stored

#: Largest component after scaling: squared distances of up to 500 components stay below 2**63.
LARGEST = 1 << 26
#: Bounds are rounded numbers; what they decide must hold by more than this.
SLACK = 1e-9


class Centroids:
    """Whole-number centroids, each with all others from near to far."""

    def __init__(self, points: np.ndarray, before: "Centroids | None" = None):
        self.points = points
        apart = np.sqrt([self._squared(points, p) for p in points])
        np.fill_diagonal(apart, -1)  # each comes first among its own neighbours, before equal ones
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        self.moved = np.zeros(len(points)) if before is None else np.sqrt(self._squared(points, before.points))

    @staticmethod
    def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.square(a - b).sum(axis=1)

    def distance(self, points: np.ndarray, which: np.ndarray) -> np.ndarray:
        """The squared distance of each of ``points`` to centroid ``which``."""
        return self._squared(points, self.points[which])

    def search(self, points: np.ndarray, near: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """The nearest and second-nearest centroid and their squared distances, given two to start from."""
        d1, d2 = self.distance(points, near), self.distance(points, second)
        swap = (d2 < d1) | (d2 == d1) & (second < near)
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
        start, reach, at = near.copy(), np.sqrt(d1), np.arange(len(points))
        for step in range(1, len(self.points)):
            # A centroid nearer than the second is at most this far from the one where the search began.
            ball = (reach[at] + np.sqrt(d2[at])) * (1 + SLACK) + SLACK
            at = at[self.apart[start[at], step] <= ball]
            if not len(at):
                break
            other = self.order[start[at], step]
            d = self.distance(points[at], other)
            first = (d < d1[at]) | (d == d1[at]) & (other < near[at])
            behind = ~first & ((d < d2[at]) | (d == d2[at]) & (other < second[at]))
            second[at] = np.where(first, near[at], np.where(behind, other, second[at]))
            d2[at] = np.where(first, d1[at], np.where(behind, d, d2[at]))
            near[at], d1[at] = np.where(first, other, near[at]), np.where(first, d, d1[at])
        return near, second, d1, d2

    def assign(self, points: np.ndarray, near: np.ndarray, second: np.ndarray, most: np.ndarray,
               least: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each point's nearest centroid now that centroids have moved, with its second-nearest and new bounds.

        ``most`` bounds the distance to ``near`` from above, and ``least`` that to all others from below.
        """
        if len(self.points) > 1:
            furthest = np.argmax(self.moved)
            others = np.full(len(self.points), self.moved[furthest])
            others[furthest] = np.delete(self.moved, furthest).max()
            most, least = most + self.moved[near], least - others[near]
            safe = np.maximum(least, self.apart[near, 1] / 2)
        else:
            safe = np.full(len(points), np.inf)
        open_ = np.flatnonzero(~(most * (1 + SLACK) + SLACK < safe))
        most[open_] = np.sqrt(self.distance(points[open_], near[open_]))
        open_ = open_[~(most[open_] * (1 + SLACK) + SLACK < safe[open_])]
        near[open_], second[open_], d1, d2 = self.search(points[open_], near[open_], second[open_])
        most[open_], least[open_] = np.sqrt(d1), np.sqrt(d2)
        return near, second, most, least


def _assigned(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """``rows`` with their state brought up to date, and the squared ``distance`` to their centroid."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["point"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            state = [batch[c].to_numpy(zero_copy_only=False).copy() for c in ("near", "second", "most", "least")]
            near, second, most, least = centroids.assign(points, *state)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["point"], *map(pa.array, (near, second, most, least, centroids.distance(points, near)))],
                ["id", "point", "near", "second", "most", "least", "distance"])

    kinds = {"near": "long", "second": "long", "most": "double", "least": "double", "distance": "long"}
    schema = rows.select("id", "point", *[F.lit(None).cast(t).alias(c) for c, t in kinds.items()]).schema
    return rows.mapInArrow(assign, schema)


def _means(rows: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    size, points = centroids.points.shape[1], centroids.points.copy()
    sums = rows.groupBy("near").agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("point")[i]) for i in range(size)]).alias("sums"))
    for row in sums.collect():  # one row per centroid
        points[row["near"]] = [s // row["n"] for s in row["sums"]]
    return Centroids(points, centroids)


def cluster_vectors(vectors: DataFrame, size: int = 64, scale: float = 64, clusters: int = 16, rounds: int = 3,
                    seed: int = 1, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every vector, and the final centroids as rows of whole numbers.

    Components count as ``floor(scale * x)``.  The vectors whose ids have the
    smallest SHA-256 of ``<seed>:<id>`` are the first centroids.  Each of
    ``rounds`` assigns all vectors and moves centroids to the mean of theirs,
    then vectors are assigned once more.  Equal distances go to the smaller number.

    Vectors that are NULL, have another ``size``, or hold a NULL or non-finite
    component are left out.  A component beyond 2**26 after scaling is an error,
    as distances would not fit into 64 bits.  Repeated rows count as often as
    they occur, and may give equal first centroids.  Rows with a NULL id are
    assigned, but are not among the first centroids.  Without any row that may be
    one, the result is empty.
    """
    x = F.col("vector")
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector")).filter(
        (F.size(x) == size) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    whole = lambda c: F.when(F.abs(c * scale) <= LARGEST, F.floor(c * scale).cast("int")).otherwise(
        F.raise_error(F.lit(f"a component is beyond {LARGEST} after scaling")).cast("int"))
    rows = rows.select("id", F.transform(x, whole).alias("point"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.filter(F.col("id").isNotNull()).orderBy(drawn, "point").select("point").limit(clusters).collect()
    if not first:
        return rows.limit(0).select(F.col("id").alias(vec_id), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), \
            np.zeros((0, size), np.int64)
    centroids = Centroids(np.array([r["point"] for r in first], np.int64))
    rows = rows.select("*", F.lit(0).cast("long").alias("near"), F.lit(min(1, len(first) - 1)).cast("long").alias("second"),
                       F.lit(float("inf")).alias("most"), F.lit(0.0).alias("least"))
    for _ in range(rounds):
        rows = stored(_assigned(rows, centroids), "clusters")
        centroids = _means(rows, centroids)
    rows = stored(_assigned(rows, centroids).select("id", "near", "distance"), "clusters")
    return rows.select(F.col("id").alias(vec_id), F.col("near").cast("int").alias("cluster"), "distance"), centroids.points
