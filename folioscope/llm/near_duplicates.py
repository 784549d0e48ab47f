"""Groups of near-duplicate documents: MinHash bands, odd sketches, exact comparison.

Every document is reduced to a MinHash signature.  Bands of the signature find
candidates.  The signature folded into a parity bitmap, an odd sketch (Mitzenmacher
et al., 2014), tells by the population count of an XOR how similar two documents
are, precisely so for high similarities.  What passes is compared on all shingles.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioscope.llm.tables import only_ids
from folioscope.operators.graph import connected_components
from folioscope.session import stored

WORDS = 5
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
#: Buckets up to this size compare all their pairs.
SMALL = 12
#: Minima of the keys by which all pairs of a group are told apart from those of other groups.
MARKS = 16
#: Counters for how often runs occur; several runs may share one.
COUNTERS = 1 << 18
_RANDOM = np.random.default_rng(7)
_MULTIPLIERS = _RANDOM.integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLACES = _RANDOM.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class _WordHashes(dict):
    """Hashes of the words met so far; emptied now and then, so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _shingles(text: bytes | None, known: dict) -> np.ndarray:
    """The distinct runs of WORDS words, as sorted hashes; a shorter text is one run."""
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    runs = np.full(n, len(words) if len(words) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(words))):
        runs = _mixed(runs + hashes[i:i + n])
    return np.unique(runs)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingle_sets(texts: pa.Array) -> pa.Array:
    known = _WordHashes()
    return pa.array([_shingles(t.as_py(), known).view(np.int64) for t in texts], pa.list_(pa.int64()))


@F.arrow_udf(T.StructType().add("n_shingles", T.LongType()).add("set_id", T.BinaryType())
             .add("bands", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.LongType())))
def _signatures(texts: pa.Array) -> pa.Array:
    known, sizes, names = _WordHashes(), [], []
    least = np.zeros((len(texts), BANDS * ROWS), np.uint32)
    for row, text in enumerate(texts):
        runs = _shingles(text.as_py(), known)
        sizes.append(len(runs))
        names.append(xxhash.xxh3_128_digest(runs.tobytes()))
        if len(runs):
            short = (runs >> np.uint64(32)).astype(np.uint32)
            least[row] = reduce(np.minimum, (np.multiply.outer(_MULTIPLIERS, short[i:i + 4096]).min(axis=1)
                                             for i in range(0, len(short), 4096)))
    bands = np.zeros((len(texts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        bands = _mixed(bands + least[:, i::ROWS].astype(np.uint64) * np.uint64(0x100000001B3))
    places = (_mixed(least.astype(np.uint64) * _PLACES + _PLACES) >> np.uint64(40)) % np.uint64(SKETCH_BITS)
    at = (np.arange(len(texts))[:, None] * SKETCH_BITS + places.astype(np.int64)).ravel()
    odd = np.bincount(at, minlength=len(texts) * SKETCH_BITS).astype(np.uint8) & 1
    sketches = np.packbits(odd).view(np.int64)

    def lists(values: np.ndarray, width: int) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * width), pa.array(values))

    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists(bands.view(np.int64).ravel(), BANDS),
         lists(sketches, SKETCH_BITS // 64)], ["n_shingles", "set_id", "bands", "sketch"])


def sketch_distance(a: str, b: str) -> Column:
    """Bits in which two odd sketches differ."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)


def sketch_limit(similarity: float) -> int:
    """The number of differing bits to expect at ``similarity``."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * BANDS * ROWS * (1 - similarity) / SKETCH_BITS)))


def _confirmed(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have at least ``percent`` of their union in common."""
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)
    # Five standard deviations below the wanted similarity, so no link is lost here.
    likely = stored(pairs.filter(sketch_distance("a_sketch", "b_sketch") <= sketch_limit(percent / 100 - 0.3))
                    .select("a", "b"), "likely-pairs")
    ids = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-ids")
    sets = stored(only_ids(texts, ids, "id").select("id", _shingle_sets("text").alias("runs")), "shingle-sets")
    for side in ("a", "b"):
        likely = likely.join(sets.select(F.col("id").alias(side), F.col("runs").alias(f"{side}_runs")), side)
    common = F.size(F.array_intersect("a_runs", "b_runs"))
    union = F.size("a_runs") + F.size("b_runs") - common
    return stored(likely.filter(100 * common >= percent * union).select(
        F.col("a").alias("src"), F.col("b").alias("dst")).distinct(), "links")


def _labels(links: DataFrame, before: DataFrame | None) -> DataFrame:
    """``id, component`` of all linked documents; ``before`` holds those of earlier links."""
    if before is not None:
        links = links.unionByName(before.select(F.col("id").alias("src"), F.col("component").alias("dst")))
    return stored(connected_components(links).withColumnRenamed("node", "id"), "labels")


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _counters(texts: pa.Array) -> pa.Array:
    known = _WordHashes()
    return pa.array([(_shingles(t.as_py(), known) % np.uint64(COUNTERS)).astype(np.int32) for t in texts],
                    pa.list_(pa.int32()))


def _rarest_runs(texts: DataFrame, percent: int) -> DataFrame:
    """``id, size, pos, key`` for so many of each text's rarest runs that linked texts share at least one.

    ``size`` counts all runs of the text, ``pos`` is the run's place among them.

    A set that has ``percent`` percent in common with another one misses at most the
    rest of its own runs, in whichever order all texts sort them.  With rare runs first,
    a passage that many otherwise different texts quote brings none of them together.
    """
    counted = texts.select(F.explode(_counters("text")).alias("counter")).groupBy("counter").count().toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"]] = counted["count"]
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    @F.arrow_udf(T.StructType().add("size", T.LongType()).add("keys", T.ArrayType(T.LongType())))
    def rarest(batch: pa.Array) -> pa.Array:
        known, found, sizes = _WordHashes(), [], []
        for text in batch:
            runs = _shingles(text.as_py(), known)
            order = np.lexsort((runs, shared.value[runs % np.uint64(COUNTERS)]))
            found.append(runs[order[:len(runs) - (percent * len(runs) + 99) // 100 + 1]].view(np.int64))
            sizes.append(len(runs))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["size", "keys"])

    # With "outer", empty lists are not filtered out first, which would go through all texts twice.
    return texts.select("id", rarest("text").alias("found")).select(
        "id", "found.size", F.posexplode_outer("found.keys").alias("pos", "key")).filter("key is not null")


def _with_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, key, component``; a document without links is its own component."""
    return members.drop("component", "n", "centre").join(labels, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))


def _unsettled(members: DataFrame, order: Column) -> DataFrame:
    """The ``members`` (``id, key, component``) of groups that span several components.

    Each group gets its size ``n`` and a ``centre``, its first document by ``order``.
    """
    groups = stored(members.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("id").alias("n"),
        F.min_by(F.struct("id", "component"), order).alias("centre"),
    ).filter("low <> high").select("key", "n", "centre"), "groups")
    return stored(members.join(groups, "key"), "members")


def _pairs_apart(members: DataFrame) -> DataFrame:
    """All pairs ``a, b`` within a group whose documents are in different components.

    Two documents that meet under many keys are mostly paired once: where the minima of
    their keys, one for each remainder by MARKS, agree, only the first such key pairs them.
    """
    marks = members.groupBy("id").agg(F.array(*(
        F.min(F.when(F.pmod("key", F.lit(MARKS)) == i, F.col("key"))) for i in range(MARKS))).alias("marks"))
    few = members.select("key", "id", "component").join(marks, "id")
    agreed = F.filter(F.zip_with("x.marks", "y.marks", lambda a, b: F.when(a == b, a)), lambda a: a.isNotNull())
    once = F.coalesce(F.get(agreed, F.lit(0)), F.col("x.key")) == F.col("x.key")
    return few.alias("x").join(few.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & (
        F.col("x.component") != F.col("y.component")) & once).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _pairs_by_rarest_runs(runs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` in different components that may have ``percent`` percent in common.

    All texts sort their runs alike, so two sets have nothing in common before
    their first common run.  What follows it must be enough in both of them.
    """
    # Copies share many runs: of those that occur in the same documents the first is enough.
    keys = runs.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("id").alias("n"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"), F.min(F.struct("id", "pos")).alias("first"),
    ).filter("low <> high").groupBy("n", "who").agg(F.min_by("key", "first").alias("key")).select("key")
    members = stored(runs.join(stored(keys, "keys"), "key"), "members")
    x, y = members.alias("x"), members.alias("y")
    following = F.least(F.col("x.size") - F.col("x.pos"), F.col("y.size") - F.col("y.pos"))
    enough = (100 + percent) * following >= percent * (F.col("x.size") + F.col("y.size"))
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & (
        F.col("x.component") != F.col("y.component")) & enough).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _pairs_with_centre(members: DataFrame) -> DataFrame:
    """``a, b``: each document with its group's centre, unless they are in one component."""
    return members.filter("component <> centre.component").select(
        F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when their sets of five-word runs share at least
    ``percent`` percent of their union.  ``component_id`` is the smallest id that
    links lead to; that document is ``kept``.

    Documents with equal sets count as one.  A bucket of a few documents compares
    all its pairs.  In a larger one all compare with one centre, those left apart with
    the most typical document, then with others, for as long as that settles a tenth of them.  What is still
    in several components then meets by its rarest runs, of which linked documents
    share at least one, early enough in both, and is compared in all such pairs that are apart.

    NULL, empty and blank texts have no runs and stay alone, as do rows with a
    NULL id, whose component is NULL.  Rows that share an id count as one document.
    """
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    rows = stored(texts.select("id", _signatures("text").alias("found")).select("id", "found.*"), "signatures")
    named = rows.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    sets = stored(named.groupBy("set_id").agg(
        F.min("id").alias("id"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")), "sets")
    sketches = sets.select("id", "sketch")

    def linked(pairs: DataFrame, before: DataFrame | None = None) -> DataFrame:
        """The components once the true links among ``pairs`` are added to those ``before``."""
        return _labels(_confirmed(stored(pairs.distinct(), "pairs"), sketches, texts, percent), before)

    members = _unsettled(sets.select("id", F.explode("bands").alias("key"), F.col("id").alias("component")),
                         F.xxhash64("id", "key"))
    # How typical a document is: copies of one text resemble that text more than each other.
    apart = members.filter(F.col("n") > SMALL).withColumn("typical", F.sum("n").over(Window.partitionBy("id")))
    labels = linked(_pairs_apart(members.filter(F.col("n") <= SMALL)).unionByName(_pairs_with_centre(apart)))
    before, turn, order = None, 1, F.struct(-F.col("typical"), "id")
    while (left := (apart := _unsettled(_with_component(apart, labels), order)).count()) and (
            before is None or left < 0.9 * before):
        labels = linked(_pairs_with_centre(apart), labels)
        before, turn, order = left, turn + 1, F.xxhash64("id", "key", F.lit(turn))
    if left:
        ids = stored(apart.select("id").distinct(), "apart")
        runs = _rarest_runs(stored(only_ids(texts, ids, "id"), "apart-texts"), percent)
        runs = stored(_with_component(runs, labels), "rarest-runs")
        labels = linked(_pairs_by_rarest_runs(runs, percent), labels)

    grouped = sets.join(labels, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    merged = rows.join(stored(grouped, "components"), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return merged.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
