"""Drop lines that recur across documents, keeping each in one document.

Line hashes live in sorted runs: every batch of documents adds one run, holding
for each line how many documents have it and the largest document id among them.
A batch is first anti-joined with the runs, so lines whose fate is settled are
not stored again.  Runs of one level are merged into one run of the next level,
which keeps the number of runs logarithmic in the number of batches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.session import stored

SPACES = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NO_ID = -(1 << 63)
HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: stripped at both ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(SPACES))
    # lower() folds accented letters too, but is many times faster on plain ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.translate(bare, UPPER, UPPER.lower()))


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _hashes(key: str) -> list[Column]:
    """96 bits, so that different lines do not meet even among 10^12 of them."""
    return [F.xxhash64(key).alias("h1"), F.hash(F.lit(7), key).alias("h2")]


def _merged(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*HASH).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))


class LineRuns:
    """Levels of sorted runs with columns ``h1, h2, docs, last_doc``."""

    def __init__(self, spark: SparkSession, min_chars: int = 40, min_docs: int = 5, fanout: int = 3):
        self.spark, self.min_chars, self.min_docs, self.fanout = spark, min_chars, min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> None:
        """Add the run of one batch of documents, then merge full levels."""
        keys = F.filter(F.transform(_lines(text), line_key), lambda k: F.length(k) >= self.min_chars)
        lines = documents.select(
            F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"),
            F.explode(F.array_distinct(keys)).alias("key"))
        batch = lines.select("doc", *_hashes("key")).groupBy(*HASH).agg(
            F.count("doc").alias("docs"), F.max("doc").alias("last_doc"))
        for run in self.runs():
            # A line already counted in enough documents, one of them later than all
            # of this batch, is settled: this batch can't change what happens to it.
            settled = run.filter(F.col("docs") >= self.min_docs).select(
                *HASH, F.col("last_doc").alias("settled_doc"))
            batch = batch.join(settled, [batch.h1 == settled.h1, batch.h2 == settled.h2,
                                         batch.last_doc <= settled.settled_doc], "left_anti")
        self._put(batch, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(stored(run.sortWithinPartitions(*HASH), "line-run"))
        if len(runs) == self.fanout:
            self.levels[level] = []
            self._put(_merged(reduce(DataFrame.unionByName, runs)), level + 1)

    def repeated(self) -> DataFrame:
        """Lines found in at least ``min_docs`` documents, with the document that keeps them."""
        runs = _merged(reduce(DataFrame.unionByName, self.runs()))
        return stored(runs.filter(F.col("docs") >= self.min_docs).select(*HASH, "last_doc"), "repeated-lines")


def drop_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove each recurring line from all documents but the one with the largest id.

    Lines whose key has at least ``min_chars`` code points and that occur in at
    least ``min_docs`` documents are removed, wherever and however often they
    stand in a document.  Other lines stay in order.  Returns ``documents`` with
    ``text`` replaced, and ``n_lines`` (before) and ``n_dropped`` added.

    A NULL or empty text is one empty line and comes back as ''.  A NULL id
    counts as smaller than every other.  Rows that repeat an id count as
    documents of their own.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    spark = documents.sparkSession
    runs = LineRuns(spark, min_chars, min_docs)
    # Latest documents first: they keep the lines, so older batches meet settled lines.
    cuts = documents.agg(F.percentile_approx(
        F.col(doc_id).cast("long"), [i / batches for i in range(1, batches)])).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in reversed(list(zip(edges, edges[1:]))):
        inside = F.lit(True) if low is None else F.col(doc_id) > low
        if high is not None:
            inside = inside & (F.col(doc_id) <= high)
        runs.add(documents.filter(inside | F.col(doc_id).isNull() if low is None else inside), doc_id, text)
    repeated = runs.repeated()

    # Rows are matched again by id and text, which also tells apart rows that share an id.
    row = [F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_hash")]
    lines = documents.select(*row, F.posexplode(_lines(text)).alias("place", "line")).select(
        "doc", "text_hash", "place", line_key(F.col("line")).alias("key")).filter(F.length("key") >= min_chars)
    lines = lines.select("doc", "text_hash", "place", *_hashes("key"))
    dropped = lines.join(repeated, HASH).filter(F.col("doc") < F.col("last_doc")).groupBy("doc", "text_hash").agg(
        F.collect_set("place").alias("places"))
    whole = documents.select(F.struct("*").alias("row"), *row, _lines(text).alias("lines"))
    found = whole.join(dropped, ["doc", "text_hash"], "left")
    # array_except hashes its arguments, so this stays linear for documents of any length.
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("places")), lambda i: F.get("lines", i))
    own = [c for c in documents.columns if c not in (text, "n_lines", "n_dropped")]
    return found.select(
        *[F.col("row").getField(c).alias(c) for c in own],
        F.array_join(F.when(F.col("places").isNull(), F.col("lines")).otherwise(kept), "\n").alias(text),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))
