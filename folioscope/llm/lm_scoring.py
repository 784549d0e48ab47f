"""Cross-entropy difference: how much more a text resembles a target than the corpus at large.

Follows Moore and Lewis (2010).  The target and the background model count runs of
up to LENGTH words over one vocabulary, so their losses differ by what they learned
only.  Neither the vocabulary nor the number of runs is bounded: texts are read in
chunks, each chunk's runs are dealt out by key, and the sums over all chunks go back
to the chunks that hold a run.  No task ever holds a whole model.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tables import sized
from folioscope.session import stored

LENGTH = 2
#: Weight of the shorter run's estimate, in observations.
SMOOTHING = 4.0
#: Bytes of text in a chunk at most, unless one text has more, and behind the runs that are added up in one task.
CHUNK, PART = 8 << 20, 16 << 20
#: Scripts written without spaces count by character: Thai to Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = "฀-࿿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff"
WORD = rf"[^\W{UNSPACED}]+|\S"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Compressed with all first bytes in front, then all second bytes, and so on: most high bytes are 0 or repeat."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    if not n:
        return np.zeros(0, kind)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk: its texts as numbers of words, and the keys of these words.

    Word 0 is empty and stands LENGTH - 1 times behind every text.
    """
    find, number = re.compile(WORD).findall, TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, at = np.cumsum(sizes), 0
        while at < len(ends):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] - sizes[at] + CHUNK, "right")))
            numbers: defaultdict[str, int] = defaultdict(None, {"": 0})
            numbers.default_factory = numbers.__len__
            words = []
            for text in batch.column("text").slice(at, end - at):
                own = find((text.as_py() or b"").decode("utf-8", "replace")) + [""] * (LENGTH - 1)
                words.append(np.fromiter(map(numbers.__getitem__, own), np.int32, len(own)))
            keys = b"".join(hashlib.blake2b(w.encode(), digest_size=8).digest() for w in numbers)
            row = {"chunk": number, "words": _pack(np.concatenate(words)), "keys": keys,
                   "lengths": np.array([len(w) for w in words]), "n_bytes": sizes[at:end],
                   "target": batch.column("target").slice(at, end - at), "doc_id": batch.column("doc_id").slice(at, end - at)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) if isinstance(v, int | bytes) else pa.ListArray.from_arrays([0, end - at], pa.array(v))
                 for v in row.values()], names=list(row))
            number, at = number + 1, end


class _Chunk:
    """The runs in a row of _read_chunks.  Every text is a ring, so a run at its start reaches back to its end."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        values = {name: row.column(name)[0] for name in ("words", "keys", "lengths", "target")}
        self.lengths = values["lengths"].values.to_numpy()
        self.target = values["target"].values.to_numpy(zero_copy_only=False)
        n = int(self.lengths.sum())
        words = _unpack(values["words"].as_py(), n, np.int32).astype(np.int64)
        self.text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.before = np.arange(-1, n - 1)
        self.before[self.starts] = self.starts + self.lengths - 1
        #: For 0 to LENGTH words ending at each place, the run's index in ``keys``.  Keys of single words are odd.
        self.runs = [np.zeros(n, np.int64), words + 1]
        hashes = np.frombuffer(values["keys"].as_py(), np.uint64)
        keys = [np.zeros(1, np.uint64), hashes | np.uint64(1)]
        for _ in range(LENGTH - 1):
            code, at = np.unique(self.runs[-1][self.before] * len(hashes) + words, return_inverse=True)
            shorter = np.concatenate(keys)[code // len(hashes)]
            self.runs.append(at + sum(map(len, keys)))
            keys.append((shorter * MIX + hashes[code % len(hashes)]) & ~np.uint64(1))
        self.keys = np.concatenate(keys)
        self.order = np.argsort(self.keys)

    def counts(self) -> np.ndarray:
        """How often each run stands in the target's texts, and in all."""
        out = np.zeros((2, len(self.keys)), np.int64)
        for runs in self.runs:
            out[0] += np.bincount(runs[self.target[self.text]], minlength=len(self.keys))
            out[1] += np.bincount(runs, minlength=len(self.keys))
        return out

    def losses(self, counts: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        """The summed loss of each text's words under either model, without what that model learned from the text itself."""
        own = [self.lengths[self.text]]
        for runs in self.runs[1:]:
            _, at, n = np.unique(self.text * len(self.keys) + runs, return_inverse=True, return_counts=True)
            own.append(n[at])
        out = []
        for side, learned in enumerate((self.target[self.text], True)):
            chance = 1 / vocabulary[1]
            for length in range(1, LENGTH + 1):
                seen, context = (counts[side][self.runs[k]] - own[k] * learned for k in (length, length - 1))
                weight = max(1, vocabulary[side]) if length == 1 else SMOOTHING
                chance = (seen + weight * chance) / (context[self.before] + weight)
            out.append(np.add.reduceat(np.where(self.runs[1] > 1, -np.log(chance), 0), self.starts))
        return np.array(out)


def _joined(table: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([_unpack(x.as_py(), n.as_py(), kind) for x, n in zip(table.column(name), table.column("n"))])


def _add_up(table: pa.Table) -> pa.Table:
    """For each chunk the sums over all chunks, in the order of its keys, and how many different words either model has."""
    ends = np.cumsum(table.column("n").to_numpy())[:-1]
    keys, at = np.unique(_joined(table, "keys", np.uint64), return_inverse=True)
    sums = [np.bincount(at, _joined(table, side), len(keys)).astype(np.int64) for side in ("target", "background")]
    words = [np.full(len(table), np.count_nonzero((keys & np.uint64(1) == 1) & (s > 0))) for s in sums]
    packed = [pa.array([_pack(x) for x in np.split(s[at], ends)], pa.binary()) for s in sums]
    return pa.table([table.column("chunk"), table.column("part"), table.column("n"), *words, *packed],
                    names=["chunk", "part", "n", "target_words", "background_words", "target", "background"])


def cross_entropy_difference(documents: DataFrame, target_ids: DataFrame, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, target_loss, background_loss, difference`` for every document.

    The target model learns the documents whose ids are in ``target_ids``, the
    background model learns all of them.  Each document is scored by what the
    models learned from the others, or those in the target would resemble it for
    being there.  Losses are nats per byte; a negative ``difference`` means that
    the text is closer to the target.  NULL and empty texts have losses of 0.
    Documents with a NULL id are background only.

    Runs are told apart by 64-bit keys, of which even ten billion runs share few.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    target = target_ids.select(F.col(doc_id).alias("doc_id")).distinct().withColumn("target", F.lit(True))
    texts = texts.join(sized(target), "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    chunks = stored(texts.select("doc_id", "text", "target").mapInArrow(
        _read_chunks, "chunk long, words binary, keys binary, lengths array<long>, n_bytes array<long>, "
        f"target array<boolean>, doc_id array<{id_type}>"), "chunks")
    held = chunks.select(F.sum(F.aggregate("n_bytes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + held // PART)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk = _Chunk(batch.slice(i, 1))
                keys, counts = chunk.keys[chunk.order], chunk.counts()[:, chunk.order]
                # Parts are ranges of keys; every chunk has a row in each.
                sizes = np.bincount(((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64), minlength=parts)
                packed = [pa.array([_pack(x) for x in np.split(values, np.cumsum(sizes)[:-1])], pa.binary())
                          for values in (keys, *counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("chunk")[i].as_py()] * parts), pa.array(np.arange(parts)), pa.array(sizes), *packed],
                    names=["chunk", "part", "n", "keys", "target", "background"])

    def score(texts: pa.Table, sums: pa.Table) -> pa.Table:
        chunk, sums = _Chunk(texts), sums.sort_by("part")
        counts = np.zeros((2, len(chunk.keys)), np.int64)
        counts[:, chunk.order] = _joined(sums, "target"), _joined(sums, "background")
        vocabulary = np.array([pc.sum(sums.column(f"{side}_words")).as_py() for side in ("target", "background")])
        n_bytes = texts.column("n_bytes")[0].values
        losses = chunk.losses(counts, vocabulary) / np.maximum(1, n_bytes.to_numpy())
        return pa.table([texts.column("doc_id")[0].values, n_bytes, *losses],
                        names=["doc_id", "n_bytes", "target_loss", "background_loss"])

    dealt = chunks.select("chunk", "words", "keys", "lengths", "target").mapInArrow(
        deal, "chunk long, part long, n long, keys binary, target binary, background binary")
    sums = dealt.groupBy("part").applyInArrow(
        _add_up, "chunk long, part long, n long, target_words long, background_words long, target binary, background binary")
    scored = chunks.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInArrow(
        score, f"doc_id {id_type}, n_bytes long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
