"""Pack tokenised documents into sequences of fixed capacity by vector best fit.

Pieces of equal length are interchangeable, so the packing is planned on the
histogram of lengths, which has at most ``capacity`` entries however many
documents there are.  Spark numbers the pieces by length, and each finds its
place from its number.
"""

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.llm.tables import numbered
from folioscope.session import stored

#: How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

def _encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer in a byte-level BPE file of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                 doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with ``keep_ids``,
    the ``ids`` themselves as little-endian 32-bit numbers.  Only documents
    longer than ``capacity`` are cut, and all but their first piece are full.
    A NULL text has just the end token.  ``tokenizer``: the path, on every
    executor, of a byte-level BPE file of the tokenizers library.
    """
    end = np.array([end_id], "<u4").tobytes()
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * keep_ids

    @F.arrow_udf("array<struct<start: long, length: long, ids_crc32: long" + ", ids: binary" * keep_ids + ">>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(tokenizer)
        for texts in batches:
            rows = []
            for t in texts:
                ids = encoding.encode_to_numpy(t.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows.append([(a, b - a, zlib.crc32(ids[4 * a:4 * b]), *[ids[4 * a:4 * b]] * keep_ids)
                             for a, b in zip(cuts, cuts[1:])])
            yield pa.array([[dict(zip([f for f, _ in fields], p)) for p in r] for r in rows], pa.list_(pa.struct(fields)))

    found = documents.select(F.col(doc_id).alias("doc_id"), pieces(text).alias("pieces"))
    # Each document has a piece.  Only with "outer" are no empty lists filtered out first, which would tokenise twice.
    return found.select("doc_id", F.posexplode_outer("pieces").alias("piece", "found")).select("doc_id", "piece", "found.*")


def plan_packing(counts: dict[int, int], capacity: int, max_pieces: int, max_cost: int,
                 weights: tuple[float, float, float] = (1, 1e-9, 1e-9)) -> np.ndarray:
    """Where pieces go that are numbered from the longest to the shortest.

    A sequence has three capacities: tokens, pieces, and attention cost, the sum
    of squared lengths.  Among the sequences with room for a piece under all
    three, it goes where the weighted norm of what is left is least.  ``counts``
    gives the number of pieces of each length.  Returns rows of (first piece,
    length, pieces for each sequence, first sequence, offset): runs of pieces that
    fill neighbouring sequences alike.
    """
    whole = np.array([capacity, max_pieces, max_cost], float)
    first, count, left = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3))
    plan, number, sequences = [], 0, 0
    for length in sorted(counts, reverse=True):
        need, rest = np.array([length, 1, length ** 2], float), counts[length]
        if (need > whole).any():
            raise ValueError(f"a piece of {length} tokens fits into no sequence")
        while rest:
            fits = np.flatnonzero((left >= need).all(axis=1))
            if not len(fits):  # open as many sequences as the rest of this length fills
                each = int((whole // need).min())
                opened = -(-rest // each)
                first, count = np.append(first, sequences), np.append(count, opened)
                left = np.vstack([left, whole])
                sequences, best = sequences + opened, len(first) - 1
            else:
                best = fits[np.argmin(np.square((left[fits] - need) / whole) @ np.array(weights))]
            # The next piece of this length fits best where this one went, until that is full.
            each = min(rest, int((left[best] // need).min()))
            filled = min(int(count[best]), rest // each)
            plan.append((number, length, each, first[best], capacity - left[best, 0]))
            number, rest = number + filled * each, rest - filled * each
            first, count = np.append(first, first[best]), np.append(count, filled)
            left = np.vstack([left, left[best] - each * need])
            first[best] += filled
            count[best] -= filled
            keep = (count > 0) & (left[:, :2] > 0).all(axis=1)
            first, count, left = first[keep], count[keep], left[keep]
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024, max_pieces: int | None = None,
         max_cost: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id, piece, length``.

    By default the limits on pieces and attention cost never bind, so sequences
    are limited by tokens alone.  Pieces without tokens are not expected.
    """
    rows = numbered(pieces, [F.desc("length"), F.asc("doc_id"), F.asc("piece")])
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity, max_pieces or capacity, max_cost or capacity ** 2)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(positions: pa.Array) -> pa.Array:
        at = positions.to_numpy()
        first, length, each, sequence, offset = plan[np.searchsorted(plan[:, 0], at, "right") - 1].T
        return pa.StructArray.from_arrays(
            [pa.array(sequence + (at - first) // each), pa.array(offset + (at - first) % each * length)],
            ["sequence_id", "offset"])

    return rows.withColumn("_place", place("position")).select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024, **options) -> DataFrame:
    """Tokenise, cut and pack whole documents; see :func:`token_pieces` and :func:`pack`."""
    return pack(stored(token_pieces(documents, tokenizer, capacity, **options), "pieces"), capacity)
