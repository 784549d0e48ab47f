"""A pair of byte n-gram models that share one alphabet and one smoothing.

Both models count the same runs of up to LENGTH bytes in tables of fixed size, so
a pair can be sent to every task whatever the size of the corpus behind it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LENGTH = 4
BITS = 20
#: Weight of the shorter context's estimate, in observations.
SMOOTHING = 4.0
#: Texts are handled together up to this many bytes, to bound memory.
CHUNK = 1 << 20


def _chunks(texts: list[bytes | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Texts in groups: their indexes, where each starts and ends, and for 0 to LENGTH bytes ending at each place, their slot."""
    at = 0
    while at < len(texts):
        group, size = [], 0
        while at < len(texts) and (not group or size + len(texts[at] or b"") <= CHUNK):
            group.append(at)
            size += len(texts[at] or b"")
            at += 1
        gap = bytes(LENGTH)  # what stands before every text
        data = np.frombuffer(gap + b"".join((texts[i] or b"") + gap for i in group), np.uint8)
        sizes = np.array([len(texts[i] or b"") for i in group])
        ends = np.cumsum(sizes + LENGTH)
        code, slots = np.zeros(len(data), np.uint64), [np.zeros(len(data), np.int64)]
        for length in range(1, LENGTH + 1):
            code[length - 1:] |= data[:len(data) - length + 1].astype(np.uint64) << np.uint64(8 * (length - 1))
            mixed = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
            slots.append(mixed.astype(np.int64) + (length << BITS))
        yield group, ends - sizes, ends, slots


class NgramPair:
    """Counts of two text collections, as rows 0 and 1 of ``counts``."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def losses(self, texts: list[bytes | None]) -> np.ndarray:
        """For each text the mean loss of its bytes, in nats, under either model; 0 for empty texts."""
        out = np.zeros((len(texts), 2))
        for group, starts, ends, slots in _chunks(texts):
            for side, counts in enumerate(self.counts):
                chance = np.full(len(slots[0]), 1 / 256)
                for length in range(1, LENGTH + 1):
                    before = np.roll(counts[slots[length - 1]], 1)
                    seen = np.minimum(counts[slots[length]], before)
                    chance = (seen + SMOOTHING * chance) / (before + SMOOTHING)
                total = np.append(0, np.cumsum(-np.log(chance)))
                out[group, side] = (total[ends] - total[starts]) / np.maximum(1, ends - starts)
        return out


def fit_pair(texts: DataFrame) -> NgramPair:
    """Count the rows of ``texts``: columns ``text`` (binary), ``first`` and ``second`` (whether each model learns it)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (LENGTH + 1) << BITS), np.int64)
        for batch in batches:
            for side in (0, 1):
                chosen = batch.filter(batch.column(1 + side)).column(0).to_pylist()
                for _, starts, ends, slots in _chunks(chosen):
                    inside = np.zeros(len(slots[0]) + 1, np.int8)
                    np.add.at(inside, starts, 1)
                    np.add.at(inside, ends, -1)
                    inside = np.cumsum(inside[:-1]) > 0
                    for length in range(LENGTH + 1):
                        low = length << BITS
                        counts[side, low:low + (1 << BITS)] += np.bincount(slots[length][inside] - low, minlength=1 << BITS)
        slots = np.flatnonzero(counts.any(axis=0))
        for at in range(0, len(slots), 100_000):
            part = slots[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (part, *counts[:, part])], names=["slot", "first", "second"])

    sums = texts.select("text", "first", "second").mapInArrow(count, "slot long, first long, second long")
    found = sums.groupBy("slot").sum("first", "second").toArrow()  # at most as many rows as the tables have slots
    counts = np.zeros((2, (LENGTH + 1) << BITS), np.float32)
    for side in (0, 1):
        counts[side, found.column(0).to_numpy()] = found.column(1 + side).to_numpy()
    return NgramPair(counts)
