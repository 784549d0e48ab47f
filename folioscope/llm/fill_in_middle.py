"""Rearrange texts so that a model learns to fill in a missing middle.

The UTF-8 bytes of many texts together are sorted into a few classes, such as
spaces, first letters of words and bytes inside a character.  A wavelet matrix
over these classes tells how many bytes of a class stand before any place, so
boundaries of characters, words or lines can be counted, and cuts found, without
decoding the texts or going through them one by one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes inside a character, spaces, line ends, other characters that continue a word, and those that begin one.
INSIDE, SPACE, LINE_END, WORD, WORD_START = range(5)
#: For each unit, the classes of bytes that begin one.
UNITS = {"character": (SPACE, LINE_END, WORD, WORD_START), "word": (WORD_START,)}
#: Texts are handled together up to so many bytes; a longer text is handled alone.
TOGETHER = 1 << 22


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of each byte of UTF-8 text.  A word is a stretch without ASCII white space."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[0x80:0xC0] = INSIDE
    kinds[[9, 11, 12, 13, 32]] = SPACE
    kinds[10] = LINE_END
    classes = kinds[data]
    gap = (classes == SPACE) | (classes == LINE_END)
    classes[(classes == WORD) & np.append(True, gap[:-1])[:len(data)]] = WORD_START
    return classes


class WaveletMatrix:
    """Counts of each class before any place in a sequence of classes below 8."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for bit in (2, 1, 0):
            ones = (classes >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(ones) - int(ones.sum())))
            classes = np.concatenate([classes[~ones], classes[ones]])

    def rank(self, kind: int, at: np.ndarray) -> np.ndarray:
        """How many places before each of ``at`` hold ``kind``."""
        low, at = np.zeros(1, np.int64), np.asarray(at, np.int64)
        for bit, (words, before, zeros) in zip((2, 1, 0), self.levels):
            below = lambda i: before[i >> 6] + np.bitwise_count(words[i >> 6] & ((np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)))
            if kind >> bit & 1:
                low, at = zeros + below(low), zeros + below(at)
            else:
                low, at = low - below(low), at - below(at)
        return at - low

    def boundaries(self, kinds: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many places before each of ``at`` hold any of ``kinds``."""
        return sum(self.rank(kind, at) for kind in kinds)

    def cut(self, kinds: tuple[int, ...], start: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Where each range from ``start`` to ``end`` is cut so that ``units`` of its units come before.

        That is the last place with at most so many boundaries before it, found by
        bisection on ranks.
        """
        most = self.boundaries(kinds, start) + units
        low, high = start.copy(), end.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.boundaries(kinds, middle) <= most
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def _groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that are handled together."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + TOGETHER, "right")) - 1)
        yield low, high
        low = high


def fill_in_middle(documents: DataFrame, draws: list[Column], unit: str = "character", markers: tuple[str, str, str] = (
        "<P>", "<S>", "<M>"), plain_percent: int = 10, suffix_first_percent: int = 20, text: str = "text",
                   name: str = "middle") -> DataFrame:
    """Add a struct ``name`` with each text cut into prefix, middle and suffix, and put together anew.

    ``draws`` are four whole numbers of at least 0 for each row.  Modulo the number
    of units plus one, the first two give the places of the cuts.  The third,
    modulo 100, leaves the last ``plain_percent`` of texts as they are.  The fourth
    puts the suffix first in ``suffix_first_percent`` of the others.

    The struct holds ``n``, the number of units; ``form``; ``prefix`` and
    ``middle``, their units; and ``output``.  ``form`` is "psm" for prefix, suffix,
    middle, each behind its marker; "spm" with the suffix first; or "plain", also
    for NULL and empty texts and those that hold a marker already.  Plain texts
    have NULL for ``prefix`` and ``middle``.  Words are stretches without ASCII
    white space, which stays with what comes before it.  A column called ``name`` is replaced.  A NULL draw counts as 0.
    """
    kinds, tags = UNITS[unit], [m.encode() for m in markers]
    fields = [("n", pa.int64()), ("form", pa.string()), ("prefix", pa.int64()), ("middle", pa.int64()), ("output", pa.string())]

    @F.arrow_udf("struct<n: long, form: string, prefix: long, middle: long, output: string>")
    def rearranged(texts: pa.Array, *drawn: pa.Array) -> pa.Array:
        drawn = [d.to_numpy(zero_copy_only=False).astype(np.int64) for d in drawn]
        texts, parts = texts.cast(pa.large_binary()), []
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        for low, high in _groups(offsets):
            piece = data[offsets[low]:offsets[high]]
            start, end = (offsets[a:b] - offsets[low] for a, b in ((low, high), (low + 1, high + 1)))
            classes = byte_classes(piece)
            first = start[start < end]
            classes[first[classes[first] == WORD]] = WORD_START  # texts don't go on in the next one
            matrix = WaveletMatrix(classes)
            n = matrix.boundaries(kinds, end) - matrix.boundaries(kinds, start)
            h1, h2, h3, h4 = (d[low:high] for d in drawn)
            units = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
            one, two = (matrix.cut(kinds, start, end, u) for u in units)
            raw, rows = piece.tobytes(), []
            for i, (a, b, c, d) in enumerate(zip(start.tolist(), one.tolist(), two.tolist(), end.tolist())):
                whole = raw[a:d]
                if not whole or h3[i] % 100 >= 100 - plain_percent or any(tag in whole for tag in tags):
                    rows.append(("plain", whole))
                    continue
                prefix, middle, suffix = tags[0] + raw[a:b], tags[2] + raw[b:c], tags[1] + raw[c:d]
                rows.append(("spm", suffix + prefix + middle) if h4[i] % 100 < suffix_first_percent else (
                    "psm", prefix + suffix + middle))
            form, output = zip(*rows)
            plain = np.array([f == "plain" for f in form])
            parts.append(pa.StructArray.from_arrays([
                pa.array(n), pa.array(form, pa.string()), pa.array(units[0], mask=plain),
                pa.array(units[1] - units[0], mask=plain), pa.array(output, pa.binary()).cast(pa.string())],
                fields=[pa.field(*f) for f in fields]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    return documents.withColumn(name, rearranged(F.coalesce(text, F.lit("")), *[F.coalesce(d.cast("long"), F.lit(0)) for d in draws]))


def restored(output: Column, form: Column, markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in markers))
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(
        F.concat(parts[2], parts[3], parts[1]))
