"""Find benchmark text in training documents with a generalised suffix automaton.

The automaton accepts every run of words that occurs in any benchmark item.
Reading a document word by word, it always knows the longest run ending there
that some item holds, so every shared window is found in one pass whatever the
number of items.
"""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioscope.session import stored

#: Maps bytes so that split() gives words of a-z, 0-9 and anything beyond ASCII, A-Z lower-cased.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the words of all items.

    A *window* is ``size`` consecutive words of an item, or a whole shorter
    item.  ``ends[state]`` lists the windows among the suffixes that the state
    stands for, as (length, item ids).
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], size: int):
        self.size = size
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        ends: list[dict[int, set]] = [{} for _ in self.next]
        for item_id, item in items:
            state, span = 0, min(size, len(item))
            for place, word in enumerate(item, 1):
                state = self.next[state][word]
                if place >= span:
                    at = state
                    while self.length[self.link[at]] >= span:
                        at = self.link[at]
                    ends[at].setdefault(span, set()).update([] if item_id is None else [item_id])
        # What a state reports includes the shorter windows along its suffix links.
        self.ends: list[list[tuple[int, set]]] = [[] for _ in self.next]
        for at in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[at] = sorted(ends[at].items(), reverse=True) + self.ends[self.link[at]]

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the item read so far plus ``word``, adding what is missing."""
        there = self.next[last].get(word)
        if there is not None and self.length[there] == self.length[last] + 1:
            return there
        if there is not None:
            return self._split(last, word, there)
        new = self._state({}, 0, self.length[last] + 1)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            there = self.next[at][word]
            self.link[new] = there if self.length[there] == self.length[at] + 1 else self._split(at, word, there)
        return new

    def _state(self, after: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, there: int) -> int:
        """Give the shorter runs of state ``there``, those read from ``at``, a state of their own."""
        own = self._state(dict(self.next[there]), self.link[there], self.length[at] + 1)
        self.link[there] = own
        while at != -1 and self.next[at].get(word) == there:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def spans(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set, int]:
        """Word ranges covered by windows, the items they come from, and the longest shared run."""
        after, link, length, ends = self.next, self.link, self.length, self.ends
        state = run = longest = 0
        spans: list[tuple[int, int]] = []
        items: set = set()
        for place, word in enumerate(text, 1):
            to = after[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = after[state].get(word)
            if to is None:
                continue
            state, run = to, run + 1
            if run > longest:
                longest = run
            if ends[state]:
                fits = [(span, ids) for span, ids in ends[state] if span <= run]
                if fits:
                    start = place - fits[0][0]
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, place))
                    for _, ids in fits:
                        items |= ids
        return spans, items, longest


#: What is found in a document.
FOUND = "struct<n_words: long, n_hit: long, longest: long, spans: array<array<int>>, item_ids: array<string>>"


def _united(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Word ranges in order, those that touch made one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _scan(automaton: ItemAutomaton) -> Callable[..., Column]:
    """Reads texts, and adds what it finds in each to what earlier passes found."""
    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for text, old in zip(texts, earlier):
            own, before = words(text.as_py()), old.as_py() or {"longest": 0, "spans": [], "item_ids": []}
            spans, ids, longest = automaton.spans(own)
            spans = _united(spans + [(a, b) for a, b in before["spans"]])
            rows.append({"n_words": len(own), "n_hit": sum(b - a for a, b in spans), "longest": max(longest, before["longest"]),
                         "spans": spans, "item_ids": sorted({*map(str, ids), *before["item_ids"]})})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("longest", pa.int64()),
            ("spans", pa.list_(pa.list_(pa.int32()))), ("item_ids", pa.list_(pa.string()))]))

    return scan


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, size: int = 13, coverage: float = 0.05,
                        text: str = "text", item_id: str = "item_id", block_bytes: int = 8 << 20,
                        into: str = "found") -> DataFrame:
    """Add ``into`` to each document: where benchmark windows stand in it.  A column of that name is replaced.

    It has ``n_words``, ``n_hit`` (words inside any window), ``longest``
    (longest run of words shared with an item), ``spans`` (word ranges, end
    exclusive), ``item_ids`` (as sorted strings) and ``contaminated``: some word
    is hit and hits make up at least ``coverage`` of all words.

    A window is ``size`` words of an item, or all of an item that has fewer.
    Items without words, NULL or empty, have no window; items with a NULL id
    count as hits but are not listed.  A NULL text has no words.  Repeated
    documents each get the same result, repeated items count once.

    An automaton holds about ``block_bytes`` of items, or one longer item.  A larger
    benchmark is dealt into blocks, and documents are read once for each; what was
    found so far is stored in between.
    """
    items = benchmark.select(F.col(item_id), F.col(text).cast("binary"))
    blocks = 1 + (items.agg(F.sum(F.octet_length(items[1]))).first()[0] or 0) // block_bytes
    block = F.pmod(F.xxhash64(*items.columns), F.lit(blocks))
    found = documents.withColumn(into, F.lit(None).cast(FOUND))
    for i in range(blocks):
        if i:
            found = stored(found, "benchmark-text")
        automaton = ItemAutomaton([(key, w) for key, t in items.filter(block == i).collect() if (w := words(t))], size)
        found = found.withColumn(into, _scan(automaton)(F.col(text).cast("binary"), F.col(into)))
    hit, n = F.col(into)["n_hit"], F.col(into)["n_words"]
    return found.withColumn(into, F.col(into).withField("contaminated", (hit > 0) & (hit / n >= coverage)))


def cut_benchmark_text(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``find_benchmark_text`` with its spans cut out of ``text``, and without ``found``.

    For long documents that are worth keeping although they quote an item.  All
    else stays as it is, so words from both sides of a cut become neighbours.
    """
    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for own, ranges in zip(texts.to_pylist(), spans.to_pylist()):
            if ranges:
                places = [m.span() for m in re.finditer(rb"[^ ]+", own.translate(FOLD))]
                for first, end in reversed(ranges):
                    own = own[:places[first][0]] + own[places[end - 1][1]:]
            out.append(own)
        return pa.array(out, pa.binary())

    kind = found.schema[text].dataType
    return found.withColumn(text, cut(F.col(text).cast("binary"), F.col("found.spans")).cast(kind)).drop("found")
