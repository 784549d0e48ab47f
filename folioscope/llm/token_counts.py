"""Token counts by byte-pair merging, without making the tokens.

A word starts as one symbol for each of its bytes.  The adjacent pair that was
learnt first is merged, again and again: a heap holds the pairs by rank, and the
symbols form a linked list.  A word has as many tokens as it had symbols, less
the merges made, so no token ids are looked up.
"""

import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Stretches of text up to this many characters are remembered, and at most so many of them in a task.
LONGEST, MOST = 64, 500_000


def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a rank any more; ``symbols`` is used up."""
    end, rank_of = len(symbols), ranks.get
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    # A pair waits as its rank and, in the low 32 bits, its place.
    heap = [rank << 32 | i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
    heapq.heapify(heap)
    count = end
    while heap:
        pair = heapq.heappop(heap)
        left = pair & 0xFFFFFFFF
        right = after[left]
        if right == end or rank_of((symbols[left], symbols[right])) != pair >> 32:
            continue  # a neighbour was merged meanwhile
        count -= 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = ""
        after[left] = follower = after[right]
        if follower < end:
            before[follower] = left
            if (rank := rank_of((merged, symbols[follower]))) is not None:
                heapq.heappush(heap, rank << 32 | left)
        leader = before[left]
        if leader >= 0 and (rank := rank_of((symbols[leader], merged))) is not None:
            heapq.heappush(heap, rank << 32 | leader)
    return count


class TokenCounter(dict):
    """Tokens of each stretch of text without spaces and line ends, counted when first met.

    Reads a BPE file of the tokenizers library, and leaves to that library how
    text is normalised and split into words.
    """

    def __init__(self, path: str):
        super().__init__({"": 0})
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        model, special = saved["model"], saved["added_tokens"]
        unlike = {"dropout": None, "continuing_subword_prefix": None, "byte_fallback": False, "ignore_merges": False}
        if model["type"] != "BPE" or any((model.get(k) or v) != v for k, v in unlike.items()) or any(
                t[k] for t in special for k in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError(f"{path}: only plain byte-pair merging can be counted")
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.suffix = model.get("end_of_word_suffix") or ""
        if any(c + end not in model["vocab"] for c in ByteLevel.alphabet() for end in {"", self.suffix}):
            raise ValueError(f"{path}: the vocabulary lacks single bytes")
        self.words = {}
        names = sorted((t["content"] for t in special), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)")
        library = Tokenizer.from_file(path)
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str

    def __missing__(self, stretch: str) -> int:
        count = len(self.special.findall(stretch))
        for text in self.special.split(stretch):
            for word, _ in self.split(self.normalise(text)) if text else ():
                if (tokens := self.words.get(word)) is None:
                    tokens = merged_count([*word[:-1], word[-1] + self.suffix], self.ranks)
                    if len(word) <= LONGEST:
                        self.words[word] = tokens
                count += tokens
        if len(stretch) <= LONGEST:
            if len(self) > MOST:
                self.clear()
                self.words.clear()
            self[stretch] = count
        return count

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_count(text: str | Column, tokenizer: str) -> Column:
    """The number of tokens of each whole text; NULL and empty texts have none.

    ``tokenizer`` is the path, on every executor, of a BPE file of the tokenizers
    library whose splitting never joins text across a space.  No begin, end or
    other token is added.  Special tokens that a text spells out count as one each.
    """

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(tokenizer)
        for texts in batches:
            yield pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return counted(text)
