"""Token counts, filled middles and clusters against the tokenizer's library and plain Python."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folioscope.llm import queries
from folioscope.llm.clustering import cluster_vectors
from folioscope.llm.fill_in_middle import fill_in_middle, restored
from folioscope.llm.token_counts import TokenCounter, token_count

#: Pieces of made-up texts that are easy to split, fold or count wrongly.
PIECES = ["<|endoftext|>", "<|startoftext|>", "<|", "é", "é", "́", "\x1c", "\x85", "　", "Σ", "İ", "'s", "'RE", "½",
          "漢字", "😀", "\r\n", "\t", " ", " the ", "Tokens", "9", "...", "​", "ﬁ", "ß", "\x00", "<P>", "\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.COUNTED_TOKENIZER}"


def _texts(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_token_counts_equal_the_librarys(spark, tokenizer):
    rng = random.Random(5)
    texts = _texts(1, 800) + ["".join(rng.choice("abcdeß9") for _ in range(100_000)), "to be " * 50_000, "", "same", "same"]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, None, 7)], "id int, text string, n_tokens int")
    got = {r["id"]: r["count"] for r in rows.select("id", token_count("text", tokenizer).alias("count")).collect()}
    library = Tokenizer.from_file(tokenizer)
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)} | {None: 0}
    assert rows.limit(0).select(token_count("text", tokenizer)).count() == 0


def test_a_tokenizer_that_merges_otherwise_is_refused(tmp_path, tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        changed = file.read().replace('"ignore_merges": false', '"ignore_merges": true').replace(
            '"ignore_merges":false', '"ignore_merges":true')
    (tmp_path / "other.json").write_text(changed, encoding="utf-8")
    with pytest.raises(ValueError, match="plain byte-pair"):
        TokenCounter(str(tmp_path / "other.json"))


def _rearranged(text, draws, boundaries):
    """What the operator promises, from the places where a unit of ``text`` may end."""
    n = len(boundaries) - 1
    if not text or draws[2] % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    one, two = sorted(d % (n + 1) for d in draws[:2])
    a, b = boundaries[one], boundaries[two]
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    first = draws[3] % 100 < 20
    return n, "spm" if first else "psm", one, two - one, suffix + prefix + middle if first else prefix + suffix + middle


def test_middles_are_cut_between_characters_and_restored(spark):
    rng = random.Random(2)
    texts = _texts(3, 700) + ["<S", "P>", "é" * 3_000_000, "x" * 5_000_000, "", None, "same", "same"]
    rows = [(i, t, "clash", *(rng.getrandbits(32) for _ in range(4))) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "id int, text string, middle string, a long, b long, c long, d long").coalesce(2)
    cut = fill_in_middle(frame, [F.col(c) for c in "abcd"]).withColumn("back", restored(F.col("middle.output"), F.col("middle.form")))
    for r in cut.collect():
        text = r["text"] or ""
        assert tuple(r["middle"]) == _rearranged(text, (r["a"], r["b"], r["c"], r["d"]), range(len(text) + 1))
        assert r["back"] == text
    assert fill_in_middle(frame.limit(0), [F.col(c) for c in "abcd"]).count() == 0


def test_middles_can_be_whole_words(spark):
    text = " one  twó\nthree\t"
    ends = [1, 6, 10, len(text)]  # white space stays with what comes before it
    rows = spark.createDataFrame([(a, b, text) for a in range(4) for b in range(4)] + [(0, 0, "ends here")], "a int, b int, text string")
    zero = F.lit(0)
    cut = fill_in_middle(rows, [F.col("a"), F.col("b"), zero, F.lit(None)], unit="word", suffix_first_percent=0)
    for r in cut.filter("text != 'ends here'").collect():
        a, b = (ends[i] for i in sorted((r["a"], r["b"])))
        assert r["middle"]["n"] == 3
        assert r["middle"]["output"] == "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def _plain_clusters(ids, points, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[first[:clusters]].copy()
    for left in range(rounds, -1, -1):
        distance = np.square(points[:, None] - centroids).sum(axis=2)
        near = distance.argmin(axis=1)
        for c in range(len(centroids)) if left else ():
            if (near == c).any():
                centroids[c] = points[near == c].sum(axis=0) // (near == c).sum()
    return sorted(zip(ids, near.tolist(), distance.min(axis=1).tolist())), centroids


@pytest.mark.parametrize("size, clusters, spread, rounds", [(3, 7, 2, 4), (2, 5, 1, 3), (5, 12, 40, 6), (3, 1, 3, 2), (2, 90, 4, 2)])
def test_clusters_equal_plain_rounds(spark, size, clusters, spread, rounds):
    rng = np.random.default_rng(size * clusters)
    points = rng.integers(-spread, spread + 1, (80, size))  # small grids give many ties and equal vectors
    points[40:] += 3 * spread
    odd = [(900, None), (901, [1.0] * (size + 1)), (902, [float("nan")] * size), (903, [None] + [1.0] * (size - 1)), (904, [float("inf")] * size)]
    rows = [(i, (p / 4).tolist()) for i, p in enumerate(points)] + odd
    frame = spark.createDataFrame([(i, v, -1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    found, centroids = cluster_vectors(frame, size, 4, clusters, rounds)
    want, means = _plain_clusters(list(range(len(points))), points, clusters, rounds)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert centroids.tolist() == means.tolist()


def test_clusters_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>"
    found, centroids = cluster_vectors(spark.createDataFrame([], schema), 2)
    assert found.count() == len(centroids) == 0
    same = [(1, [0.5, 0.5])] * 3 + [(None, [0.5, 1.0])]
    found, centroids = cluster_vectors(spark.createDataFrame(same, schema), 2, 2)
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, 0, 0)] * 3 + [(None, 0, 1)]
    with pytest.raises(Exception, match="beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e300, 0.0])], schema), 2)
