"""Shards, neighbours, packing, url verdicts and language-model scores on small made-up tables."""

import collections
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folioscope.llm.hilbert import hilbert_index
from folioscope.llm.lm_scoring import cross_entropy_difference
from folioscope.llm.neighbours import nearest_neighbours
from folioscope.llm.packing import pack_documents, plan_packing
from folioscope.llm.sharding import hilbert_shards, write_shards
from folioscope.llm.url_filter import judge_urls


def test_the_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_hold_equally_many_rows_without_gaps(spark):
    rows = spark.createDataFrame([(i, f"s{i % 3}" if i % 7 else None, i % 11, 0) for i in range(101)],
                                 "id long, source string, size long, shard int")
    got = hilbert_shards(rows, ["source", "size"], ["id"], 8).collect()
    slots = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(8)]
    assert sorted(map(len, slots)) == [12] * 3 + [13] * 5
    assert all(s == list(range(len(s))) for s in slots)
    assert hilbert_shards(rows.limit(0), ["source"], ["id"], 8).count() == 0


def test_shards_follow_the_curve_through_whole_text_values(spark):
    """Cells and places worked out in plain Python; sources differ after their tenth character only."""
    rng = random.Random(4)
    rows = [(i, f"long-name-{rng.choice('aaaabcdefgh')}", rng.choice([None, *range(50)])) for i in range(600)]
    rows += [rows[0]] * 3 + [(700, None, None), (701, "x" * 50_000, 1), (702, "", 2)]
    table = spark.createDataFrame(rows, "id long, source string, size long")
    got = sorted(hilbert_shards(table, ["source", "size"], ["id"], 5).collect(), key=lambda r: (r["shard"], r["slot"]))

    def cells(values):
        known = sorted(v for v in values if v is not None)
        cuts = [known[math.ceil(i * len(known) / 32) - 1] for i in range(1, 32)]
        return [0 if v is None else sum(c <= v for c in cuts) for v in values]

    places = np.stack([cells([r[1] for r in rows]), cells([r[2] for r in rows])], axis=1)
    expected = sorted(zip(hilbert_index(places, 5).tolist(), [r[0] for r in rows]))
    assert [(r["curve"], r["id"]) for r in got] == expected
    assert len({r["curve"] for r in got if r["size"] == 7}) > 3


def test_filters_on_a_dimension_skip_written_shards(spark):
    rows = spark.range(4000).select("id", F.concat(F.lit("source-"), F.col("id") % 16).alias("source"), (F.hash("id") % 1000).alias("size"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    write_shards(hilbert_shards(rows, ["source", "size"], ["id"], 16), path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.select(*rows.columns).collect())) == sorted(map(tuple, rows.collect()))
    assert max(r["n"] for r in back.groupBy("source").agg(F.countDistinct("shard").alias("n")).collect()) <= 8
    assert back.filter("size between 0 and 50").select("shard").distinct().count() <= 8


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(700, 6)))}
    vectors |= {i: vectors[0] for i in range(700, 730)}  # copies: the smallest ids win
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (950, [0.0] * 6), (901, [float("nan")] * 6), (1000, [])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, 5)
    ids = np.array(list(vectors))
    unit = np.stack(list(vectors.values())).astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert len(found) == 15
    for i, near in found.items():
        score = np.where(ids == i, -9, np.round(unit @ unit[i], 12))
        assert near == ids[np.lexsort((ids, -score))[:5]].tolist()


def test_repeated_rows_take_no_neighbours_place(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [1.0, 0.1])] * 20 + [(i, [1.0, i / 10]) for i in range(2, 9)] + [(2, [9.0, 0.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 5)
    assert [r["vec_id"] for r in got.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


def test_packing_is_an_exact_round_trip(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rng = random.Random(4)
    texts = {i: " ".join(rng.choice(["naïve", "don't", "x²", "12", "<|endoftext|>", "\n\n", "日本"]) for _ in range(rng.randint(0, 60)))
             for i in range(50)} | {90: None, 91: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = pack_documents(docs, path, 64, keep_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r["length"] == 64 for r in pieces[1:])
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(ends.values()) / 64 + 1


def test_packing_keeps_every_limit():
    plan = plan_packing({7: 5, 5: 9, 1: 40}, capacity=16, max_pieces=4, max_cost=80)
    held = {}
    for (number, length, each, sequence, _), after in zip(plan, [*plan[1:, 0], 54]):
        for i in range(after - number):
            held.setdefault(sequence + i // each, []).append(length)
    assert sum(map(len, held.values())) == 54
    assert all(sum(s) <= 16 and len(s) <= 4 and sum(x * x for x in s) <= 80 for s in held.values())


def test_urls_follow_the_longest_rule_else_their_look(spark):
    rules = {"net/": "block", "good.net/en/": "allow"}
    urls = [f"http://shop{i}.net/buy-now" for i in range(80)] + [f"http://a{i}.good.net/en/guide" for i in range(80)]
    urls += ["https://WWW.Good.NET/en/x?q", "http://notgood.net/en/", "http://shop.org/buy-now", "http://b.good.org/en/guide", None, "none", "http://x.net"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got.collect()}
    assert rows[160] == ("www.good.net", "/en/x", "good.net/en/", "allow")
    assert rows[161][2:] == ("net/", "block")
    assert (rows[162][2:], rows[163][2:]) == ((None, "block"), (None, "allow"))
    assert rows[164][:3] == rows[165][:3] == ("", "", None)
    assert rows[166][:3] == ("x.net", "", None)


def test_urls_are_judged_by_their_query_strings_too(spark):
    rules = {"bad.net/": "block", "good.net/": "allow"}
    tail = {"bad": "?sid=casino-win", "good": "?article=history"}
    urls = [f"https://w{i}.{kind}.net/p{tail[kind]}{i}" for i in range(80) for kind in tail]
    urls += [f"https://w.other.org/p{tail[kind]}" for kind in ("bad", "good")] + [f"p{tail[kind]}" for kind in ("bad", "good")]
    urls += ["https://w.other.org/" + "p" * 300_000 + tail["bad"] * 30_000]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(frame, rules).collect()}
    assert [verdicts[i] for i in range(160, 165)] == ["block", "allow", "block", "allow", "block"]
    assert judge_urls(frame.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_urls(frame, {"none.xyz/": "block"}).collect()} == {"allow"}


def test_target_like_text_scores_below_other_text(spark):
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choice(words) for _ in range(50))
    kinds = {i: ["alpha", "beta", "gamma"] if i % 2 else ["1234", "99-7", "0x0"] for i in range(200)}
    docs = spark.createDataFrame([(i, text(w)) for i, w in kinds.items()] + [(900, None)], "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    got = {r["doc_id"]: r["difference"] for r in cross_entropy_difference(docs, target).collect()}
    assert max(got[i] for i in range(101, 200, 2)) < min(got[i] for i in range(100, 200, 2))
    assert got[900] == 0


def test_the_order_of_words_tells_texts_apart(spark):
    words = ["sameonesame", "sametwosame", "samesixsame"]  # alike for some bytes around each space
    text = lambda i: " ".join(words[(i + (n if i % 2 else -n)) % 3] for n in range(40))
    docs = spark.createDataFrame([(i, text(i)) for i in range(120)], "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 60, 2)], "doc_id long")
    got = {r["doc_id"]: r["difference"] for r in cross_entropy_difference(docs, target).collect()}
    assert max(got[i] for i in range(61, 120, 2)) + 0.05 < min(got[i] for i in range(60, 120, 2))


def test_losses_follow_from_what_the_other_documents_hold(spark):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice(["one", "two", "três", "4", "日", "!"]) for _ in range(rng.randint(1, 9))) for i in range(40)}
    texts |= {90: None, 91: " "}
    chosen = {*range(0, 40, 3), 91}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in cross_entropy_difference(docs, spark.createDataFrame([(i,) for i in chosen], "doc_id long")).collect()}
    assert got.keys() == texts.keys()
    split = {i: [*(t or "").split(), ""] for i, t in texts.items()}
    vocabulary = [len({w for i in side for w in split[i]}) for side in (chosen, texts)]
    for i, own in split.items():
        for side, loss, distinct in zip((chosen, texts), ("target_loss", "background_loss"), vocabulary):
            others = [split[j] for j in side if j != i]
            single = collections.Counter(w for t in others for w in t)
            double = collections.Counter(p for t in others for p in zip([t[-1], *t], t))
            total = 0
            for before, word in zip(["", *own], own[:-1]):
                chance = (single[word] + distinct / vocabulary[1]) / (single.total() + distinct)
                total -= math.log((double[before, word] + 4 * chance) / (single[before] + 4))
            assert got[i][loss] == pytest.approx(total / max(1, len((texts[i] or "").encode())))
