"""Text operators against plain Python versions of the same rules, on small made-up documents."""

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from folioscope.llm.decontamination import cut_benchmark_text, find_benchmark_text
from folioscope.llm.line_dedup import drop_repeated_lines
from folioscope.llm.near_duplicates import _pairs_by_rarest_runs, _rarest_runs, near_duplicate_groups
from folioscope.llm.secret_scan import find_secrets, spans_text
from folioscope.llm.toxicity import fit_toxicity

DOCS = "doc_id long, text string, n_lines int, spans string"  # the last two clash with names that results use


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts], DOCS)


def test_repeated_lines_stay_in_the_latest_document_only(spark):
    line, accent = "This line is long enough to be counted as one.", "É" + "ab " * 20 + "z"
    texts = [(i, f"own {i}\n  {line.upper()}\t\n{line}\n") for i in range(6)]
    texts += [(10 + i, accent) for i in range(4)] + [(20, accent.lower()), (21, None), (22, ""), (None, line)]
    got = {r["doc_id"]: r for r in drop_repeated_lines(_frame(spark, texts), batches=3).collect()}
    assert [got[i]["text"] for i in range(5)] == [f"own {i}\n" for i in range(5)]
    assert (got[0]["n_lines"], got[0]["n_dropped"]) == (4, 2)
    assert got[5]["text"] == texts[5][1]
    assert got[None]["text"] == ""  # a NULL id is smaller than all others
    assert got[10]["text"] == accent  # only A-Z fold, so É and é differ and four documents are too few
    assert got[21]["text"] == got[22]["text"] == ""


def test_line_dedup_of_an_empty_table(spark):
    assert drop_repeated_lines(_frame(spark, [])).count() == 0


def test_benchmark_windows_match_brute_force(spark):
    rng, size = random.Random(3), 4
    words = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(i, words(rng.randint(1, 9))) for i in range(12)] + [(50, None), (51, "..."), (None, "zz, zz")]
    texts = [(i, words(rng.randint(1, 60)).upper()) for i in range(40)] + [(90, None), (91, ""), (92, "q zz zz q")]
    found = find_benchmark_text(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"), size)
    got = {r["doc_id"]: r["found"] for r in found.collect()}
    windows = [(i, w[a:a + size]) for i, t in items if (w := re.findall("[a-z]+", t or ""))
               for a in range(max(1, len(w) - size + 1))]
    for i, text in texts:
        own, hit, ids = re.findall("[a-z]+", (text or "").lower()), set(), set()
        for (item, window), a in itertools.product(windows, range(len(own))):
            if own[a:a + len(window)] == window:
                hit |= set(range(a, a + len(window)))
                ids |= {str(item)} - {"None"}
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["item_ids"]) == (len(own), len(hit), sorted(ids))
        assert got[i]["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_a_benchmark_in_many_blocks_gives_the_same_result(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = spark.createDataFrame([(i, words(rng.randint(1, 12))) for i in range(30)] * 2 + [(99, None)], "item_id long, text string")
    texts = [(i, words(rng.randint(0, 80))) for i in range(30)] + [(0, words(10)), (50, None), (51, "a b c " * 20_000)]
    docs = _frame(spark, texts).withColumn("found", F.lit("clashing name"))
    whole, dealt = (sorted(find_benchmark_text(docs, items, 5, block_bytes=size).select("doc_id", "text", "found").collect(),
                           key=str) for size in (1 << 20, 200))
    assert whole == dealt
    assert any(r["found"]["n_hit"] for r in whole)
    assert find_benchmark_text(docs, items.limit(0), into="hits").filter("hits.n_hit > 0 or found != 'clashing name'").count() == 0


def test_quoted_items_can_be_cut_from_long_documents(spark):
    item, rest = "What is the capital of Peru", "é own words, " * 100
    texts = [(1, f"{rest}({item.upper()}?) {rest}{item}"), (2, rest), (3, None), (4, item)]
    found = find_benchmark_text(_frame(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert not found.filter("doc_id = 1").first()["found"]["contaminated"]
    got = {r["doc_id"]: r["text"] for r in cut_benchmark_text(found).collect()}
    assert got == {1: f"{rest}(?) {rest}", 2: rest, 3: None, 4: ""}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts, base = [], [f"w{rng.randint(0, 999)}" for _ in range(120)]
    for i in range(40):  # copies of one text, each with some words changed, so that links form chains
        own = list(base)
        for _ in range(rng.randint(0, 5)):
            own[rng.randrange(len(own))] = f"x{rng.randint(0, 999)}"
        texts.append((i + 10, " ".join(own)))
    texts += [(60, "one two"), (61, "One  TWO"), (62, "one"), (63, None), (64, " \n"), (None, "one two")]
    sets = {i: frozenset(tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else frozenset()
            for i, t in texts if i is not None}
    label = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = near_duplicate_groups(_frame(spark, texts)).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        (i, len(sets[i]), label[i], label[i] == i) for i in sets} | {(None, 1, None, True)}


def test_rarest_runs_bring_all_links_together_and_few_others(spark):
    rng = random.Random(9)
    texts, base = [], [f"w{rng.randint(0, 999)}" for _ in range(150)]
    for i in range(60):  # copies of one text, cut short and changed so that most pairs are just under the limit
        own = base[:rng.randint(125, 150)]
        for _ in range(rng.randint(0, 5)):
            own[rng.randrange(len(own))] = f"x{rng.randint(0, 999)}"
        texts.append((i, " ".join(own)))
    sets = {i: {tuple(w[a:a + 5]) for a in range(len(w) - 4)} for i, t in texts if (w := t.split())}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2)}
    frame = spark.createDataFrame(texts, "id long, text string").withColumn("text", F.col("text").cast("binary"))
    pairs = _pairs_by_rarest_runs(_rarest_runs(frame, 75).withColumn("component", F.col("id")), 75)
    got = {tuple(r) for r in pairs.distinct().collect()}
    assert {p for p, share in alike.items() if share >= 0.75} <= got
    assert len(got) < len(alike)


def test_secrets_by_form_and_by_look(spark):
    # The keys, tokens and passwords here are random strings made up for this test.
    rng = random.Random(1)
    draw = lambda n: "".join(rng.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(n))
    plain = "internationalization configurationmanagerfactory responsibilitiesandmore "
    texts = [(i, f"é {plain} api_key = '{draw(30)}'") for i in range(60)]
    texts += [(100, f"{plain}{draw(40)} end"), (101, None), (102, "password=short token: abcdefabcdef0123")]
    got = {r["doc_id"]: r for r in find_secrets(_frame(spark, texts)).select(
        "doc_id", spans_text("known").alias("known"), spans_text("spans").alias("spans")).collect()}
    start = len(plain)
    assert (got[100]["known"], got[100]["spans"]) == ("", f"random:{start}:{start + 40}")
    assert got[101]["spans"] == ""
    assert got[102]["known"] == "assign:15:38,hex:22:38"
    assert got[0]["spans"] == got[0]["known"] == f"assign:{texts[0][1].index('api_key')}:{len(texts[0][1]) - 1}"


def test_known_secrets_match_plain_patterns(spark):
    """Random pieces, some of which look like keys or passwords; all made up for this test."""
    rng = random.Random(6)
    pieces = ["password", "API_KEY", "token", "=", ": ", '"', "AKIA", "ABCDEFGHIJKLMN0123", "0123456789abcdef", "deadbeef", " ", "é", "/x.", "\n"]
    texts = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 60)))) for i in range(200)]
    texts += [texts[0], (300, None), (301, "0123456789abcdef é" * 30_000)]
    forms = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 2, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 18), "hex": (r"[0-9a-f]+", 0, 0, 16)}
    expected = []
    for i, text in texts:
        spans = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, flags, group, least)) in enumerate(forms.items())
                 for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
        expected.append((i, ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))))
    found = find_secrets(_frame(spark, texts)).select("doc_id", spans_text("known"), "spans")
    assert sorted((r[0], r[1]) for r in found.collect()) == sorted(expected)
    assert find_secrets(_frame(spark, [])).count() == 0


def test_random_words_beside_many_known_secrets_are_found(spark):
    """Only words that touch no known form count.  The keys are random and made up for this test."""
    rng = random.Random(7)
    hexes = lambda n: " ".join("%016x" % rng.getrandbits(64) for _ in range(n))
    draw = lambda n: "".join(rng.choice("ghijkmnpqrstuvwxyzGHJKLMNPQRSTUVWXYZ") for _ in range(n))
    known = [(i, f"internationalization responsibilitiesandmore token={draw(30)}") for i in range(80)]
    text = f"{hexes(700)} {draw(60)} {hexes(700)} {draw(30)}0123456789abcdef"
    spans = find_secrets(_frame(spark, [*known, (100, text)])).filter("doc_id = 100").first()["spans"]
    assert len(spans) == 1402
    assert [(s["start"], s["end"]) for s in spans if s["kind"] == "random"] == [(700 * 17, 700 * 17 + 60)]


def test_toxicity_tells_held_out_texts_apart(spark):
    rng = random.Random(2)  # "blarg" and "zonk" stand for toxic words
    text = lambda bad: " ".join(rng.choice(["blarg", "zonk"]) if bad and rng.random() < 0.1 else f"w{rng.randint(0, 300)}" for _ in range(80))
    kinds = {i: i % 5 == 0 for i in range(600)}
    docs = _frame(spark, [(i, text(bad)) for i, bad in kinds.items()] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in kinds.items() if i < 300] + [(900, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select("doc_id", model.score("text").alias("s")).collect()}
    right = collections.Counter((scores[i] >= 0.7) == bad for i, bad in kinds.items() if i >= 300)
    assert right[True] >= 0.95 * 300
    assert 0 <= scores[900] == scores[901] < 0.7
    none = fit_toxicity(docs, labels.filter(F.col("toxic") == 0))
    assert docs.select(F.max(none.score("text"))).first()[0] == pytest.approx(0, abs=1e-6)
