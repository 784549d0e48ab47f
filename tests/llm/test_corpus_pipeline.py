"""All stages of the corpus pipeline on a small made-up corpus, against what each stage is for."""

import random

import corpus_pipeline
from folioscope.session import run_folder

REPEATED = "Readers can write to the editor about anything that they find in these pages."


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def _corpus(spark):
    """Documents by what should happen to them; words, insults and items are made up."""
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "blmnprst" for b in "aeiou" for c in "bdklmnrst"]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts, labels = {}, []
    for i in range(120):
        toxic = i % 6 == 0
        texts[i] = prose(60) + " " + " ".join(rng.choice(["grobnik", "schurkel", "vuilbek"]) for _ in range(25 * toxic))
        labels.append((i, 1, int(toxic)))
    for i in range(1, 12, 2):
        texts[i] += f"\n{REPEATED}"  # odd numbers, so none of them is toxic
    texts[200] = texts[13]
    near = texts[14].split()
    texts[201] = " ".join([*near[:-1], "changed"])
    item = prose(30)
    texts[202] = prose(20) + " " + item
    texts |= {203: "", 204: None, 205: prose(3000)}
    folder = run_folder(spark, "corpus")
    _write(spark, folder, "documents", [(i, t, "xx", "made up", len(t or "")) for i, t in texts.items()],
           "doc_id long, text string, lang string, source string, n_chars long")
    _write(spark, folder, "labels", labels, "doc_id long, quality int, toxic int")
    _write(spark, folder, "benchmark", [(1, item)], "item_id long, text string")
    return folder, texts


def test_each_stage_takes_out_what_it_is_for(spark):
    folder, texts = _corpus(spark)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        path = run_folder(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r["doc_id"]: r.asDict().get("text") for r in docs.collect()}
    toxic = {i for i in range(120) if i % 6 == 0}
    assert set(kept["toxicity"]) == set(texts) - toxic
    changed = {i for i, t in kept["line_dedup"].items() if t != (texts[i] or "")}
    assert changed == {1, 3, 5, 7, 9}  # the latest document keeps the line
    assert set(kept["near_duplicates"]) == set(kept["line_dedup"]) - {200, 201}
    assert set(kept["decontamination"]) == set(kept["near_duplicates"]) - {202}
    assert set(kept["packing"]) == set(kept["decontamination"])
    pieces = docs.collect()
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) <= 1024


def test_an_empty_corpus_gives_no_sequences(spark):
    folder = run_folder(spark, "corpus")
    _write(spark, folder, "documents", [], "doc_id long, text string, lang string, source string, n_chars long")
    _write(spark, folder, "labels", [], "doc_id long, quality int, toxic int")
    _write(spark, folder, "benchmark", [], "item_id long, text string")
    assert corpus_pipeline.run(spark, folder).count() == 0
