"""Each operator applied to the tables of a dataset folder, with results as ids and digests."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm.clustering import cluster_vectors
from folioscope.llm.decontamination import find_benchmark_text
from folioscope.llm.fill_in_middle import fill_in_middle, restored
from folioscope.llm.line_dedup import drop_repeated_lines
from folioscope.llm.lm_scoring import cross_entropy_difference
from folioscope.llm.near_duplicates import near_duplicate_groups
from folioscope.llm.neighbours import nearest_neighbours
from folioscope.llm.packing import pack_documents
from folioscope.llm.secret_scan import find_secrets, spans_text
from folioscope.llm.sharding import hilbert_shards
from folioscope.llm.token_counts import token_count
from folioscope.llm.toxicity import ToxicityModel, fit_toxicity
from folioscope.llm.url_filter import judge_urls

#: Documents that score at least this count as toxic.
TOXIC = 0.7
#: The file, among those in the folder TOKENIZER_DIR, that documents are packed with.
TOKENIZER = "byte_bpe_50k.json"
#: The file that tokens are counted with, and the most tokens that fit into a context.
COUNTED_TOKENIZER, CONTEXT = "word_bpe_49k.json", 2048
#: Hosts and paths that are decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out() -> Column:
    """A third of all documents, by a checksum of their ids, whose labels no model may learn."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because other documents hold them too."""
    kept = drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learned without the held-out third of the documents."""
    return fit_toxicity(documents.filter(~_held_out()), labels.filter(~_held_out()))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, by a model that has not seen the held-out third."""
    documents = _table(spark, root, "documents")
    model = toxicity_model(documents, _table(spark, root, "labels"))
    return documents.select("doc_id", _held_out().alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and whether that is too much."""
    found = find_benchmark_text(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ",").cast("binary"), 256).alias("items_sha256"), "found.contaminated")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it stands for it."""
    return near_duplicate_groups(_table(spark, root, "documents"))


def packing(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(_table(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")


def sharding(spark: SparkSession, root: str) -> DataFrame:
    """Eight equally long shards of documents, sorted along a curve through source, language and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    shards = hilbert_shards(rows, ["source", "lang", "size"], ["doc_id", "text_crc32"], 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is allowed, by rule or by the look of its url."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many secrets of each form every document holds, and where secrets stand."""
    found = find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans_text("known").cast("binary"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def lm_scoring(spark: SparkSession, root: str) -> DataFrame:
    """How much more each document resembles the ones labelled good than the whole corpus."""
    good = _table(spark, root, "labels").filter("quality = 1").select("doc_id")
    return cross_entropy_difference(_table(spark, root, "documents"), good)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def clustering(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, how far it lies from the centroid, and how tight clusters are."""
    found, centroids = cluster_vectors(_table(spark, root, "embeddings"))
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", *clusters.columns[1:])


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, and whether that is more than a context holds."""
    count = token_count("text", f"{os.environ['TOKENIZER_DIR']}/{COUNTED_TOKENIZER}")
    return _table(spark, root, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), count.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def filled_middles(spark: SparkSession, root: str) -> DataFrame:
    """Where each document was cut to have its middle filled in, and checksums of the result and of the text restored."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = fill_in_middle(_table(spark, root, "documents").select("doc_id", "text"), draws)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "middle.n", "middle.form", F.col("middle.prefix").alias("prefix_chars"),
                      F.col("middle.middle").alias("middle_chars"), digest(F.col("middle.output")).alias("output_sha256"),
                      digest(restored(F.col("middle.output"), F.col("middle.form"))).alias("restored_sha256"))
