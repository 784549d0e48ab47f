"""From raw documents to packed training sequences, in stages that each start from stored files.

Toxic documents go first, then lines that many documents repeat, then near
copies, then documents that hold benchmark text.  What is left is packed.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.llm import queries
from folioscope.llm.decontamination import find_benchmark_text
from folioscope.llm.line_dedup import drop_repeated_lines
from folioscope.llm.near_duplicates import near_duplicate_groups
from folioscope.llm.packing import pack_documents
from folioscope.llm.tables import only_ids
from folioscope.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(model.score("text") < queries.TOXIC)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others keep for them; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).select(docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = stored(near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id"), "copies")
    return only_ids(docs, copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than the permitted share is benchmark text."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), into="_benchmark_text")
    return found.filter(~F.col("_benchmark_text.contaminated")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER}")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
