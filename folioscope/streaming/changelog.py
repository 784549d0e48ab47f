"""What each micro-batch of a stream found, as plain Parquet with one folder for each batch.

A batch that is replayed after a restart overwrites its own folder, so nothing
is stored twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.sources.tables import read_parquet_or_none


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all micro-batches so far, with their ``batch_id``."""
    schema = StructType(list(schema.fields)).add("batch_id", "long")
    stored = read_parquet_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def latest(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from the last batch that has one.

    An aggregation with partial results, so a key that changes in every batch is
    no burden to one task.
    """
    values = [c for c in batches.columns if c not in (*keys, "batch_id")]
    return batches.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row")).select(*keys, "_row.*")
