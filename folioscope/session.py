"""Session settings and the shared work folder.

Jobs that write (layers, reports, archives, stream checkpoints) need storage
every executor can reach.  That is the folder the cluster names in
``spark.checkpoint.dir``; this module reads it from the session and hands out
fresh, uniquely named subfolders so concurrent or repeated runs never share
output paths.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "folioscope",
                  conf: dict | None = None) -> SparkSession:
    """A session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write need a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder path under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs start from these files, so a lost executor costs a task, not
    the work before it, and adaptive execution can split hot join keys.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
