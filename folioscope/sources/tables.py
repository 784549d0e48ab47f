"""Parquet tables of a dataset folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def ledger_core(spark: SparkSession, root: str) -> DataFrame:
    """The typed ledger: one row per ledger line, nine columns."""
    return read_table(spark, root, "ledger_core")


def ledger_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw ledger: the same nine columns, all text as loaded."""
    return read_table(spark, root, "ledger_raw")


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Worksheet export rows: export id, row number, export time, nine headers and notes."""
    return read_table(spark, root, "sheet_rows")


def read_parquet_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read Parquet files at ``path`` with ``schema``, or None when nothing is stored there yet."""
    try:
        df = spark.read.schema(schema).option("basePath", path).parquet(path)
        df.schema  # resolves the files now, so a missing path shows up here
        return df
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
