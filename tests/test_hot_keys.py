"""Joins and writes that must hold when one key has a large share of all lines."""

import datetime
import os

from pyspark.sql import functions as F

from folioscope.operators.quality import late_entries


def _lines(spark, n):
    """Made-up ledger lines, four in five of them on one folio, over forty days."""
    text = {c: F.lit("x") for c in ("cliente", "vehiculo", "mecanico", "movimiento", "concepto")}
    return spark.range(0, n, 1, 16).select(
        F.date_add(F.lit(datetime.date(2024, 1, 1)), (F.col("id") % 40).cast("int")).alias("fecha"),
        F.when(F.col("id") % 5 > 0, "HOT").otherwise(F.col("id").cast("string")).alias("folio"),
        *(v.alias(c) for c, v in text.items()),
        F.sha2(F.col("id").cast("string"), 256).alias("descripcion"), F.lit(1).cast("decimal(18,2)").alias("monto"))


def test_late_entries_split_a_hot_order(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        late = late_entries(_lines(spark, 40_000))
        # The hot order starts on the second day; every fifth line is an order of its own.
        assert len(late.collect()) == sum(1 for i in range(40_000) if i % 5 and i % 40 - 1 > 30)
        assert "skew=true" in late._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
