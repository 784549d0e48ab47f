"""Exact positions under skew, the summary upsert, and the database-side summary.

Rows below are made up for the tests.
"""

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from folioscope.operators.positions import positions
from folioscope.operators.quality import folio_gaps, item_medians
from folioscope.operators.summary import order_summary
from tests.ledgers import core_frame

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def test_positions_match_row_number_with_a_hot_group(spark):
    # One group holds most rows and spans many range partitions; NULL keys are a group too.
    hot = [("hot", i % 997, i) for i in range(6000)]
    cold = [(f"g{i % 40}", i % 13, i) for i in range(1500)] + [(None, i, i) for i in range(30)]
    df = spark.createDataFrame(hot + cold, "g string, v int, id int").repartition(9)
    got = positions(df, ["g"], ["v", "id"], partitions=12)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert got.select("g", "id", "pos").exceptAll(want.select("g", "id", F.col("pos").cast("long"))).isEmpty()
    assert got.count() == df.count()


def test_global_positions(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 3, 9, 1, 7, 7, 7]], "v int")
    got = sorted((r["pos"], r["v"]) for r in positions(df, [], ["v"], partitions=3).collect())
    assert [v for _, v in got] == [1, 3, 3, 5, 7, 7, 7, 9]
    assert [p for p, _ in got] == list(range(1, 9))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_folio_gaps_reach_beyond_long_folios(spark):
    folios = ["3", "0005", "9" * 45, "1" + "0" * 40, "7x"]
    core = core_frame(spark, [("2025-02-01", f, "L", "V", "R", "VENTA", "REFACCION", "tapa", "1.00") for f in folios])
    assert _rows(folio_gaps(core)) == [(4, 4, 1), (6, None, None)]


def test_medians_and_positions_with_repeated_values(spark):
    rows = [("a", v) for v in [5, 5, 5, 5, 9, 1]] + [("b", 1), ("b", 2), ("b", 2), ("b", 4)] + [("c", 1), ("c", 4)]
    got = {r["g"]: (r["median"], r["lines"], r["low"], r["high"])
           for r in item_medians(spark.createDataFrame(rows, "g string, v int"), "g", "v").collect()}
    assert got == {"a": (5.0, 6, 5, 5), "b": (2.0, 4, 2, 2), "c": (2.5, 2, 1, 4)}
