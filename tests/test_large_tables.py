"""What keeps jobs even and small on large ledgers, on made-up lines."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from folioscope.operators import baskets, normalizing, quality
from tests.ledgers import CORE_SCHEMA


def lines(spark, *rows):
    """Part sales with the given ``folio, cliente, descripcion`` and amounts from 1 up."""
    return spark.createDataFrame([(date(2025, 1, 1), folio, car, "v", "m", "VENTA", "REFACCION", item, Decimal(i))
                                  for i, (folio, car, item) in enumerate(rows, 1)], CORE_SCHEMA)


def plan(df):
    return df._jdf.queryExecution().toString()


def test_lines_of_a_common_name_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(normalizing, "COMMON", 100)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        names = ["filtro"] * 300 + ["FILTRO"] * 150 + [None] * 300 + ["bujía"] * 3 + ["bujia"] * 2
        core = normalizing.normalize_text(lines(spark, *[("1", "c", name) for name in names]))
        tasks = core.groupBy(F.spark_partition_id().alias("task"), "descripcion").count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    total = lambda name: sum(r["count"] for r in tasks if r["descripcion"] == name)
    assert (total("filtro"), total(None), total("bujía")) == (450, 300, 5)
    assert max(r["count"] for r in tasks) < 150


def test_item_pairs_are_counted_by_number_and_named_in_order(spark):
    core = lines(spark, *[(str(i), "c", item) for i in range(4) for item in ("b", "a", "c")[:3 if i < 2 else 2]], ("9", "c", "a"))
    pairs = baskets.item_pairs(core, min_orders=2)
    assert "keys=[item_a" not in plan(pairs)
    assert {tuple(r) for r in pairs.collect()} == {("a", "b", 4, 0.8, 0.8), ("a", "c", 2, 0.4, 0.4), ("b", "c", 2, 0.4, 0.5)}


def test_only_lines_with_a_repeated_hash_are_compared_whole(spark):
    core = lines(spark, ("1", None, "a"), (None, "1", "a"), ("2", "c", "b"))
    twice = quality.duplicate_lines(core.unionAll(core.filter("folio = '1'")))
    assert "LeftSemi" in plan(twice)
    assert [(r["folio"], r["cliente"], r["copies"]) for r in twice.collect()] == [("1", None, 2)]
