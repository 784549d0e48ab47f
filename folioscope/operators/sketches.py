"""Approximate answers with bounded memory: quantiles, distinct counts, heavy hitters.

All three aggregate map-side into fixed-size summaries (a quantile sketch, a
HyperLogLog register set, a bounded set of counters), so a hot item or
mechanic costs one small summary per task, never a whole group in memory.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.labels import is_part_sale


def _part_sales(core: DataFrame) -> DataFrame:
    return core.filter(is_part_sale() & F.col("descripcion").isNotNull())


def item_price_quantiles_approx(core: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each part's sale amount, with the exact line count.

    ``percentile_approx`` keeps a sketch whose rank error is at most
    ``lines / accuracy`` and always returns one of the item's own amounts.
    """
    sales = _part_sales(core).filter(F.col("monto").isNotNull())
    q = F.percentile_approx("monto", [0.25, 0.5, 0.75], accuracy)
    return (
        sales.groupBy("descripcion")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("descripcion", "lines",
                *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])
    )


def distinct_customers_approx(core: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per mechanic and month, never above the line count.

    HyperLogLog++ with relative standard deviation ``rsd``; small groups are
    counted almost exactly by its sparse representation.
    """
    lines = core.filter(F.col("mecanico").isNotNull() & F.col("cliente").isNotNull() & F.col("fecha").isNotNull())
    return (
        lines.groupBy("mecanico", F.trunc("fecha", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("cliente", rsd).alias("_est"))
        .withColumn("customers", F.least(F.col("_est"), F.col("lines")).cast("bigint"))
        .drop("_est")
    )


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches of names.

    Each batch's exact counts are merged into at most ``counters`` counters;
    when there are more, the (counters+1)-th largest count is subtracted from
    all and non-positive ones dropped.  Counts then undercount by at most
    rows / (counters + 1).  The partition's row total is emitted with a NULL
    name.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            names = batch["descripcion"]
            rows += len(names)
            summary = summary.add(names.value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"descripcion": summary.index.astype(object), "n": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"descripcion": [None], "n": [rows]})], ignore_index=True)

    return summarize


def frequent_items_approx(core: DataFrame, report_share: float = 0.001, error_share: float = 0.0005) -> DataFrame:
    """Part names sold on the most lines, from one pass with bounded memory.

    Every name above ``report_share`` of the N sale lines is reported, none
    below ``error_share``; estimates are off by at most ``error_share * N``.
    Each partition keeps ``ceil(1 / error_share)`` counters; summaries from
    all partitions are added up, which keeps the same error bound.
    """
    counters = int(round(1 / error_share))
    names = _part_sales(core).select("descripcion")
    summaries = names.mapInPandas(_misra_gries(counters), "descripcion string, n long")
    merged = summaries.groupBy("descripcion").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    total = merged.filter(F.col("descripcion").isNull()).agg(F.sum("n")).first()[0] or 0
    return (
        merged.filter(F.col("descripcion").isNotNull() & (F.col("n") >= F.lit(error_share * total)))
        .select("descripcion", F.col("n").cast("bigint").alias("est_lines"))
    )
