"""Order profits corrected for parts whose purchase was never recorded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.measures import guarded_ratio
from folioscope.operators.items import item_reconciliation, sold_not_purchased
from folioscope.operators.positions import lower_medians
from folioscope.operators.summary import order_summary
from folioscope.session import stored


def estimate_missing_costs(ledger: DataFrame) -> DataFrame:
    """Each order's profit, less what its parts without a purchase have probably cost.

    ``ledger`` has normalised text, so items compare however they were written.  An
    item's usual cost is the lower median share of its price, over orders that
    both bought and sold it above 0.  Items without such an order take the median
    of all, or 0 if there is none.  The row without a folio has 0 in all measures.
    """
    both = item_reconciliation(ledger).filter("venta_ref > 0 and costo_ref > 0").select(
        "descripcion", (F.col("costo_ref").cast("double") / F.col("venta_ref").cast("double")).alias("share"))
    both = stored(both, "cost-shares")
    usual = lower_medians(both, [], "share").first()
    usual = usual["share"] if usual else 0.0
    missing = sold_not_purchased(ledger).filter("folio is not null").join(lower_medians(both, ["descripcion"], "share"), "descripcion", "left")
    cost = F.coalesce(F.col("venta_ref").cast("double"), F.lit(0.0)) * F.coalesce("share", F.lit(usual))
    costs = missing.groupBy("folio").agg(F.sum(cost).alias("cost"))
    profit = F.col("utilidad_total").cast("double") - F.col("costo_estimado")
    return order_summary(ledger, sort=False).join(costs, "folio", "left").select(
        "folio", "total_venta", "utilidad_total", F.coalesce("cost", F.lit(0.0)).alias("costo_estimado")).withColumn(
        "utilidad_corregida", profit).withColumn("pct_corregida", guarded_ratio(F.col("utilidad_corregida"), F.col("total_venta")))
