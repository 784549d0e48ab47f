"""Parts sold without a purchase on their order, traced to parts bought for other orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.amounts import is_blank
from folioscope.functions.labels import is_part_purchase, is_part_sale
from folioscope.operators.items import KEY, unmatched_bought, unmatched_sold
from folioscope.session import stored


def _numbered_units(moves: DataFrame) -> DataFrame:
    """Add ``unit`` to each move: of an arrival its number among the item's, of a sale the number it takes, if any.

    With a balance that rises by one for each arrival and falls by one for each
    sale, a sale finds nothing exactly when it brings the balance below all it was
    before.  Sums and lowest points of ranges of rows add up, so an item with a
    large share of all rows is spread over many tasks.
    """
    order = ["fecha", "sale", "folio"]  # what arrives on the day of a sale is there in time
    step, arrival = F.when(F.col("sale"), -1).otherwise(1), F.when(F.col("sale"), 0).otherwise(1)
    ranged = moves.repartitionByRange("descripcion", *order).withColumn("_range", F.spark_partition_id())
    rows = Window.partitionBy("_range", "descripcion").orderBy(*order)
    upto, before = rows.rowsBetween(Window.unboundedPreceding, 0), rows.rowsBetween(Window.unboundedPreceding, -1)
    local = stored(ranged.withColumns({"_balance": F.sum(step).over(upto), "_came": F.sum(arrival).over(upto)}).withColumn(
        "_low", F.min("_balance").over(before)), "stock-moves")
    ends = local.groupBy("_range", "descripcion").agg(
        F.sum(step).alias("sum"), F.sum(arrival).alias("came"), F.min("_balance").alias("low"))
    earlier = Window.partitionBy("descripcion").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns({"_sum": F.coalesce(F.sum("sum").over(earlier), F.lit(0)),
                             "_earlier": F.coalesce(F.sum("came").over(earlier), F.lit(0))})
    ends = ends.withColumn("_lowest", F.min(F.col("_sum") + F.col("low")).over(earlier))
    balance, came = F.col("_sum") + F.col("_balance"), F.col("_earlier") + F.col("_came")
    lowest = F.least(F.lit(0), "_lowest", F.col("_sum") + F.col("_low"))  # leaves out what is NULL
    # What came, less what is left, has been taken.
    unit = F.when(~F.col("sale"), came).when(balance >= lowest, came - (balance - lowest))
    return local.join(ends.drop("sum", "came", "low"), ["_range", "descripcion"]).select(*moves.columns, unit.alias("unit"))


def trace_missing_purchases(core: DataFrame) -> DataFrame:
    """For each part sold without a purchase on its order, the leftover purchase that it was taken from.

    Leftovers are parts bought for an order that never sold them.  Each item of an
    order is one unit.  By date, then folio, each sale takes the oldest unit of
    exactly the same item that is left and was there by then.  Sales without a
    date or a unit have no purchase.  Lines without a folio or item name don't count.
    """
    sale, buy = is_part_sale(), is_part_purchase()
    lines = core.filter((sale | buy) & F.col("folio").isNotNull() & ~is_blank("descripcion"))
    date = lambda side: F.min(F.when(side, F.col("fecha")))
    amount = lambda side: F.sum(F.when(side, F.col("monto")))
    sides = lines.groupBy(*KEY).agg(
        F.bool_or(sale).alias("sold"), F.bool_or(buy).alias("bought"), amount(sale).alias("venta_ref"),
        amount(buy).alias("costo_ref"), date(sale).alias("fecha_venta"), date(buy).alias("fecha_compra"))
    alone = stored(sides.filter(unmatched_sold() | unmatched_bought()), "unmatched-items")
    sales = alone.filter("sold").select(*KEY, F.col("fecha_venta").alias("fecha"), F.col("venta_ref").alias("monto"), F.lit(True).alias("sale"))
    stock = alone.filter("bought").select(*KEY, F.col("fecha_compra").alias("fecha"), F.col("costo_ref").alias("monto"), F.lit(False).alias("sale"))
    moves = stored(_numbered_units(sales.unionByName(stock).filter("fecha is not null")), "stock")
    units = moves.filter("not sale").select("descripcion", "unit", F.col("folio").alias("folio_compra"),
                                            F.col("fecha").alias("fecha_compra"), F.col("monto").alias("costo_ref"))
    dated = moves.filter("sale").select(*KEY, "fecha", "monto", "unit")
    undated = sales.filter("fecha is null").select(*KEY, "fecha", "monto", F.lit(None).cast("long").alias("unit"))
    return dated.unionByName(undated).join(units, ["descripcion", "unit"], "left").select(
        *KEY, F.col("fecha").alias("fecha_venta"), F.col("monto").alias("venta_ref"), "folio_compra", "fecha_compra", "costo_ref")
