"""Monthly pay of mechanics, settled against what the worksheet said a month earlier."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.config import LABOR_RATE
from folioscope.functions.amounts import is_blank, strip_outer
from folioscope.functions.labels import is_labor_sale
from folioscope.operators.history import monthly_changes, with_quiet_months
from folioscope.session import stored

PAY = "decimal(38,4)"


def settle_mechanic_pay(exports: DataFrame, rate: Decimal = LABOR_RATE) -> DataFrame:
    """What each mechanic has earned by the end of each month of exports, and what is still to be paid.

    An order pays ``rate`` of its labor to one mechanic, the greatest name among its
    lines.  ``payment`` settles what changed since the month before: ``new_orders``
    are orders that were not in the worksheet then, ``corrections`` all else.
    Lines without a folio wait until it is filled in.

    Works on changes per order, mechanic and month, of which even the order with
    the most lines has few.
    """
    lines = monthly_changes(exports).filter(~is_blank("folio")).withColumn("mecanico", F.upper(strip_outer(F.col("mecanico"))))
    labor = F.when(is_labor_sale(), F.coalesce("monto", F.lit(0)) * F.col("sign")).otherwise(0)
    changes = stored(lines.groupBy("folio", "mecanico", "as_of").agg(F.sum("sign").alias("lines"), F.sum(labor).alias("labor")), "pay-changes")
    # Every mechanic of an order, in every month in which the order changed.
    every = changes.select("folio", "mecanico").distinct().join(changes.select("folio", "as_of").distinct(), "folio")
    upto = Window.partitionBy("folio", "mecanico").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c)
    standing = every.join(changes, ["folio", "mecanico", "as_of"], "left").select("folio", "mecanico", "as_of", total("lines"), total("labor"))
    orders = standing.groupBy("folio", "as_of").agg(
        F.max(F.when(F.col("lines") > 0, F.col("mecanico"))).alias("mecanico"),
        (F.sum("labor").cast("decimal(28,2)") * F.lit(rate)).cast(PAY).alias("pay"), (F.sum("lines") > 0).alias("there"))
    before = F.lag(F.struct("mecanico", "pay", "there")).over(Window.partitionBy("folio").orderBy("as_of"))
    orders = orders.withColumn("before", before).withColumn("known", F.coalesce("before.there", F.lit(False)))
    none = F.lit(0).cast(PAY)
    now = F.struct("mecanico", F.col("pay").alias("payment"), F.when(F.col("known"), none).otherwise(F.col("pay")).alias("new_orders"))
    then = F.struct(F.col("before.mecanico").alias("mecanico"), (-F.col("before.pay")).cast(PAY).alias("payment"), none.alias("new_orders"))
    moves = orders.select("as_of", F.inline(F.array_compact(F.array(F.when(F.col("there"), now), F.when(F.col("known"), then)))))
    paid = stored(moves.groupBy("mecanico", "as_of").agg(
        F.sum("payment").cast(PAY).alias("payment"), F.sum("new_orders").cast(PAY).alias("new_orders")), "payments")
    months = with_quiet_months(paid, exports, "mecanico").fillna(0, ["payment", "new_orders"])
    earned = F.sum("payment").over(Window.partitionBy("mecanico").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0))
    return months.withColumn("earned", earned.cast(PAY)).select(
        "as_of", "mecanico", "earned", (F.col("earned") - F.col("payment")).cast(PAY).alias("paid_before"), "payment", "new_orders",
        (F.col("payment") - F.col("new_orders")).cast(PAY).alias("corrections"))
