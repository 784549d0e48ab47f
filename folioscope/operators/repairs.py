"""Labor that was done again on the same car soon after."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.config import COUNTER_FOLIO
from folioscope.functions.amounts import is_blank
from folioscope.functions.labels import is_labor_sale
from folioscope.session import stored


def repeat_repairs(core: DataFrame, within: int = 90) -> DataFrame:
    """Repairs of a car that another order repeated 1 to ``within`` days later, with the earliest such repeat.

    A car is an exact pair of customer and vehicle, a repair all labor sold on an
    order under one exact name, dated by its first line.  Of repeats on the same
    day, the one with the smallest folio counts.  Counter sales, and orders
    without a folio, customer or vehicle, are left out.

    Repairs of a car on one day are summed up first, and each day looks only at the
    next one.  So no repairs are paired, and a car never has more rows than days.
    """
    lines = core.filter(~is_blank("folio") & (F.col("folio") != COUNTER_FOLIO))
    orders = lines.groupBy("folio").agg(*[F.max(c).alias(c) for c in ("cliente", "vehiculo", "mecanico")])
    orders = orders.filter(~is_blank("cliente") & ~is_blank("vehiculo"))
    repairs = lines.filter(is_labor_sale() & ~is_blank("descripcion")).groupBy("folio", "descripcion").agg(
        F.min("fecha").alias("fecha")).filter("fecha is not null")
    repairs = stored(repairs.join(orders, "folio"), "repairs")
    work = ["cliente", "vehiculo", "descripcion"]
    days = repairs.groupBy(*work, "fecha").agg(F.min(F.struct("folio", "mecanico")).alias("order"))
    following = F.lead(F.struct("fecha", "order")).over(Window.partitionBy(*work).orderBy("fecha"))
    again = days.withColumn("next", following).select(
        *work, "fecha", F.col("next.order.folio").alias("folio_again"), F.col("next.order.mecanico").alias("mecanico_again"),
        F.col("next.fecha").alias("fecha_again"), F.datediff("next.fecha", "fecha").alias("days")).filter(F.col("days") <= within)
    return repairs.join(stored(again, "repeats"), [*work, "fecha"]).select(
        "folio", "descripcion", "cliente", "vehiculo", "mecanico", "fecha", "folio_again", "mecanico_again", "fecha_again", "days")
