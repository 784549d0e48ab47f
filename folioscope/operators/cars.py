"""What was done to each car and when it is due again, and lines without an order given back to it.

All functions take a typed ledger with normalised text, see
:func:`folioscope.operators.normalizing.normalize_text`, so a car is one pair of
customer and vehicle however it was written.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioscope.config import COUNTER_FOLIO, LEDGER_COLUMNS
from folioscope.functions.labels import is_labor_sale, is_part_sale
from folioscope.operators.positions import lower_medians
from folioscope.operators.summary import order_summary
from folioscope.session import stored

CAR = ["cliente", "vehiculo"]


def service_reminders(ledger: DataFrame) -> DataFrame:
    """When each car is next due for each service that it has had.

    A service comes round after the usual time between two of its kind: the lower
    median over all cars, in days.  Services that no car has had twice are left out.
    Several orders for the same service on one day count once.
    """
    known = F.forall(F.array("folio", F.col("fecha").cast("string"), *CAR, "descripcion"), lambda c: c.isNotNull())
    orders = ledger.filter(is_labor_sale() & known).groupBy("folio", *CAR, "descripcion").agg(F.min("fecha").alias("fecha"))
    services = stored(orders.select(*CAR, "descripcion", "fecha").distinct(), "services")
    in_time = Window.partitionBy(*CAR, "descripcion").orderBy("fecha")  # a row a day at most
    gaps = services.select("descripcion", F.datediff(F.lead("fecha").over(in_time), "fecha").alias("usual_days"))
    usual = lower_medians(gaps.filter("usual_days is not null"), ["descripcion"], "usual_days")
    done = services.groupBy(*CAR, "descripcion").agg(F.count("*").alias("times"), F.max("fecha").alias("last_done"))
    return done.join(usual, "descripcion").select(
        *CAR, "descripcion", "times", "last_done", "usual_days", F.date_add("last_done", "usual_days").alias("due"))


def vehicle_service_book(ledger: DataFrame) -> DataFrame:
    """One row for each car with all its ``visits`` in time order: dates, mechanic, bill, work done and parts fitted.

    Counter sales, and orders without a customer or vehicle, are in no book.
    """
    lines = ledger.filter(F.col("folio") != COUNTER_FOLIO)
    named = lambda kind: F.array_sort(F.collect_set(F.when(kind, F.col("descripcion"))))
    work = lines.groupBy("folio").agg(named(is_labor_sale()).alias("labor"), named(is_part_sale()).alias("parts"))
    visits = order_summary(lines, sort=False).filter(F.col("cliente").isNotNull() & F.col("vehiculo").isNotNull()).join(work, "folio")
    visit = F.struct("folio", "fecha_inicio", "fecha_fin", "mecanico", "total_venta", "labor", "parts")
    # Structs sort by their first fields: visits without a date come last.
    placed = F.struct(F.col("fecha_inicio").isNull().alias("undated"), "fecha_inicio", "folio", visit.alias("visit"))
    return visits.groupBy(*CAR).agg(F.sort_array(F.collect_list(placed)).alias("visits")).select(
        *CAR, F.transform("visits", lambda v: v["visit"]).alias("visits"))


def recover_folios(ledger: DataFrame, within: int = 30) -> DataFrame:
    """The whole ledger, with lines that lack a folio given back to the order they belong to.

    That is the order with the same car's nearest line by date, at most ``within``
    days before or after.  If the nearest lines belong to several orders, or the
    line lacks its date, customer or vehicle, the folio stays NULL.  Adds
    ``recovered``, true for all lines that came without a folio, and ``days``, the
    distance to the nearest line if a folio was found.  Recovered lines help no others.
    """
    day = [*CAR, "fecha"]
    # A car never has more rows than days here, however many lines it has.
    days = ledger.filter(F.forall(F.array(*CAR, F.col("fecha").cast("string")), lambda c: c.isNotNull())).groupBy(*day).agg(
        F.min("folio").alias("low"), F.max("folio").alias("high"), F.bool_or(F.col("folio").isNull()).alias("asks"))
    orders = F.when(F.col("low").isNotNull(), F.struct("fecha", "low", "high"))
    in_time = Window.partitionBy(*CAR).orderBy("fecha")
    near = days.withColumns({
        "before": F.last(orders, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)),
        "after": F.first(orders, ignorenulls=True).over(in_time.rowsBetween(0, Window.unboundedFollowing))}).filter("asks")
    away: dict[str, Column] = {side: F.abs(F.datediff("fecha", f"{side}.fecha")) for side in ("before", "after")}
    nearest = F.least(*away.values())  # leaves out a side that is NULL
    ends = F.array_compact(F.flatten(F.array(*[
        F.when(away[side] == nearest, F.array(f"{side}.low", f"{side}.high")).otherwise(F.array().cast("array<string>"))
        for side in away])))
    found = near.select(*day, nearest.alias("_days"), F.array_distinct(ends).alias("_folios")).filter(
        (F.col("_days") <= within) & (F.size("_folios") == 1))
    found = stored(found.select(*day, "_days", F.col("_folios")[0].alias("_folio")), "recovered-folios")
    lines = ledger.withColumn("recovered", F.col("folio").isNull())
    asking = lines.filter("recovered").join(found, day, "left").withColumn("folio", F.col("_folio"))
    kept = lines.filter("not recovered").withColumn("_days", F.lit(None).cast("int"))
    columns = [*LEDGER_COLUMNS, F.col("_days").alias("days"), "recovered"]
    return kept.select(*columns).unionByName(asking.select(*columns))
