"""Streaming jobs over worksheet exports landing in a folder.

Exports land as Parquet files, and each micro-batch takes what has arrived.
Every job keeps its progress in a checkpoint folder: started again with the
same checkpoint it resumes where it stopped, and its sinks (the file sink, or
one folder for each batch) never repeat or drop a row.  Running totals live in
Spark's state store.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folioscope.config import LABOR_RATE, LEDGER_COLUMNS
from folioscope.functions.dates import parse_fecha
from folioscope.functions.labels import is_billed, is_part_purchase, is_part_sale
from folioscope.operators.cleaning import type_in_place
from folioscope.operators.summary import item_totals, summary_from_items
from folioscope.sources.sheets import map_headers
from folioscope.streaming import changelog

EXPORT_KEYS = ("export_id", "fila", "exported_at")
ITEM_KEYS = ["folio", "descripcion"]


def read_exports(spark: SparkSession, landing: str, schema: StructType | str,
                 files_per_batch: int | None = None) -> DataFrame:
    """The worksheet rows landing under ``landing`` as a stream.

    With ``files_per_batch``, a micro-batch takes that many files, the oldest first.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def sheet_text_rows(stream: DataFrame) -> DataFrame:
    """Export keys plus the nine headers as lower-case text columns."""
    return map_headers(stream, keep=EXPORT_KEYS)


def sheet_typed_rows(stream: DataFrame) -> DataFrame:
    """Export keys plus the nine ledger columns typed as the core ledger types them."""
    return type_in_place(sheet_text_rows(stream))


def run_to_end(writer) -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    run_to_end(rows.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint).option("path", path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_to_raw(stream: DataFrame, raw_path: str, checkpoint: str) -> DataFrame:
    """Append every worksheet row to the raw folder as text; returns the committed rows.

    The file sink commits each micro-batch once through its log, so a restart
    neither repeats nor drops rows; like every load it never deduplicates.
    """
    rows = sheet_text_rows(stream).select("export_id", "fila", *LEDGER_COLUMNS)
    return _file_sink(rows, raw_path, checkpoint)


def flag_late_rows(stream: DataFrame, out_path: str, checkpoint: str, days: int = 30) -> DataFrame:
    """Rows exported more than ``days`` after their entry date; returns the stored flags.

    ``folio`` and ``monto`` keep the worksheet text; ``fecha`` is typed.
    """
    text = sheet_text_rows(stream)
    late = (
        text.withColumn("fecha", parse_fecha("fecha"))
        .withColumn("days_late", F.datediff(F.to_date("exported_at"), F.col("fecha")))
        .filter(F.col("fecha").isNotNull() & (F.col("days_late") > days))
        .select("export_id", "fila", "exported_at", "fecha", "days_late", "folio", "monto")
    )
    return _file_sink(late, out_path, checkpoint)


def daily_revenue_watermarked(stream: DataFrame, table_path: str, checkpoint: str, days: int = 30) -> DataFrame:
    """Billed revenue per entry date, ignoring rows far behind the latest date already seen.

    Exports are taken in order (export time, then export id).  An export's
    watermark is the greatest entry date among all rows of earlier exports
    minus ``days``; its rows dated before that, or undated, are dropped.  Each
    micro-batch stores its greatest date and its revenue per day; exports inside
    one micro-batch see the dates of earlier batches plus the exports before
    them in the batch.  Only dates of earlier batch ids are read, so a replayed
    batch finds exactly what its first attempt did.  Returns the current table.
    """
    spark = stream.sparkSession
    revenue_path, marks_path = f"{table_path}/days", f"{table_path}/marks"
    revenue_schema = StructType.fromDDL("day date, revenue decimal(38,2), lines bigint")
    mark_schema = StructType.fromDDL("top date")

    def store(batch: DataFrame, batch_id: int) -> None:
        marks = changelog.read_batches(spark, marks_path, mark_schema).filter(F.col("batch_id") < batch_id)
        seen = marks.agg(F.max("top")).first()[0]
        batch = batch.persist()
        exports = batch.groupBy("export_id", "exported_at").agg(F.max("fecha").alias("top"))
        before = Window.orderBy("exported_at", "export_id").rowsBetween(Window.unboundedPreceding, -1)
        watermark = F.date_sub(F.greatest(F.max("top").over(before), F.lit(seen).cast("date")), days)
        kept = batch.join(exports.select("export_id", watermark.alias("watermark")), "export_id").filter(
            F.col("fecha").isNotNull() & (F.col("watermark").isNull() | (F.col("fecha") >= F.col("watermark"))))
        revenue = kept.filter(is_billed()).groupBy(F.col("fecha").alias("day")).agg(
            F.coalesce(F.sum("monto"), F.lit(0)).cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        changelog.write_batch(revenue, revenue_path, batch_id)
        changelog.write_batch(batch.agg(F.max("fecha").alias("top")), marks_path, batch_id)
        batch.unpersist()

    run_to_end(sheet_typed_rows(stream).writeStream.option("checkpointLocation", checkpoint).foreachBatch(store))
    return changelog.read_batches(spark, revenue_path, revenue_schema).groupBy("day").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("lines").alias("lines"))


def _latest_totals(totals: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation by item to its end; returns the current total of every item.

    Spark's state store holds the totals, and each micro-batch stores those it changed.
    """
    run_to_end(totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: changelog.write_batch(batch, path, batch_id)))
    return changelog.latest(changelog.read_batches(totals.sparkSession, path, totals.schema), ITEM_KEYS)


def maintain_order_summary(stream: DataFrame, state_path: str, checkpoint: str, rate: Decimal = LABOR_RATE) -> DataFrame:
    """Keep the order summary current as worksheet rows arrive, late rows included.

    What is kept are mergeable totals for each item of an order; the returned
    summary adds them up when it is read.
    """
    return summary_from_items(_latest_totals(item_totals(sheet_typed_rows(stream)), state_path, checkpoint), rate)


def maintain_unmatched_parts(stream: DataFrame, state_path: str, checkpoint: str) -> DataFrame:
    """Keep per-order counts of parts sold without purchase and bought without sale.

    What is kept is whether each item was sold and whether it was bought.  Orders
    without such parts are not in the returned table.
    """
    sale, buy = is_part_sale(), is_part_purchase()
    flags = sheet_typed_rows(stream).filter(sale | buy).groupBy(*ITEM_KEYS).agg(
        F.bool_or(sale).alias("sold"), F.bool_or(buy).alias("bought"))
    null_key = F.col("folio").isNull() | F.col("descripcion").isNull()
    only_sold = F.col("sold") & (null_key | ~F.col("bought"))
    only_bought = F.col("bought") & (null_key | ~F.col("sold"))
    counts = _latest_totals(flags, state_path, checkpoint).groupBy("folio").agg(
        F.count_if(only_sold).alias("piezas_sin_compra"), F.count_if(only_bought).alias("piezas_sin_venta"))
    return counts.filter((F.col("piezas_sin_compra") > 0) | (F.col("piezas_sin_venta") > 0))
