"""Runnable jobs, one per published result.

Each takes ``(spark, root)``, where ``root`` is the folder holding the
dataset's Parquet tables, and returns a DataFrame.  Jobs that write (layers,
reports, archives) place their output under the session's shared checkpoint
folder, see :func:`folioscope.session.run_folder`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.config import CORE_TABLE, RAW_TABLE, SUMMARY_VIEW
from folioscope.operators import (baskets, cars, cleaning, costs, graph, history, items, models, normalizing, orders, pay, quality,
                                  repairs, reports, sketches, summary, tracing)
from folioscope.plans import export, ingest, pipeline
from folioscope.session import run_folder, stored
from folioscope.sources.layers import create_layers, reset_raw, write_table
from folioscope.sources.tables import ledger_core, ledger_raw, sheet_rows, table_path

log = logging.getLogger("folioscope")


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary, published as the mart view over the dataset's typed ledger.

    Only catalog entries are written: the namespaces (in the session's
    warehouse if new) and the view, which reads the input files.
    """
    create_layers(spark)
    return summary.publish_summary_view(spark, f"parquet.`{table_path(root, 'ledger_core')}`", SUMMARY_VIEW)


def order_summary_billed(spark: SparkSession, root: str) -> DataFrame:
    return summary.order_summary_billed(ledger_core(spark, root))


def part_sales_by_item(spark: SparkSession, root: str) -> DataFrame:
    return items.part_sales_by_item(ledger_core(spark, root))


def part_costs_by_item(spark: SparkSession, root: str) -> DataFrame:
    return items.part_costs_by_item(ledger_core(spark, root))


def sold_not_purchased(spark: SparkSession, root: str) -> DataFrame:
    return items.sold_not_purchased(ledger_core(spark, root))


def purchased_not_sold(spark: SparkSession, root: str) -> DataFrame:
    return items.purchased_not_sold(ledger_core(spark, root))


def item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return items.item_reconciliation(ledger_core(spark, root))


def unmatched_item_counts(spark: SparkSession, root: str) -> DataFrame:
    return items.unmatched_item_counts(ledger_core(spark, root))


def parts_by_order(spark: SparkSession, root: str) -> DataFrame:
    return orders.parts_by_order(ledger_core(spark, root))


def labor_by_order(spark: SparkSession, root: str) -> DataFrame:
    return orders.labor_by_order(ledger_core(spark, root))


def order_date_span(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_date_span(ledger_core(spark, root))


def order_attributes(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_attributes(ledger_core(spark, root))


def build_core_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw ledger and store it as the core table; returns the stored table."""
    run = run_folder(spark, "core")
    create_layers(spark, run)
    return write_table(cleaning.to_core(ledger_raw(spark, root)), CORE_TABLE, f"{run}/core/servicios")


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tag raw lines, store clean and quarantined ones apart, and return both read back."""
    run = run_folder(spark, "quarantine")
    tagged = cleaning.quarantine_reasons(ledger_raw(spark, root))
    cleaning.write_quarantine(tagged, run)
    return spark.read.schema(tagged.schema).parquet(run).select(*tagged.columns)


def _fresh_raw(spark: SparkSession, job: str) -> None:
    run = run_folder(spark, job)
    create_layers(spark, run)
    reset_raw(spark, f"{run}/raw/servicios", RAW_TABLE)


def load_sheet_unvalidated(spark: SparkSession, root: str) -> DataFrame:
    """Append every worksheet row to a new raw table; returns the table."""
    _fresh_raw(spark, "load")
    ingest.load_unvalidated(sheet_rows(spark, root), RAW_TABLE)
    return spark.table(RAW_TABLE)


def load_sheet_validated(spark: SparkSession, root: str) -> DataFrame:
    """Append the accepted worksheet exports to a new raw table; returns the table."""
    _fresh_raw(spark, "load")
    ingest.load_validated(sheet_rows(spark, root), RAW_TABLE)
    return spark.table(RAW_TABLE)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per worksheet export: delivered, distinct, re-sent and bad rows, and whether it loads."""
    return ingest.load_audit(sheet_rows(spark, root))


def idempotent_sheet_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every worksheet export exactly once into a raw folder with a load log."""
    run = run_folder(spark, "exports")
    return ingest.load_exports_once(sheet_rows(spark, root), f"{run}/raw", f"{run}/loaded")


def mirror_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merge the exports, a quarter at a time, into a stored mirror of the worksheet keyed by row number."""
    rows = sheet_rows(spark, root)
    quarter = F.trunc("exported_at", "quarter")
    mirror = ingest.merge_mirror(None, rows.limit(0))
    for row in rows.select(quarter.alias("start")).distinct().orderBy("start").collect():
        # A range of times, so that files of other quarters can be skipped.
        start = F.lit(row["start"]).cast("timestamp_ntz")
        within = F.col("exported_at").isNull() if row["start"] is None else (
            (F.col("exported_at") >= start) & (F.col("exported_at") < F.add_months(start, 3).cast("timestamp_ntz")))
        mirror = stored(ingest.merge_mirror(mirror, rows.filter(within)), "mirror")
    return mirror


def export_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the summary report as CSV with a header; returns the rendered grid.

    The grid is checkpointed once, so writing it and returning it do not
    compute the summary twice; the checkpoint keeps the sorted order.
    """
    grid = export.export_projection(summary.order_summary(ledger_core(spark, root))).checkpoint(eager=True)
    report = export.replace_report(grid, run_folder(spark, "report"))
    log.info("report %s: %d rows written", report.path, report.rows)
    return grid


def sheet_to_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole run from worksheet exports to the text report; returns the grid."""
    result = pipeline.sheet_to_report(sheet_rows(spark, root), run_folder(spark, "run"))
    log.info("report %s: %d rows written", result.report_path, result.rows_written)
    return result.grid


def archive_core_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw ledger and archive it by year and month; returns the archive read back."""
    return pipeline.archive_by_month(cleaning.to_core(ledger_raw(spark, root)), run_folder(spark, "archive"))


def invalid_amounts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.invalid_amounts(ledger_raw(spark, root))


def ledger_folio_overlap(spark: SparkSession, root: str) -> DataFrame:
    return quality.ledger_folio_overlap(ledger_core(spark, root), ledger_raw(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_lines(ledger_core(spark, root))


def label_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_variants(ledger_core(spark, root))


def label_cube(spark: SparkSession, root: str) -> DataFrame:
    return quality.label_cube(ledger_core(spark, root))


def item_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.item_name_variants(ledger_core(spark, root))


def late_entries(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_entries(ledger_core(spark, root))


def folio_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.folio_gaps(ledger_core(spark, root))


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_outliers(ledger_core(spark, root))


def counter_sales_daily(spark: SparkSession, root: str) -> DataFrame:
    return quality.counter_sales_daily(ledger_core(spark, root))


def monthly_profit(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_profit(ledger_core(spark, root))


def mechanic_payouts(spark: SparkSession, root: str) -> DataFrame:
    return reports.mechanic_payouts(ledger_core(spark, root))


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_value(ledger_core(spark, root))


def vehicle_profit(spark: SparkSession, root: str) -> DataFrame:
    return reports.vehicle_profit(ledger_core(spark, root))


def negative_margin_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_margin_orders(ledger_core(spark, root))


def top_items_by_margin(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_items_by_margin(ledger_core(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_customers(ledger_core(spark, root))


def unreconciled_orders(spark: SparkSession, root: str) -> DataFrame:
    return reports.unreconciled_orders(ledger_core(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.running_daily_revenue(ledger_core(spark, root))


def customer_visit_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_visit_gaps(ledger_core(spark, root))


def purchase_to_sale_lag(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_to_sale_lag(ledger_core(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_cohorts(ledger_core(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return reports.rfm_scores(ledger_core(spark, root))


def mechanic_monthly_rank(spark: SparkSession, root: str) -> DataFrame:
    return reports.mechanic_monthly_rank(ledger_core(spark, root))


def order_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_duration_percentiles(ledger_core(spark, root))


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_rollup(ledger_core(spark, root))


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_orders_by_day(ledger_core(spark, root))


def item_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return sketches.item_price_quantiles_approx(ledger_core(spark, root))


def distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_customers_approx(ledger_core(spark, root))


def frequent_items_approx(spark: SparkSession, root: str) -> DataFrame:
    return sketches.frequent_items_approx(ledger_core(spark, root))


def item_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.item_pairs(ledger_core(spark, root))


def customer_vehicle_links(spark: SparkSession, root: str) -> DataFrame:
    return graph.customer_vehicle_links(ledger_core(spark, root))


def customer_name_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.customer_name_groups(ledger_core(spark, root))


def concept_classifier(spark: SparkSession, root: str) -> DataFrame:
    return models.concept_classifier(ledger_core(spark, root))


def amount_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    return models.amount_anomaly_model(ledger_core(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segments(ledger_core(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    return models.revenue_forecast(ledger_core(spark, root))


def order_margin_model(spark: SparkSession, root: str) -> DataFrame:
    return models.order_margin_model(ledger_core(spark, root))


def customer_segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return models.customer_segment_profiles(ledger_core(spark, root))


def mechanic_weekly_load(spark: SparkSession, root: str) -> DataFrame:
    return reports.mechanic_weekly_load(ledger_core(spark, root))


def normalize_core_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Clean and normalise the raw ledger and store it as the core table; returns the stored table."""
    run = run_folder(spark, "core")
    create_layers(spark, run)
    return write_table(normalizing.normalize_ledger(ledger_raw(spark, root)), CORE_TABLE, f"{run}/core/servicios")


def trace_missing_purchases(spark: SparkSession, root: str) -> DataFrame:
    return tracing.trace_missing_purchases(ledger_core(spark, root))


def sheet_row_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each worksheet row, from all exports."""
    return history.merge_row_history(None, sheet_rows(spark, root))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return history.revenue_restatements(sheet_rows(spark, root))


def repeat_repairs(spark: SparkSession, root: str) -> DataFrame:
    return repairs.repeat_repairs(ledger_core(spark, root))


def service_reminders(spark: SparkSession, root: str) -> DataFrame:
    return cars.service_reminders(normalizing.normalize_text(ledger_core(spark, root)))


def vehicle_service_book(spark: SparkSession, root: str) -> DataFrame:
    return cars.vehicle_service_book(stored(normalizing.normalize_text(ledger_core(spark, root)), "ledger"))


def recover_missing_folios(spark: SparkSession, root: str) -> DataFrame:
    """Store the normalised ledger with recovered folios as the core table; returns the lines that had none."""
    run = run_folder(spark, "core")
    create_layers(spark, run)
    ledger = stored(normalizing.normalize_text(ledger_core(spark, root)), "ledger")
    core = write_table(cars.recover_folios(ledger), CORE_TABLE, f"{run}/core/servicios")
    return core.filter("recovered").drop("recovered")


def estimate_missing_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs.estimate_missing_costs(stored(normalizing.normalize_text(ledger_core(spark, root)), "ledger"))


def settle_mechanic_pay(spark: SparkSession, root: str) -> DataFrame:
    return pay.settle_mechanic_pay(sheet_rows(spark, root))
