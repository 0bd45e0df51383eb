"""Streaming jobs, run over a data root and returned as the tables they maintain.

Each function starts the streams a report needs over the raw tables of a
data root (read as landing streams), lets them process everything that has
landed (``availableNow``), and returns the maintained output read back as a
DataFrame. Outputs and stream checkpoints go to a fresh folder under the
session's checkpoint folder; ``run_*`` functions take the folder instead,
so a caller can stop a stream and start it again on the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import current
from orderlens.schemas import ORDER_ITEMS, ORDERS, RETURNS, TableSpec
from orderlens.session import exists, work_dir
from orderlens.sources.tables import load, table_path
from orderlens.streaming import landing
from orderlens.streaming import reports as sr
from orderlens.streaming.landing import CleanedStreamPaths


def cleaning_paths(out: str, spec: TableSpec) -> CleanedStreamPaths:
    base = f"{out.rstrip('/')}/{spec.name}"
    return CleanedStreamPaths(cleaned=f"{base}/cleaned", rejected=f"{base}/rejected", checkpoint=f"{base}/_checkpoint")


def run_cleaning(
    spark: SparkSession, root: str, out: str, spec: TableSpec, files_per_batch: int | None = None
) -> CleanedStreamPaths:
    """Clean one raw table as a stream until everything landed is stored."""
    paths = cleaning_paths(out, spec)
    query = landing.start_cleaning(spark, table_path(root, spec.name), spec, paths, files_per_batch=files_per_batch)
    query.awaitTermination()
    # A later stream over the cleaned table needs its folder, also when nothing has landed.
    for path in (paths.cleaned, paths.rejected):
        if not exists(spark, path):
            spark.createDataFrame([], landing.cleaned_schema(spec)).write.partitionBy(landing.BATCH).parquet(path)
    return paths


def _await(query) -> None:
    query.awaitTermination()


def stream_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order headers after the whole order stream, each distinct row once."""
    paths = run_cleaning(spark, root, work_dir(spark, "stream-clean-orders"), ORDERS)
    return landing.read_cleaned(spark, paths.cleaned, ORDERS)


def run_customer_running_spend(
    spark: SparkSession, root: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    orders = run_cleaning(spark, root, out, ORDERS, files_per_batch)
    updates = sr.customer_spend_updates(landing.cleaned_stream(spark, orders.cleaned, ORDERS, files_per_batch))
    changelog = f"{out}/customer_spend/changes"
    _await(sr.start_update_query(updates, changelog, f"{out}/customer_spend/_checkpoint", "customer_spend"))
    return sr.customer_spend_table(spark, changelog)


def stream_customer_running_spend(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: cleaned order rows, exact net spend and latest order day, as kept by the stream."""
    return run_customer_running_spend(spark, root, work_dir(spark, "stream-customer-spend"))


def run_daily_revenue_watermark(
    spark: SparkSession, root: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    orders = run_cleaning(spark, root, out, ORDERS, files_per_batch)
    updates = sr.daily_revenue_updates(landing.cleaned_stream(spark, orders.cleaned, ORDERS, files_per_batch))
    changelog = f"{out}/daily_revenue/changes"
    _await(sr.start_update_query(updates, changelog, f"{out}/daily_revenue/_checkpoint", "daily_revenue"))
    return sr.daily_revenue_table(spark, changelog)


def stream_daily_revenue_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Orders and exact net per order day, leaving out rows that land 31 or more days after it."""
    return run_daily_revenue_watermark(spark, root, work_dir(spark, "stream-daily-revenue"))


def run_hourly_landing_counts(spark: SparkSession, root: str, out: str) -> DataFrame:
    raw = landing.read_landing(spark, table_path(root, ORDER_ITEMS.name), ORDER_ITEMS)
    changelog = f"{out}/hourly_landing/changes"
    query = sr.start_update_query(
        sr.hourly_landing_updates(raw), changelog, f"{out}/hourly_landing/_checkpoint", "hourly_landing"
    )
    _await(query)
    return sr.hourly_landing_table(spark, changelog)


def stream_hourly_landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines and distinct orders landing in each whole UTC hour."""
    return run_hourly_landing_counts(spark, root, work_dir(spark, "stream-hourly-landing"))


def run_order_item_join(spark: SparkSession, root: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    orders = run_cleaning(spark, root, out, ORDERS, files_per_batch)
    items = run_cleaning(spark, root, out, ORDER_ITEMS, files_per_batch)
    rows = sr.orders_and_lines(
        landing.cleaned_stream(spark, orders.cleaned, ORDERS),
        landing.cleaned_stream(spark, items.cleaned, ORDER_ITEMS),
    )
    matches = f"{out}/order_lines/matches"
    write = sr.match_writer(matches, f"{out}/order_lines/waiting")
    _await(sr.start_batch_query(rows, write, f"{out}/order_lines/_checkpoint", "order_lines"))
    return sr.order_line_table(spark, matches)


def stream_order_item_join(spark: SparkSession, root: str) -> DataFrame:
    """Order rows and lines of the same order whose arrivals lie within the matching bounds."""
    return run_order_item_join(spark, root, work_dir(spark, "stream-order-lines"))


def run_refund_alerts(spark: SparkSession, root: str, out: str) -> DataFrame:
    returns = run_cleaning(spark, root, out, RETURNS)
    latest = current.latest_orders(load(spark, root, ORDERS.name))
    alerts = sr.refund_alerts(landing.cleaned_stream(spark, returns.cleaned, RETURNS), latest)
    target = f"{out}/refund_alerts/alerts"
    _await(sr.start_append_query(alerts, target, f"{out}/refund_alerts/_checkpoint", "refund_alerts"))
    return spark.read.schema(sr.REFUND_ALERT_SCHEMA).parquet(target)


def stream_refund_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on landed returns whose refund is above their order's net amount."""
    return run_refund_alerts(spark, root, work_dir(spark, "stream-refund-alerts"))


def run_late_return_alerts(
    spark: SparkSession, root: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    returns = run_cleaning(spark, root, out, RETURNS, files_per_batch)
    latest = current.latest_orders(load(spark, root, ORDERS.name))
    alerts = sr.late_return_alerts(landing.cleaned_stream(spark, returns.cleaned, RETURNS), latest)
    target = f"{out}/late_returns/alerts"
    _await(sr.start_append_query(alerts, target, f"{out}/late_returns/_checkpoint", "late_returns"))
    return spark.read.schema(sr.LATE_RETURN_SCHEMA).parquet(target)


def stream_late_return_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts on returns that land more than 90 days after their order's date."""
    return run_late_return_alerts(spark, root, work_dir(spark, "stream-late-returns"))
