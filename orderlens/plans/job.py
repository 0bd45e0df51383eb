"""The batch job: clean the raw tables, compute the reports, publish three datasets.

Published datasets, each under one output root:

``customer_refunds``
    Every return of a known order and customer with its order, customer and
    the total refunded under its return id. Unpartitioned.
``refunds_with_net``
    The same rows beside the net amount of their order, partitioned by the
    order's ``year`` (int) and ``month`` (``yyyy-MM``). Undated orders land
    in the NULL partition.
``revenue_by_category_month``
    Category revenue beside the month total, partitioned by ``year`` and
    ``month``.

Rejected order rows (no order id or customer id) are quarantined in
``rejected_orders`` beside them. Every write replaces its dataset as a whole,
so running the job again, also after it stopped part-way, leaves each dataset
with exactly the rows of one complete run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import cleaning, enrich, revenue
from orderlens.plans.shop import Shop, emit
from orderlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS
from orderlens.session import task_settings, work_dir
from orderlens.sources.sinks import MOST_BUCKETS, Buckets, current_version, read_dataset, write_dataset

CUSTOMER_REFUNDS = "customer_refunds"
REFUNDS_WITH_NET = "refunds_with_net"
REVENUE_BY_CATEGORY_MONTH = "revenue_by_category_month"
REJECTED_ORDERS = "rejected_orders"
ORPHAN_ITEMS = "orphan_items"
# The cleaned tables, with the keys that every row of them holds.
CLEANED = {
    "customers": CUSTOMERS.required,
    "orders": ORDERS.required,
    "items": ORDER_ITEMS.required,
    "returns": RETURNS.required,
}
PUBLISHED = (CUSTOMER_REFUNDS, REFUNDS_WITH_NET, REVENUE_BY_CATEGORY_MONTH)
PARTITION_COLUMNS = ("year", "month")

COUNTS_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType(), False), T.StructField("n_rows", T.LongType(), False)]
)


def customer_refund_rows(shop: Shop) -> DataFrame:
    """Rows of ``customer_refunds``: enriched returns with their refund total."""
    return emit(shop.refund_rows)


def refund_net_rows(shop: Shop) -> DataFrame:
    """Rows of ``refunds_with_net`` with the order's year and month as partition columns."""
    return emit(shop.refund_net).withColumns(
        {"year": F.year("order_date").cast("int"), "month": F.date_format("order_date", "yyyy-MM")}
    )


def revenue_rows(shop: Shop) -> DataFrame:
    """Rows of ``revenue_by_category_month``: year taken from the ``yyyy-MM`` month."""
    totals = revenue.category_month_totals(revenue.category_month_revenue(shop.order_lines))
    return emit(totals).withColumn("year", F.substring("month", 1, 4).cast("int"))


def dataset_rows(shop: Shop, name: str) -> DataFrame:
    return {
        CUSTOMER_REFUNDS: customer_refund_rows,
        REFUNDS_WITH_NET: refund_net_rows,
        REVENUE_BY_CATEGORY_MONTH: revenue_rows,
    }[name](shop)


def dataset_path(output_root: str, name: str) -> str:
    return os.path.join(output_root, name)


def publish(shop: Shop, output_root: str, name: str) -> int:
    """Write one dataset, replacing its contents; return the rows written."""
    parts = PARTITION_COLUMNS if name != CUSTOMER_REFUNDS else ()
    return write_dataset(dataset_rows(shop, name), dataset_path(output_root, name), parts)


def read_published(spark: SparkSession, shop: Shop, output_root: str, name: str) -> DataFrame:
    """A published dataset read back under its schema."""
    return read_dataset(spark, dataset_path(output_root, name), dataset_rows(shop, name).schema)


@dataclass
class JobReport:
    """Rows written per published dataset, and the job's quality counts."""

    published: dict[str, int] = field(default_factory=dict)
    rejected_orders: int = 0
    orphan_items: int = 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, int(self.published[name])) for name in PUBLISHED]
        return spark.createDataFrame(rows, COUNTS_SCHEMA)


def store_cleaned(shop: Shop, output_root: str) -> None:
    """Write the cleaned tables and let everything that the shop derives later start from the stored ones.

    Tables of orders are joined with each other again and again, so they are stored in buckets of
    their order id. Customers are not: adaptive execution can split the orders of a customer who
    has very many only if it deals both sides of the join.
    """
    for name, required in CLEANED.items():
        table = getattr(shop, name)
        path = dataset_path(output_root, f"cleaned_{name}")
        buckets = Buckets("order_id", min(shop.tasks, MOST_BUCKETS)) if name != "customers" else None
        write_dataset(table, path, buckets=buckets, counted=False)
        # Cleaned rows hold their keys. Saying so makes all joins read a table alike, and what is read alike is shuffled once.
        setattr(shop, name, cleaning.drop_null_keys(read_dataset(shop.spark, path, table.schema, buckets), required))


def run_job(spark: SparkSession, input_root: str, output_root: str, fmt: str = "parquet") -> JobReport:
    """Read, clean, quarantine, check, and publish the three datasets.

    The cleaned tables are written beside the published ones and read back,
    so each raw table is cleaned once. ``fmt`` is the format of the raw tables,
    ``parquet`` or ``csv``. The enriched returns feed two datasets, so they are kept (memory, then
    disk) for the duration of the job; a lost block is recomputed from its
    lineage, which is deterministic.
    """
    shop = Shop(spark, input_root, fmt)
    with task_settings(spark, shop.tasks):
        store_cleaned(shop, output_root)
        report = JobReport()
        report.rejected_orders = write_dataset(
            cleaning.rejected_orders(shop.raw_orders), dataset_path(output_root, REJECTED_ORDERS)
        )
        report.orphan_items = write_dataset(enrich.orphan_items(shop.items, shop.orders), dataset_path(output_root, ORPHAN_ITEMS))
        shared = shop.refund_rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name in PUBLISHED:
                report.published[name] = publish(shop, output_root, name)
        finally:
            shared.unpersist()
    return report


def published_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Rows per published dataset, counted from what a reader sees now."""
    frames = [
        spark.read.parquet(current_version(spark, dataset_path(output_root, name))).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("dataset"), "n_rows")
        for name in PUBLISHED
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def etl_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole job into a fresh folder under the session's shared folder; rows per dataset."""
    return run_job(spark, root, work_dir(spark, "etl-run")).to_frame(spark)


def _publish_one(spark: SparkSession, root: str, name: str, output_root: str | None) -> DataFrame:
    shop = Shop(spark, root)
    out = output_root or work_dir(spark, f"publish-{name}")
    publish(shop, out, name)
    return read_published(spark, shop, out, name)


def publish_customer_refunds(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish ``customer_refunds`` and return it read back."""
    return _publish_one(spark, root, CUSTOMER_REFUNDS, output_root)


def publish_refunds_partitioned(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish ``refunds_with_net`` by year and month and return it read back."""
    return _publish_one(spark, root, REFUNDS_WITH_NET, output_root)


def publish_revenue_partitioned(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Publish ``revenue_by_category_month`` by year and month and return it read back."""
    return _publish_one(spark, root, REVENUE_BY_CATEGORY_MONTH, output_root)
