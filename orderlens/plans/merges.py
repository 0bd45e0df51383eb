"""Stored tables of current orders, current customers and tier history, merged from what lands.

A stream picks up the files that have landed since the last run and merges them
into the stored table, which each merge publishes as a new version. The stream's
checkpoint records the files that are merged. After a stop, Spark delivers the
last batch again; merging it twice changes nothing, nor does the order in which
files are merged.

A merge rewrites the stored table, one row per key, so it pays to merge all files
that have landed at once (the default).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.operators import current
from orderlens.schemas import CUSTOMERS, ORDERS, TableSpec
from orderlens.session import work_dir
from orderlens.sources.sinks import read_dataset, write_dataset
from orderlens.sources.tables import load, table_path
from orderlens.streaming.landing import read_landing

TIER_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_tier", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def merge_landed(
    spark: SparkSession,
    root: str,
    target: str,
    spec: TableSpec,
    schema: T.StructType,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge newly landed rows of a raw table into the table under ``target``; return it.

    ``merge`` takes the stored table and the new rows and returns the new table.
    """
    table = f"{target}/table"

    def store(batch: DataFrame, _batch_id: int) -> None:
        write_dataset(merge(read_dataset(batch.sparkSession, table, schema), batch), table)

    query = (
        read_landing(spark, table_path(root, spec.name), spec, files_per_batch, bytes_per_batch=None)
        .writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{target}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_dataset(spark, table, schema)


def merge_orders(spark: SparkSession, root: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the stored latest version of each order up to date."""
    stored = merge_landed(spark, root, target, ORDERS, ORDERS.schema, current.merge_order_versions, files_per_batch)
    return current.typed_orders(stored)


def merge_customers(spark: SparkSession, root: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the stored latest version of each customer up to date."""
    stored = merge_landed(
        spark, root, target, CUSTOMERS, CUSTOMERS.schema, current.merge_customer_versions, files_per_batch
    )
    return current.typed_customers(stored)


def merge_tiers(spark: SparkSession, root: str, target: str, files_per_batch: int | None = None) -> DataFrame:
    """Bring the stored tier history up to date."""

    def merge(history: DataFrame, batch: DataFrame) -> DataFrame:
        landed = load(batch.sparkSession, root, CUSTOMERS.name)
        return current.merge_tier_history(history, landed, batch)

    return merge_landed(spark, root, target, CUSTOMERS, TIER_HISTORY_SCHEMA, merge, files_per_batch)


def orders_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id from its latest landed version, merged into a fresh table."""
    return merge_orders(spark, root, work_dir(spark, "current-orders"))


def customers_current(spark: SparkSession, root: str) -> DataFrame:
    """One row per customer id from its latest landed version, merged into a fresh table."""
    return merge_customers(spark, root, work_dir(spark, "current-customers"))


def customer_tier_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each customer's tier by arrival time, merged into a fresh table."""
    return merge_tiers(spark, root, work_dir(spark, "tier-history"))
