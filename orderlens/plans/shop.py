"""The shop's tables as one lazily derived bundle.

``Shop`` reads the four raw tables from a data root and derives the cleaned
tables and the shared enrichments on first use, so every report that needs,
say, orders with customers builds it the same way.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import cleaning, current, enrich, returns
from orderlens.schemas import TABLES
from orderlens.session import bytes_stored
from orderlens.sources.tables import load, table_path

# Stored bytes of the largest table per task that holds whole rows of it: about 250,000
# order lines, which take 50 to 100 times that in memory while they are joined and summed.
BYTES_PER_TASK = 4 << 20
# Smaller pieces are not worth a task of their own.
LEAST_BYTES_PER_TASK = 1 << 20


def emit(df: DataFrame) -> DataFrame:
    """Turn exact decimal columns into double for publication."""
    return df.select(
        *[
            F.col(f.name).cast(T.DoubleType()).alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


class Shop:
    """Raw and derived tables of the shop under one data root, in Parquet or as CSV exports."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.fmt = fmt

    @cached_property
    def tasks(self) -> int:
        """Tasks over which rows are dealt by their key, so that the memory of one stays the same as the tables grow."""
        size = max(bytes_stored(self.spark, table_path(self.root, name, self.fmt)) for name in TABLES)
        cores = self.spark.sparkContext.defaultParallelism
        return max(1, size // BYTES_PER_TASK, min(cores, size // LEAST_BYTES_PER_TASK))

    @cached_property
    def raw_customers(self) -> DataFrame:
        return load(self.spark, self.root, "customers", self.fmt)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return load(self.spark, self.root, "shop_orders", self.fmt)

    @cached_property
    def raw_items(self) -> DataFrame:
        return load(self.spark, self.root, "order_items", self.fmt)

    @cached_property
    def raw_returns(self) -> DataFrame:
        return load(self.spark, self.root, "order_returns", self.fmt)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw_customers, self.tasks)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw_orders, self.tasks)

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw_items, self.tasks)

    @cached_property
    def returns(self) -> DataFrame:
        return cleaning.clean_returns(self.raw_returns, self.tasks)

    @cached_property
    def net_orders(self) -> DataFrame:
        return enrich.with_net_amount(self.orders)

    @cached_property
    def enriched_orders(self) -> DataFrame:
        return enrich.orders_with_customers(self.orders, self.customers)

    @cached_property
    def order_lines(self) -> DataFrame:
        return enrich.orders_with_items(self.net_orders, self.items)

    @cached_property
    def return_lines(self) -> DataFrame:
        return enrich.returns_with_items(self.returns, self.items)

    @cached_property
    def returns_customers(self) -> DataFrame:
        # Orders without a return would drop out in the end, so they don't go through the join with the customers.
        returned = enrich.returned_orders(self.orders, self.returns)
        return enrich.returns_with_customers(self.returns, enrich.orders_with_customers(returned, self.customers))

    @cached_property
    def refund_totals(self) -> DataFrame:
        return returns.refund_total_per_return(self.returns)

    @cached_property
    def refund_rows(self) -> DataFrame:
        return returns.returns_with_refund_total(self.returns_customers, self.refund_totals)

    @cached_property
    def refund_net(self) -> DataFrame:
        return returns.refunds_with_net(self.refund_rows, self.net_orders)

    @cached_property
    def latest_orders(self) -> DataFrame:
        return current.latest_orders(self.raw_orders, self.tasks)

    @cached_property
    def current_orders(self) -> DataFrame:
        """Latest state of each order that names a customer, with its exact net."""
        return enrich.with_net_amount(self.latest_orders.where(F.col("customer_id").isNotNull()))

    @cached_property
    def current_customers(self) -> DataFrame:
        return current.latest_customers(self.raw_customers)
