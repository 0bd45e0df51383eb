"""Cleaning of the raw tables.

The order is part of the meaning: exact copies are removed first (over the
export columns, ignoring the arrival time, NULL equal to NULL), then rows
lacking a required key are dropped, then labels are lower-cased and dates
parsed. Because copies are removed before normalising, two rows that differ
only in tier case or date format both survive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_day
from orderlens.functions.labels import lower_tier
from orderlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS, TableSpec


def distinct_content(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One copy of each distinct row over the export columns (arrival time ignored)."""
    return raw.select(*spec.content_columns).distinct()


def deal(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Rows with equal ``key`` together, over ``tasks`` tasks, or as many as Spark chooses.

    Spark chooses by compressed size, which says little about the memory that
    the rows of a task need.
    """
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def distinct_by_key(raw: DataFrame, spec: TableSpec, key: str, tasks: int | None = None) -> DataFrame:
    """Distinct rows that hold all required keys, dealt by ``key``.

    Copies share their key, so removing them needs no other shuffle, and a
    join or aggregation on the key that follows needs none either.
    """
    return deal(drop_null_keys(raw.select(*spec.content_columns), spec.required), key, tasks).distinct()


def has_keys(keys: tuple[str, ...] | list[str]):
    """Predicate: every key column is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def drop_null_keys(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop rows where any required key is NULL."""
    return df.where(has_keys(keys))


def _parse_dates(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.withColumns({c: parse_day(c) for c in spec.date_columns})


def clean_customers(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct customer rows with an id; tier lower-cased, signup date parsed."""
    df = distinct_by_key(raw, CUSTOMERS, "customer_id", tasks)
    return _parse_dates(df, CUSTOMERS).withColumn("customer_tier", lower_tier("customer_tier"))


def clean_orders(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct order rows with order and customer id; order date parsed."""
    df = distinct_by_key(raw, ORDERS, "order_id", tasks)
    return _parse_dates(df, ORDERS)


def clean_order_items(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct order lines with an order id; values unchanged."""
    return distinct_by_key(raw, ORDER_ITEMS, "order_id", tasks)


def clean_returns(raw: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct returns with an order id; return date parsed."""
    df = distinct_by_key(raw, RETURNS, "order_id", tasks)
    return _parse_dates(df, RETURNS)


def rejected_orders(raw: DataFrame) -> DataFrame:
    """Distinct order rows lacking an order id or a customer id, kept as raw values.

    Exactly the complement of ``clean_orders`` within the distinct rows.
    """
    return distinct_content(raw, ORDERS).where(~has_keys(ORDERS.required))
