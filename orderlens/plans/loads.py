"""Incremental load of order headers by day of arrival.

Raw order rows are loaded in batches of whole UTC arrival days, in
ascending order, into a cleaned orders table partitioned by ``load_day``.
A batch keeps one row per distinct content with its first arrival day,
removes contents the table already holds (so a row re-sent on a later day
is not added again), appends the cleaned rows to the table and the rows
lacking an id to a quarantine table, both under the batch's days, and
then records the days as committed in a progress table.

Several consecutive days (a quarter by default, ``days_per_job``) go into
one Spark job; each still lands in its own ``load_day`` partition. A run that stopped part-way
resumes with the last committed day, which may have received more rows since. If it stopped after the rows of a
batch were written but before its days were recorded, the batch runs
again and its rows, already present, are not added twice.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import parse_day, utc_day
from orderlens.operators.cleaning import has_keys
from orderlens.schemas import LANDED_AT, ORDERS
from orderlens.session import exists, work_dir
from orderlens.sources.tables import load

DAYS_PER_JOB = 92
ORDER_COLUMNS = ORDERS.content_columns

PROGRESS_SCHEMA = T.StructType([T.StructField("load_day", T.DateType())])
LOAD_DAY = T.StructField("load_day", T.DateType())
# Cleaned rows keep the landed date text beside the parsed date, so a re-sent
# row is recognised by its content as landed.
ROWS_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType()) if f.name == "order_date" else f for f in ORDERS.content_schema.fields]
    + [T.StructField("order_date_text", T.StringType()), LOAD_DAY]
)
REJECTED_SCHEMA = T.StructType(ORDERS.content_schema.fields + [LOAD_DAY])


def _same(left: DataFrame, right: DataFrame) -> object:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in ORDER_COLUMNS])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A target table, or None before its first write; a batch with no rows leaves no files."""
    if not exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def _stored_raw(spark: SparkSession, path: str, date_text: bool) -> DataFrame | None:
    stored = _stored(spark, path, ROWS_SCHEMA if date_text else REJECTED_SCHEMA)
    if stored is None:
        return None
    cols = [F.col("order_date_text").alias("order_date") if (c == "order_date" and date_text) else F.col(c) for c in ORDER_COLUMNS]
    return stored.select(*cols)


def _append(rows: DataFrame, path: str) -> None:
    """Append rows to their days' partitions.

    Each day's rows are brought together first, or every task would write a file for every day.
    """
    rows.hint("rebalance", "load_day").write.mode("append").partitionBy("load_day").parquet(path)


def _new_rows(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    if stored is None:
        return rows
    return rows.join(stored, _same(rows, stored), "left_anti")


def committed_days(spark: SparkSession, target: str) -> set:
    path = f"{target}/_progress"
    if not exists(spark, path):
        return set()
    return {r["load_day"] for r in spark.read.schema(PROGRESS_SCHEMA).parquet(path).collect()}


def _midnight(day: date) -> Column:
    """The first moment of a UTC day."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * 86400))


def load_days(spark: SparkSession, raw: DataFrame, target: str, days: list) -> None:
    """Load the raw rows that arrived on ``days`` into the target and record the days."""
    day = utc_day(LANDED_AT)
    # The range reaches the scan; the exact days are picked from it.
    since, until = min(days), max(days) + timedelta(days=1)
    arrived = raw.where((F.col(LANDED_AT) >= _midnight(since)) & (F.col(LANDED_AT) < _midnight(until)))
    batch = arrived.where(day.isin(days)).groupBy(*ORDER_COLUMNS).agg(F.min(day).alias("load_day"))
    batch = batch.persist()
    try:
        ok = has_keys(ORDERS.required)
        accepted = _new_rows(batch.where(ok), _stored_raw(spark, f"{target}/rows", date_text=True))
        accepted = accepted.select(
            *[parse_day(c).alias(c) if c == "order_date" else F.col(c) for c in ORDER_COLUMNS],
            F.col("order_date").alias("order_date_text"),
            "load_day",
        )
        _append(accepted, f"{target}/rows")
        rejected = _new_rows(batch.where(~ok), _stored_raw(spark, f"{target}/rejected", date_text=False))
        _append(rejected, f"{target}/rejected")
    finally:
        batch.unpersist()
    spark.createDataFrame([(d,) for d in days], PROGRESS_SCHEMA).write.mode("append").parquet(f"{target}/_progress")


def run_incremental_load(spark: SparkSession, raw: DataFrame, target: str, days_per_job: int = DAYS_PER_JOB) -> None:
    """Load every arrival day from the last committed one on, oldest first.

    The last committed day is loaded again, since more rows may have arrived
    on it after the run that committed it; rows already held are not added.
    """
    done = committed_days(spark, target)
    if done:
        raw = raw.where(F.col(LANDED_AT) >= _midnight(max(done)))
    # One row per calendar day of arrival: bounded by the calendar, not by the data.
    pending = sorted(r[0] for r in raw.select(utc_day(LANDED_AT)).distinct().collect() if r[0] is not None)
    for start in range(0, len(pending), days_per_job):
        load_days(spark, raw, target, pending[start : start + days_per_job])


def loaded_orders(spark: SparkSession, target: str) -> DataFrame:
    """The target's cleaned orders, in the columns of the batch cleaning."""
    stored = _stored(spark, f"{target}/rows", ROWS_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], ROWS_SCHEMA)
    return stored.select(*ORDER_COLUMNS)


def quarantined_orders(spark: SparkSession, target: str) -> DataFrame:
    """The rows the load set aside for lacking an id, values as landed."""
    stored = _stored(spark, f"{target}/rejected", REJECTED_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], REJECTED_SCHEMA)
    return stored.select(*ORDER_COLUMNS)


def incremental_orders_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all order headers day by day of arrival into a fresh target; return its contents."""
    target = work_dir(spark, "incremental-orders")
    run_incremental_load(spark, load(spark, root, ORDERS.name), target)
    return loaded_orders(spark, target)
