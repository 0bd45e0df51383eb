"""Day-by-day incremental load of order headers, including stops and reruns."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_day
from orderlens.plans import loads, reports
from orderlens.schemas import LANDED_AT, ORDERS
from orderlens.sources.tables import load
from tests.compare import bag
from tests.conftest import data_root


@pytest.fixture(params=["sf0.001", "odd"])
def source_root(request):
    return os.path.join(data_root(), request.param)


def _rejected(spark, target):
    return loads.quarantined_orders(spark, target)


def _days(spark, raw):
    return sorted(r[0] for r in raw.select(utc_day(LANDED_AT).alias("d")).distinct().collect() if r[0] is not None)


def test_load_in_small_batches_equals_batch_cleaning(spark, scratch, source_root):
    raw = load(spark, source_root, ORDERS.name)
    target = os.path.join(scratch, "target")
    loads.run_incremental_load(spark, raw, target, days_per_job=300)
    assert bag(loads.loaded_orders(spark, target).collect()) == bag(reports.clean_orders(spark, source_root).collect())
    expected_rejected = reports.rejected_orders(spark, source_root).select(*ORDERS.content_columns)
    assert bag(_rejected(spark, target).collect()) == bag(expected_rejected.collect())
    assert loads.committed_days(spark, target) == set(_days(spark, raw))


def test_resume_after_stop_loses_and_copies_nothing(spark, scratch, source_root):
    raw = load(spark, source_root, ORDERS.name)
    target = os.path.join(scratch, "target")
    days = _days(spark, raw)
    half = len(days) // 2
    # A run that stopped after committing the first half of the days.
    loads.load_days(spark, raw, target, days[:half])
    loads.run_incremental_load(spark, raw, target, days_per_job=400)
    assert bag(loads.loaded_orders(spark, target).collect()) == bag(reports.clean_orders(spark, source_root).collect())
    assert loads.committed_days(spark, target) == set(days)


def test_rerun_of_unrecorded_batch_adds_nothing(spark, scratch, source_root):
    raw = load(spark, source_root, ORDERS.name)
    target = os.path.join(scratch, "target")
    loads.run_incremental_load(spark, raw, target, days_per_job=400)
    before = bag(loads.loaded_orders(spark, target).collect())
    rejected_before = bag(_rejected(spark, target).collect())
    # The same days written again, as after a stop between writing rows and recording the days.
    days = _days(spark, raw)
    loads.load_days(spark, raw, target, days[-10:])
    assert bag(loads.loaded_orders(spark, target).collect()) == before
    assert bag(_rejected(spark, target).collect()) == rejected_before


def test_each_row_lands_under_its_first_arrival_day(spark, scratch, source_root):
    raw = load(spark, source_root, ORDERS.name)
    target = os.path.join(scratch, "target")
    loads.run_incremental_load(spark, raw, target, days_per_job=250)
    stored = spark.read.schema(loads.ROWS_SCHEMA).parquet(f"{target}/rows")
    first = (
        raw.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(*ORDERS.content_columns)
        .agg(F.min(utc_day(LANDED_AT)).alias("first_day"))
        .withColumnRenamed("order_date", "order_date_text")
    )
    keys = [c if c != "order_date" else "order_date_text" for c in ORDERS.content_columns]
    joined = stored.join(first, [stored[k].eqNullSafe(first[k]) for k in keys], "left")
    assert joined.where(F.col("first_day").isNull() | (F.col("load_day") != F.col("first_day"))).count() == 0
    assert stored.count() == first.count()


def test_rows_that_arrive_later_on_a_loaded_day_are_added(spark, scratch):
    # Made-up orders.
    def arrivals(*rows):
        texts = [(o, "C1", "2024-05-01", "shipped", 10.0, 0.0, landed) for o, landed in rows]
        raw = spark.createDataFrame(texts, [*ORDERS.content_columns, LANDED_AT])
        return raw.withColumn(LANDED_AT, F.to_timestamp(LANDED_AT)).to(ORDERS.schema)

    target = os.path.join(scratch, "target")
    morning, evening = ("O1", "2024-05-01 09:00:00"), ("O2", "2024-05-01 18:00:00")
    loads.run_incremental_load(spark, arrivals(morning), target)
    loads.run_incremental_load(spark, arrivals(morning, evening), target)
    assert sorted(r.order_id for r in loads.loaded_orders(spark, target).collect()) == ["O1", "O2"]


def test_each_day_is_stored_in_one_file(spark, scratch):
    """Later batches read the stored days, so a file per day and task would slow them down."""
    # Made-up orders.
    rows = spark.range(300).selectExpr(
        "concat('O', id) order_id", "concat('C', id % 50) customer_id", "'2024-05-01' order_date", "'delivered' status",
        "double(id) total_amount", "double(0) discount_pct", "timestamp_seconds(1714521600 + id % 3 * 86400) landed_at",
    )
    loads.run_incremental_load(spark, rows, scratch)
    days = list(Path(scratch, "rows").glob("load_day=*"))
    assert len(days) == 3
    assert all(len(list(day.glob("*.parquet"))) == 1 for day in days)
    assert loads.loaded_orders(spark, scratch).count() == 300
