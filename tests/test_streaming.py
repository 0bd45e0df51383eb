"""Streaming jobs over several landing batches, stopped part-way and resumed.

The test lands a raw table as a series of files in arrival order (each
file one stretch of landing time), runs a stream over the first files,
lands the rest and starts the stream again on the same folder. The
maintained tables must then equal the batch computation over everything
that landed.
"""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderlens.plans import reports, streams
from orderlens.schemas import ORDERS
from orderlens.session import stream_settings
from orderlens.streaming import landing
from tests.compare import assert_same, bag
from tests.conftest import data_root

SQL_DIR = Path(reports.__file__).parent / "sql"
N_FILES = 6


def land_in_files(spark, source_root: str, target_root: str, table: str, first: int, last: int) -> None:
    """Append files ``first``..``last`` of the table, cut by landing time, to a landing folder."""
    raw = spark.read.parquet(os.path.join(source_root, f"{table}.parquet"))
    lo, hi = raw.agg(F.min("landed_at").cast("long"), F.max("landed_at").cast("long")).first()
    width = max((hi - lo) // N_FILES + 1, 1)
    part = F.least(F.floor((F.col("landed_at").cast("long") - F.lit(lo)) / F.lit(width)), F.lit(N_FILES - 1))
    for i in range(first, last + 1):
        chunk = raw.where(part == i).coalesce(1)
        chunk.write.mode("append").parquet(os.path.join(target_root, f"{table}.parquet"))


@pytest.fixture(params=["sf0.001", "odd"])
def source_root(request):
    return os.path.join(data_root(), request.param)


def test_cleaning_resumes_without_loss_or_copies(spark, scratch, source_root):
    landing_root, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land_in_files(spark, source_root, landing_root, "shop_orders", 0, 2)
    streams.run_cleaning(spark, landing_root, out, ORDERS, files_per_batch=1)
    land_in_files(spark, source_root, landing_root, "shop_orders", 3, N_FILES - 1)
    paths = streams.run_cleaning(spark, landing_root, out, ORDERS, files_per_batch=1)
    cleaned = landing.read_cleaned(spark, paths.cleaned, ORDERS)
    assert bag(cleaned.collect()) == bag(reports.clean_orders(spark, source_root).collect())
    rejected = landing.read_rejected(spark, paths.rejected, ORDERS)
    assert bag(rejected.collect()) == bag(reports.rejected_orders(spark, source_root).collect())


def test_replayed_batch_adds_nothing(spark, scratch, source_root):
    landing_root, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land_in_files(spark, source_root, landing_root, "shop_orders", 0, N_FILES - 1)
    paths = streams.run_cleaning(spark, landing_root, out, ORDERS, files_per_batch=2)
    before = bag(landing.read_cleaned(spark, paths.cleaned, ORDERS).collect())
    rejected_before = bag(landing.read_rejected(spark, paths.rejected, ORDERS).collect())
    # As after a stop between storing the last batch and recording it as done.
    commits = Path(paths.checkpoint) / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    streams.run_cleaning(spark, landing_root, out, ORDERS, files_per_batch=2)
    assert (commits / str(last)).exists()
    assert bag(landing.read_cleaned(spark, paths.cleaned, ORDERS).collect()) == before
    assert bag(landing.read_rejected(spark, paths.rejected, ORDERS).collect()) == rejected_before


@pytest.mark.parametrize(
    "name, run",
    [
        ("customer_spend", streams.run_customer_running_spend),
        ("daily_revenue", streams.run_daily_revenue_watermark),
    ],
)
def test_many_small_files_are_one_batch(spark, scratch, name, run):
    """A batch costs a commit of the whole state, so batches follow the size of the files, not their number."""
    landing_root, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    raw = spark.read.parquet(os.path.join(data_root(), "sf0.001", "shop_orders.parquet"))
    raw.repartition(20).write.parquet(os.path.join(landing_root, "shop_orders.parquet"))
    run(spark, landing_root, out)
    for checkpoint in (f"{out}/shop_orders/_checkpoint", f"{out}/{name}/_checkpoint"):
        # Batches that took files; one more may follow that only drops old state.
        assert [p.name for p in Path(checkpoint, "sources", "0").iterdir() if p.name.isdigit()] == ["0"]


def test_orders_and_lines_match_across_restarts_with_few_rows_waiting(spark, scratch, source_root):
    landing_root, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for table in ("shop_orders", "order_items"):
        land_in_files(spark, source_root, landing_root, table, 0, 2)
    streams.run_order_item_join(spark, landing_root, out, files_per_batch=1)
    for table in ("shop_orders", "order_items"):
        land_in_files(spark, source_root, landing_root, table, 3, N_FILES - 1)
    result = streams.run_order_item_join(spark, landing_root, out, files_per_batch=1)
    assert_same(result, landing_root, (SQL_DIR / "stream_order_item_join.sql").read_text())
    # Rows that no later arrival can match are not kept.
    last = max(Path(out, "order_lines", "waiting").iterdir(), key=lambda p: int(p.name))
    waiting = spark.read.parquet(f"{last}/version-1").count()
    assert waiting < spark.read.parquet(f"{landing_root}/order_items.parquet").count() / 2


def test_streams_keep_state_on_disk_and_leave_the_session_as_it_was(spark):
    name, parts = "spark.sql.streaming.stateStore.providerClass", "spark.sql.shuffle.partitions"
    before = {k: spark.conf.get(k) for k in (name, parts)}
    try:
        spark.conf.set(parts, "5000")
        with stream_settings(spark):
            assert "RocksDB" in spark.conf.get(name)
            assert int(spark.conf.get(parts)) == 4 * spark.sparkContext.defaultParallelism
        assert spark.conf.get(parts) == "5000"
    finally:
        spark.conf.set(parts, before[parts])
    assert spark.conf.get(name) == before[name]


def test_a_file_that_lands_last_counts_in_its_hours(spark, scratch, source_root):
    landing_root, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land_in_files(spark, source_root, landing_root, "order_items", 2, N_FILES - 1)
    streams.run_hourly_landing_counts(spark, landing_root, out)
    land_in_files(spark, source_root, landing_root, "order_items", 0, 1)
    result = streams.run_hourly_landing_counts(spark, landing_root, out)
    assert_same(result, landing_root, (SQL_DIR / "stream_hourly_landing_counts.sql").read_text())


def test_late_returns_are_alerted_once_across_restarts(spark, scratch, source_root):
    landing_root, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land_in_files(spark, source_root, landing_root, "shop_orders", 0, N_FILES - 1)
    land_in_files(spark, source_root, landing_root, "order_returns", 0, 2)
    streams.run_late_return_alerts(spark, landing_root, out)
    land_in_files(spark, source_root, landing_root, "order_returns", 3, N_FILES - 1)
    result = streams.run_late_return_alerts(spark, landing_root, out)
    assert_same(result, landing_root, (SQL_DIR / "stream_late_return_alerts.sql").read_text())
