"""Rows that are dealt by key go to more tasks as the tables grow, whatever Spark makes of their compressed size."""

from __future__ import annotations

import os

import uuid

import pytest
from pyspark.sql import functions as F

from orderlens.plans import analytics, job, previews
from orderlens.plans import shop as plans
from orderlens.plans.shop import Shop
from orderlens.session import work_dir
from tests.conftest import data_root


def test_tasks_follow_the_size_of_the_tables(spark, scratch, monkeypatch):
    items = spark.range(60_000).select(
        F.concat(F.lit("I"), "id").alias("item_id"),
        F.concat(F.lit("O"), F.col("id") % 20_000).alias("order_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("product_id"),
        F.lit(1).alias("quantity"),
        F.lit(2.5).alias("unit_price"),
        F.lit("Toys").alias("category"),
        F.timestamp_seconds(F.lit(0)).alias("landed_at"),
    )
    items.write.parquet(os.path.join(scratch, "order_items.parquet"))
    monkeypatch.setattr(plans, "BYTES_PER_TASK", 100_000)
    shop = Shop(spark, scratch)
    assert shop.tasks > 20
    rows = shop.items.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 60_000
    assert len(rows) > 20 and max(r["count"] for r in rows) < 10_000


def run_batch_job(spark, root):
    job.run_job(spark, root, work_dir(spark, "task-sizes"))


@pytest.mark.parametrize(
    "run",
    [
        analytics.co_purchased_product_pairs,
        analytics.repeat_purchase_interval_by_product,
        analytics.refund_reason_by_category,
        previews.stage_previews,
        run_batch_job,
    ],
)
def test_every_shuffle_follows_the_size_of_the_tables(spark, monkeypatch, run):
    monkeypatch.setattr(Shop, "tasks", 21)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    group = uuid.uuid4().hex
    # Without adaptive execution no small tasks are merged, so a stage shows how its rows were dealt.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.sparkContext.setJobGroup(group, "task sizes")
    try:
        run(spark, os.path.join(data_root(), "sf0.001"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(stage) for found in status.getJobIdsForGroup(group) for stage in status.getJobInfo(found).stageIds]
    tasks = {stage.numTasks for stage in stages if stage}
    assert 21 in tasks and 13 not in tasks
