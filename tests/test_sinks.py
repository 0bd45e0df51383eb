"""Publishing: readers see whole versions only."""

from __future__ import annotations

import os

import pytest

from orderlens.sources.sinks import Buckets, next_version, read_dataset, write_dataset


def test_readers_keep_the_old_rows_until_the_new_ones_are_whole(spark, scratch):
    path = os.path.join(scratch, "dataset")
    old, new = spark.range(10), spark.range(5)
    assert read_dataset(spark, path, old.schema).count() == 0
    assert write_dataset(old, path) == 10
    reader = read_dataset(spark, path, old.schema)
    # A publish that stopped in its commit: files in place, no mark.
    new.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(next_version(spark, path))
    assert read_dataset(spark, path, old.schema).count() == 10
    assert write_dataset(new, path) == 5
    assert read_dataset(spark, path, old.schema).count() == 5
    assert reader.count() == 10


def test_failed_publish_leaves_the_dataset_as_it_was(spark, scratch):
    path = os.path.join(scratch, "dataset")
    write_dataset(spark.range(10), path)
    with pytest.raises(Exception, match="stopped"):
        write_dataset(spark.range(5).selectExpr("if(id = 3, cast(raise_error('stopped') as bigint), id) AS id"), path)
    assert read_dataset(spark, path, spark.range(1).schema).count() == 10


def test_a_dataset_can_be_rewritten_from_itself(spark, scratch):
    path = os.path.join(scratch, "dataset")
    write_dataset(spark.range(10), path)
    stored = read_dataset(spark, path, spark.range(1).schema)
    assert write_dataset(stored.where("id < 4"), path) == 4


def test_datasets_in_buckets_of_one_key_are_joined_without_a_shuffle(spark, scratch):
    tables = [t.name for t in spark.catalog.listTables()]
    orders = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "order_id string, total int")
    lines = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("c", None), (None, "z")], "order_id string, item string")
    stored = []
    for name, rows in (("orders", orders), ("lines of the shop's", lines)):
        path, buckets = os.path.join(scratch, name), Buckets("order_id", 5)
        assert read_dataset(spark, path, rows.schema, buckets).count() == 0
        assert write_dataset(rows.limit(1), path, buckets=buckets) == 1
        assert write_dataset(rows.repartition(5, "order_id"), path, buckets=buckets) == rows.count()
        stored.append(read_dataset(spark, path, rows.schema, buckets))
        for found in (stored[-1], read_dataset(spark, path, rows.schema)):
            assert sorted(found.collect(), key=str) == sorted(rows.collect(), key=str)
    joined = stored[0].hint("merge").join(stored[1], "order_id")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, joined.collect())) == [("a", 1, "x"), ("a", 1, "x"), ("b", 2, "y"), ("b", 2, "y")]
    assert [t.name for t in spark.catalog.listTables()] == tables
