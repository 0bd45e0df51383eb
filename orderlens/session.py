"""Session helpers: checkpoint folder and job settings."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings for sessions that run these jobs: adaptive execution re-plans joins
# and shuffles at run time and splits skewed join partitions; Spark's file commit
# protocol (v1) keeps task output hidden until the job commits; the state of
# streams lies on disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). When neither is set, a session with a local master gets a fresh
    local folder; on a cluster that is an error, because other machines could
    not read what one of them writes there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="orderlens-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output, under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside and are put back afterwards."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Partitions of a stream's state per core. Each task of a stream reports figures of all of them to the driver.
STATE_PARTITIONS_PER_CORE = 4


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for streaming queries started inside; a query keeps those it was started with.

    State lies on disk, not in the executors' memory, in a number of partitions that
    follows the cores. State that has expired is dropped with the next data, not in
    a batch of its own. A query that resumes keeps the state it has.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
    provider = "spark.sql.streaming.stateStore.providerClass"
    wanted = {
        provider: RECOMMENDED_CONF[provider],
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    with _settings(spark, wanted):
        yield


# Bytes of shuffled rows that adaptive execution gives to one task. Compressed as they are, they
# take 50 to 100 times that in memory while they are joined and summed.
SHUFFLED_BYTES_PER_TASK = 4 << 20


@contextmanager
def task_settings(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Settings for jobs run inside: shuffles deal rows over ``tasks`` tasks at least, if there are enough rows.

    The number follows the tables, so neither the memory of a task nor what it
    spills grows with them. Only jobs that run inside are affected, not DataFrames
    that are built here and computed later.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tasks)
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SHUFFLED_BYTES_PER_TASK),
    }
    with _settings(spark, wanted):
        yield


@contextmanager
def one_open_file(spark: SparkSession) -> Iterator[None]:
    """Settings for writing rows into buckets that are dealt already: a task writes them as they come.

    Without this, Spark sorts the rows of each task by bucket first. It still does in a task that gets several buckets.
    """
    with _settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "1"}):
        yield


def stored(rows: DataFrame, name: str, tasks: int) -> DataFrame:
    """Rows computed under ``task_settings``, written to a fresh folder and read back."""
    spark = rows.sparkSession
    folder = work_dir(spark, name)
    with task_settings(spark, tasks):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    The result survives executor loss and is read back identically by every
    consumer, which matters for plans that use a nondeterministic row id.
    """
    checkpoint_dir(df.sparkSession)
    # Without a cached copy, writing the checkpoint would compute the plan a
    # second time after the job that materialises it.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for a path, so any scheme works, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def bytes_stored(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder; 0 if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if the folder does not exist."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
