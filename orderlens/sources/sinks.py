"""Publishing datasets as Parquet, each publish as a new version of the dataset.

A dataset is a folder with one subfolder per version, numbered upwards. Spark
adds ``_SUCCESS`` to a folder as the last step of a write, so a version either
has that mark and is whole, or is ignored. Readers take the newest whole version:
they see the old rows or the new ones, never a mix, also while a publish runs or
after one stopped part-way. Running the publish again writes the next version.

Older versions stay, since someone may still be reading them. Delete them when
no reader started before the last publish is left. Only one job at a time may
publish a dataset.

Rows written are counted from the folder, which Parquet answers from its file
footers; a task that ran twice is not counted twice.

A dataset that is joined several times on one key can be stored in buckets of that
key. Joins and sums on the key then read the buckets as they are, without a shuffle.
The files are ordinary Parquet files, so the dataset can also be read as any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlens.session import exists, folder_names, one_open_file

# Largest number of rows in one output file; bounds file size at any volume.
MAX_RECORDS_PER_FILE = 5_000_000
VERSION = "version-"
# Spark makes no more buckets than this, unless its limit is raised.
MOST_BUCKETS = 100_000


class Buckets(NamedTuple):
    """Rows with equal ``key`` lie in the same of ``number`` buckets."""

    key: str
    number: int


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all versions of a dataset, whole or not, newest first."""
    names = folder_names(spark, path)
    return sorted((int(n.removeprefix(VERSION)) for n in names if n.startswith(VERSION)), reverse=True)


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest whole version, or None before the first publish has finished."""
    for number in _version_numbers(spark, path):
        if exists(spark, f"{path}/{VERSION}{number}/_SUCCESS"):
            return f"{path}/{VERSION}{number}"
    return None


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next publish; its number is above those of stopped ones too."""
    return f"{path}/{VERSION}{max(_version_numbers(spark, path), default=0) + 1}"


def _table_name() -> str:
    """A fresh name for a table that is in the catalog only while a dataset is opened or written.

    Spark takes and gives buckets through its catalog alone. Dropping such a table leaves its files.
    """
    return f"orderlens_{uuid.uuid4().hex}"


def write_dataset(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), buckets: Buckets | None = None, counted: bool = True
) -> int | None:
    """Write ``df`` as the new contents of the dataset at ``path``; return rows written, unless they are not ``counted``.

    ``df`` may read the dataset's current version. For a partitioned write the
    rows are rebalanced on the partition columns first: adaptive execution then
    cuts the data into evenly sized tasks, splitting a large partition value over
    several files and merging small ones, instead of one task (and one file) per
    task and value. Rows for ``buckets`` should come dealt by their key over as many tasks.
    """
    spark = df.sparkSession
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    version = next_version(spark, path)
    if buckets:
        table = _table_name()
        with one_open_file(spark):
            writer.bucketBy(buckets.number, buckets.key).option("path", version).saveAsTable(table)
        spark.sql(f"DROP TABLE {table}")
    else:
        writer.parquet(version)
    return spark.read.schema(df.schema).parquet(version).count() if counted else None


def read_dataset(spark: SparkSession, path: str, schema: T.StructType, buckets: Buckets | None = None) -> DataFrame:
    """Read the current version of a dataset under a declared schema; empty before the first publish.

    Declaring partition columns keeps their types stable (a ``yyyy-MM`` month
    stays text, a year is an int); the NULL partition reads back as NULL.
    ``buckets`` are those that the version was written in.
    """
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    if not buckets:
        return spark.read.schema(schema).parquet(version).select(*schema.fieldNames())
    table, folder = _table_name(), version.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({buckets.key}) INTO {buckets.number} BUCKETS LOCATION '{folder}'"
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
