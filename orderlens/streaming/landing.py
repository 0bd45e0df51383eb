"""Continuous cleaning of landing tables into append-only cleaned tables.

Raw rows land as Parquet files, in arrival order, in a landing folder per
table. A streaming query reads the folder under the declared schema and

1. groups rows by their content (all columns but ``landed_at``, NULL equal to
   NULL) in the stream's state, and passes on a content only in the micro-batch
   that first brings it, with its earliest ``landed_at``. A copy that lands
   months later finds its content in the state and is dropped;
2. appends rows holding every required key to the cleaned table and the
   others, raw, to the quarantine table, both in the micro-batch's partition.

The work of a micro-batch follows its own rows, not the stored history: the state
is looked up by key, and the stored tables are not read. The state keeps every
distinct content; with the RocksDB state store it lies on disk, not in memory.

When Spark delivers a batch again after a stop, rows that the stopped attempt
already wrote to the batch's partition are left out, so the tables end with each
row once. Each append is one Spark job whose files only become visible when it
commits.

The cleaned table stores the parsed dates together with their raw text
(``<column>_text``), which is what a repeated batch compares against, and the
earliest arrival of the micro-batch that stored the row (``batch_arrival``).
Landing is in arrival order, so ``batch_arrival`` never decreases from one
batch to the next and is the same on every row of a batch; a downstream
stream that keys its watermark on it cannot mistake rows of one batch for
late ones, however the batch's files are split across its own batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import parse_day
from orderlens.operators.cleaning import has_keys
from orderlens.schemas import LANDED_AT, TableSpec
from orderlens.session import exists, stream_settings
from orderlens.sources.tables import stream_path

# Landed bytes per micro-batch. Every batch commits the state of all partitions,
# so that cost follows the data, not the number of files. Files land in arrival
# order, so a batch covers one stretch of arrival time.
BYTES_PER_BATCH = 1 << 30
BATCH_ARRIVAL = "batch_arrival"
# Partition column of the stored tables: the micro-batch that wrote a row.
BATCH = "batch"


def raw_text(column: str) -> str:
    return f"{column}_text"


@dataclass(frozen=True)
class CleanedStreamPaths:
    """Where one table's continuous cleaning keeps its outputs and progress."""

    cleaned: str
    rejected: str
    checkpoint: str


def read_landing(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """A stream of raw rows from a landing folder (or one file), under the declared schema.

    A batch takes ``files_per_batch`` files, or else files of ``bytes_per_batch``; without both, all that have landed.
    """
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(stream_path(path))


def cleaned_schema(spec: TableSpec) -> T.StructType:
    """Columns of the cleaned table: parsed content, raw date texts, first arrival, micro-batch."""
    fields = []
    for f in spec.content_schema.fields:
        fields.append(T.StructField(f.name, T.DateType() if f.name in spec.date_columns else f.dataType, True))
    fields += [T.StructField(raw_text(c), T.StringType(), True) for c in spec.date_columns]
    fields.append(T.StructField(LANDED_AT, T.TimestampType(), True))
    fields.append(T.StructField(BATCH_ARRIVAL, T.TimestampType(), True))
    fields.append(T.StructField(BATCH, T.LongType(), True))
    return T.StructType(fields)


def _same_content(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def first_copies(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Each distinct content of a raw stream, in the micro-batch that first brings it.

    Within a micro-batch ``current_timestamp`` is one fixed value, also when the
    batch is repeated, so it tells contents that are new from known ones.
    """
    seen = raw.withColumn("_seen", F.current_timestamp()).groupBy(*spec.content_columns)
    contents = seen.agg(
        F.min(LANDED_AT).alias(LANDED_AT), F.min("_seen").alias("_first"), F.max("_seen").alias("_last")
    )
    return contents.where(F.col("_first") == F.col("_last")).drop("_first", "_last")


def _append(rows: DataFrame, path: str, batch_id: int, key: list[str]) -> None:
    """Append rows to a batch's partition, but for those that a stopped attempt left there."""
    spark = rows.sparkSession
    partition = f"{path}/{BATCH}={batch_id}"
    if exists(spark, partition):
        stored = spark.read.schema(rows.schema).parquet(partition)
        rows = rows.join(stored, _same_content(rows, stored, key), "left_anti")
    rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH).parquet(path)


def store_batch(firsts: DataFrame, batch_id: int, spec: TableSpec, paths: CleanedStreamPaths) -> None:
    """Store one micro-batch of new contents, split into cleaned and rejected."""
    content = spec.content_columns
    # Persisted because the state is read once and both outputs are cut from it.
    cached = firsts.persist()
    try:
        batch_arrival = cached.agg(F.min(LANDED_AT)).first()[0]
        # The rows are in the cache now. A task per core writes them, not one per partition of
        # the state: each such task reports the figures of all partitions to the driver again.
        firsts = cached.coalesce(max(2, cached.sparkSession.sparkContext.defaultParallelism))
        ok = has_keys(spec.required)
        cleaned = firsts.where(ok).select(
            *[parse_day(c).alias(c) if c in spec.date_columns else F.col(c) for c in content],
            *[F.col(c).alias(raw_text(c)) for c in spec.date_columns],
            LANDED_AT,
            F.lit(batch_arrival).cast("timestamp").alias(BATCH_ARRIVAL),
        )
        _append(cleaned, paths.cleaned, batch_id, [raw_text(c) if c in spec.date_columns else c for c in content])
        _append(firsts.where(~ok), paths.rejected, batch_id, content)
    finally:
        cached.unpersist()


def start_cleaning(
    spark: SparkSession,
    landing: str,
    spec: TableSpec,
    paths: CleanedStreamPaths,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
):
    """Start the continuous cleaning of one landing folder; returns the streaming query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what has landed, then stop). The checkpoint folder holds the stream's
    progress, so starting again after a stop resumes at the first batch
    that did not commit.
    """
    writer = (
        first_copies(read_landing(spark, landing, spec, files_per_batch), spec)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: store_batch(df, batch_id, spec, paths))
        .option("checkpointLocation", paths.checkpoint)
        .queryName(f"clean_{spec.name}")
    )
    with stream_settings(spark):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_cleaned(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The cleaned table with the columns of the batch cleaning (raw texts and arrival dropped)."""
    schema = cleaned_schema(spec)
    return spark.read.schema(schema).parquet(path).select(*spec.content_columns)


def read_rejected(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(path).select(*spec.content_columns)


def cleaned_stream(spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
    """The cleaned table read as a stream: new files of later batches arrive as new rows.

    Without ``files_per_batch`` each trigger takes every file committed so
    far, so the cleaning batches reach the reader whole.
    """
    reader = spark.readStream.schema(cleaned_schema(spec))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
