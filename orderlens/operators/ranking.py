"""Global positions and ranks without a single-partition window.

A window with no partition key, or one keyed by a low-cardinality column
such as country, sorts everything in one task. Here rows are instead
range-partitioned on the sort key, sorted inside each partition, and
numbered locally; a tiny table of per-partition sizes (one row per
partition, so its size is bounded by the partition count) turns local
numbers into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_global_position(
    df: DataFrame,
    order_by: list[Column | str],
    position_col: str = "position",
    total_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the global order ``order_by``.

    Rows that tie on the order get distinct, arbitrary positions. With
    ``total_col`` the total row count is added as well.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    # monotonically_increasing_id holds the partition index in its upper bits
    # and the record number within the (now sorted) partition in the lower 33.
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_row_id", 33).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS)).alias("_local"),
    ).drop("_row_id")
    # Materialise once so the partition sizes and the rows agree even if a
    # task is recomputed after an executor loss.
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(position_col, F.col("_offset") + F.col("_local"))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_part", "_local", "_offset", "_total")


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    value: str,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """SQL ``rank()`` of ``value`` within ``group_cols``, computed in parallel.

    rank = 1 + number of rows in the same group with a strictly better value.
    Groups compare NULL equal to NULL. Positions come from one global sort on
    (group, value); the rank is the first position of the row's tie group
    minus the first position of its group.
    """
    order_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    # Tied rows may take any order; a hash of the whole row spreads a large
    # tie group (say, every zero spend of a big country) over several range
    # partitions instead of one.
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).asc()
    positioned = with_global_position(
        df, [*[F.col(c).asc_nulls_first() for c in group_cols], order_value, spread], "_pos"
    )
    keys = [*group_cols, value]
    renamed = {c: f"_k{i}" for i, c in enumerate(keys)}
    tie_start = positioned.groupBy(*[F.col(c).alias(renamed[c]) for c in keys]).agg(
        F.min("_pos").alias("_tie_start")
    )
    # A group's first position is its smallest tie start: aggregate the
    # per-(group, value) table instead of scanning every row again.
    group_start = tie_start.groupBy(*[F.col(renamed[c]).alias(f"_g{i}") for i, c in enumerate(group_cols)]).agg(
        F.min("_tie_start").alias("_group_start")
    )
    ranks = tie_start.join(
        group_start, [tie_start[renamed[c]].eqNullSafe(group_start[f"_g{i}"]) for i, c in enumerate(group_cols)]
    ).select(
        *[tie_start[renamed[c]] for c in keys],
        (F.col("_tie_start") - F.col("_group_start") + 1).cast("int").alias(rank_col),
    )
    joined = positioned.join(ranks, [positioned[c].eqNullSafe(ranks[renamed[c]]) for c in keys])
    return joined.select(*[positioned[c] for c in df.columns], ranks[rank_col])


def with_greater_sum(df: DataFrame, value: str, out: str) -> DataFrame:
    """One row per distinct ``value``, with the sum of all greater values in ``df``, repeated ones included."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = df.groupBy(value).agg((F.count(F.lit(1)) * F.col(value)).alias("_sum"))
    # Materialised, so that all readers see the same range borders.
    ranged = cut_lineage(sums.repartitionByRange(n, F.col(value).desc()).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("_part").agg(F.sum("_sum").alias("_all"))
    parts = parts.select("_part", F.sum("_all").over(before).alias("_offset"))
    ahead = Window.partitionBy("_part").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.sum("_sum").over(ahead))
    total = F.coalesce("_offset", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return inside.join(F.broadcast(parts), "_part").select(value, total.alias(out))
