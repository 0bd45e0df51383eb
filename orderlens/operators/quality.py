"""Data-quality reports over the raw and cleaned tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import is_parse_failure, month_label, parse_day, utc_day
from orderlens.schemas import TableSpec


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset with its row count, duplicates counted."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows") for name, df in named.items()]
    )


def null_profile(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Per column: rows, NULLs, and exact empty strings (NULL for non-text columns).

    One aggregation pass per table; the single result row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in spec.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_null__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.col(f.name) == "").alias(f"n_empty__{f.name}"))
    per_column = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("n_rows"),
            F.col(f"n_null__{f.name}").alias("n_null"),
            (F.col(f"n_empty__{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("long")).alias("n_empty"),
        )
        for f in spec.schema.fields
    ]
    rows = raw.agg(*aggs).select(F.explode(F.array(*per_column)).alias("row"))
    return rows.select(F.lit(spec.name).alias("table_name"), "row.*")


def duplicate_row_report(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows, distinct rows, distinct content (arrival ignored) and distinct non-NULL ids of a table."""
    first = spec.schema.fields[0].name
    # NULL arrivals count as one more distinct value of their content.
    arrivals = F.count_distinct("landed_at") + F.max(F.col("landed_at").isNull().cast("int"))
    content = raw.groupBy(*spec.content_columns).agg(F.count(F.lit(1)).alias("n"), arrivals.alias("rows"))
    per_id = content.groupBy(first).agg(F.sum("n").alias("n"), F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("contents"))
    return per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_distinct_rows"),
        F.coalesce(F.sum("contents"), F.lit(0)).alias("n_distinct_content"),
        F.count(first).alias("n_distinct_ids"),
    ).select(F.lit(spec.name).alias("table_name"), "*")


def key_conflicts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Ids carrying more than one distinct row once exact copies are removed."""
    key = spec.id_column
    distinct_rows = raw.select(*spec.content_columns).distinct().where(F.col(key).isNotNull())
    return (
        distinct_rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
        .select(F.lit(spec.name).alias("table_name"), F.col(key).alias("key_value"), "n_versions")
    )


def date_parse_failures(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw date texts that fail both accepted layouts, with how many raw rows hold each."""
    return union_all(
        [
            raw.where(is_parse_failure(c))
            .groupBy(F.col(c).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"), "raw_value", "n_rows")
            for c in spec.date_columns
        ]
    )


def late_arrivals(raw_orders: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per order month: rows, rows landing more than ``late_after_days`` after the order day, worst delay."""
    dated = raw_orders.select(parse_day("order_date").alias("d"), "landed_at").where(F.col("d").isNotNull())
    lag = F.datediff(utc_day("landed_at"), F.col("d"))
    return (
        dated.withColumn("_days_late", lag)
        .groupBy(month_label("d").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_days_late") > late_after_days).alias("n_late"),
            F.max("_days_late").cast("int").alias("max_days_late"),
        )
    )


def returns_before_order(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Return and order row pairs where the return is dated before its order."""
    r = returns.where(F.col("return_date").isNotNull()).select("return_id", "order_id", "return_date")
    o = orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return (
        r.join(o, "order_id", "inner")
        .where(F.col("return_date") < F.col("order_date"))
        .select(
            "return_id",
            "order_id",
            "return_date",
            "order_date",
            F.datediff("order_date", "return_date").alias("days_before"),
        )
    )
