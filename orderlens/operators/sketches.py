"""Approximate counts and quantiles with Spark's mergeable sketches.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both aggregate
partially on every executor and merge fixed-size states, so a month or
category holding a large share of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label
from orderlens.operators.returns import top_k

# Relative standard deviation of the HyperLogLog++ estimates. Reports allow
# 5% error, five standard deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_customers_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customer ids per order month of dated orders."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(month_label("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("est_customers"))
    )


def order_value_quantiles(current_orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of net order value per order month."""
    values = current_orders.where(F.col("order_date").isNotNull() & F.col("net_amount").isNotNull())
    q = F.percentile_approx(F.col("net_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per_month = values.groupBy(month_label("order_date").alias("month")).agg(q.alias("_q"))
    return per_month.select("month", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def top_products_by_lines(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products on the most order lines with their line counts.

    Counting per product aggregates partially on every executor and ends
    with one row per product of the catalogue, so the counts are exact at
    the cost of an estimate; the top k then come from a per-partition top-k.
    """
    counts = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_lines")
    )
    top = top_k(counts, [F.col("est_lines").desc(), F.col("product_id").asc()], k)
    return top.select("product_id", "est_lines")


def distinct_products_by_category(items: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct product ids per category of lines with a category and product."""
    return (
        items.where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category")
        .agg(F.approx_count_distinct("product_id", rsd).alias("est_products"))
    )
