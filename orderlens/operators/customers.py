"""Customer spend, spend rank and rolling order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import epoch_seconds
from orderlens.functions.money import MONEY
from orderlens.operators.ranking import rank_within


def lifetime_net_spend(net_orders: DataFrame) -> DataFrame:
    """Exact sum of net per customer id over every cleaned order row, all statuses.

    Partial aggregation before the shuffle keeps a customer with a large
    share of all orders from landing as raw rows in one task.
    """
    return net_orders.groupBy("customer_id").agg(F.sum("net_amount").alias("lifetime_net_spend"))


def customer_lifetime_spend(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Every cleaned customer row with its lifetime spend; 0 when it has none or it is NULL."""
    joined = customers.join(spend, "customer_id", "left")
    return joined.withColumn(
        "lifetime_net_spend", F.coalesce(F.col("lifetime_net_spend"), F.lit(0).cast(MONEY))
    )


def spend_rank_by_country(customer_spend: DataFrame) -> DataFrame:
    """SQL rank of lifetime spend within country, highest first; ties share a rank and leave a gap.

    Country is exact text and NULL is one group. The rank is computed by a
    parallel global sort rather than one window task per country.
    """
    return rank_within(
        customer_spend, ["country"], "lifetime_net_spend", descending=True, rank_col="customer_spend_rank_by_country"
    )


def rolling_order_count(orders: DataFrame, days: int = 7) -> DataFrame:
    """Orders of the same customer on the order's day and the ``days - 1`` days before.

    Counts are first reduced to one row per (customer, day), so a customer
    with a large share of all orders costs one row per active day in the
    range window; the counts are then joined back to every order row.
    Undated orders count the customer's other undated orders.
    """
    per_day = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    frame = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = per_day.select(
        F.col("customer_id").alias("_customer"),
        F.col("order_date").alias("_day"),
        F.sum("_n").over(frame).cast("long").alias("rolling_7d_order_count"),
    )
    cond = [orders["customer_id"].eqNullSafe(rolled["_customer"]), orders["order_date"].eqNullSafe(rolled["_day"])]
    joined = orders.join(rolled, cond, "inner")
    return joined.select(
        *[orders[c] for c in orders.columns],
        epoch_seconds(orders["order_date"]).alias("order_timestamp"),
        rolled["rolling_7d_order_count"],
    )
