"""Customer profiles and comparisons that join orders, returns, lines and customers.

Lines and returns are reduced to one row per order (and category) before they meet
the orders, and orders to one row per customer before they meet the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import reason_group, strip_space
from orderlens.functions.money import money, ratio


def customer_profiles(customers: DataFrame, current_orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per current customer: orders, exact spend, refunds and favourite category; zeros without orders.

    The favourite category is on the most orders, each counted once; ties go to the first in byte order.
    """
    refunds = returns.groupBy("order_id").agg(F.coalesce(F.sum(money("refund_amount")), F.lit(0)).alias("_refund"))
    orders = current_orders.select("order_id", "customer_id", "order_date", "net_amount").join(refunds, "order_id", "left")
    totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"),
        F.sum("net_amount").alias("net_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count("_refund").alias("n_returned_orders"),
        F.sum("_refund").alias("refund_total"),
    )
    held = items.where(F.col("category").isNotNull()).select("order_id", "category").distinct()
    liked = held.join(current_orders.select("order_id", "customer_id"), "order_id").groupBy("customer_id", "category").count()
    liked = liked.groupBy("customer_id").agg(F.min(F.struct(-F.col("count"), "category"))["category"].alias("favourite_category"))
    known = customers.select("customer_id", "signup_date", "country", "customer_tier")
    found = known.join(totals, "customer_id", "left").join(liked, "customer_id", "left")
    zeros = {c: F.coalesce(c, F.lit(0)) for c in ("n_orders", "net_spend", "n_returned_orders", "refund_total")}
    return found.withColumns(zeros)


def discount_effect_by_tier(current_orders: DataFrame, customers: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer tier and discount band: orders, their exact mean net and the share with a return.

    A band is named by its upper end: 0, above 0 to 10, and so on to 100. Other discounts are in band NULL.
    """
    pct = F.col("discount_pct")
    band = F.when(pct.between(0, 100), F.ceil(pct / 10) * 10).cast("int").alias("discount_band")
    returned = returns.select("order_id").distinct().withColumn("_returned", F.lit(1))
    orders = current_orders.select("order_id", "customer_id", band, "net_amount").join(returned, "order_id", "left")
    per_customer = orders.groupBy("customer_id", "discount_band").agg(
        F.count("*").alias("_n"), F.sum("net_amount").alias("_net"), F.count("net_amount").alias("_priced"), F.count("_returned").alias("_returned")
    )
    tiers = customers.select("customer_id", strip_space("customer_tier").alias("customer_tier"))
    groups = per_customer.join(tiers, "customer_id").groupBy("customer_tier", "discount_band")
    return groups.agg(
        F.sum("_n").alias("n_orders"),
        ratio(F.sum("_net"), F.sum("_priced")).alias("avg_net_amount"),
        ratio(F.sum("_returned"), F.sum("_n")).alias("return_rate"),
    )


def refund_reason_by_category(returns: DataFrame, items: DataFrame) -> DataFrame:
    """Per category and reason group: returns of orders that hold the category, and their refunds.

    A return counts in full in every category of its order.
    """
    held = items.select("order_id", "category").distinct()
    rows = returns.select("order_id", "return_id", "refund_amount", reason_group("reason").alias("reason_group"))
    return rows.join(held, "order_id").groupBy("category", "reason_group").agg(
        F.countDistinct("return_id").alias("n_returns"), F.coalesce(F.sum(money("refund_amount")), F.lit(0)).alias("refund_total")
    )


def order_total_mismatches(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Current orders whose stored total is not, to the cent, the sum of quantity times price over their lines."""
    value = F.col("quantity") * money("unit_price")
    lines = items.groupBy("order_id").agg(F.sum(value).alias("_sum"), F.count("*").alias("_n"), F.count_if(value.isNull()).alias("_unpriced"))
    orders = current_orders.select("order_id", money("total_amount").alias("total_amount")).where("total_amount IS NOT NULL")
    line_total = F.coalesce("_sum", F.lit(0))
    found = orders.join(lines, "order_id", "left").select(
        "order_id",
        "total_amount",
        line_total.alias("line_total"),
        (F.col("total_amount") - line_total).alias("difference"),
        F.coalesce("_n", F.lit(0)).alias("n_lines"),
        F.coalesce("_unpriced", F.lit(0)).alias("n_unpriced_lines"),
    )
    return found.where("difference != 0")
