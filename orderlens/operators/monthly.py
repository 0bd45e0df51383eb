"""Monthly, yearly and cohort reports over the current state of orders.

The inputs are current orders (one row per order id, its latest landed
version, with a customer id and an exact ``net_amount``) and the current
customer master (one row per customer id). Orders are first reduced to
small per-customer or per-order aggregates before any join, so a customer
holding a large share of all orders reaches the join as a few rows instead
of its raw orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label
from orderlens.functions.labels import ORDER_STATUSES, canonical_label, reason_group, strip_space
from orderlens.functions.money import MONEY, money, ratio


def dated(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_date").isNotNull())


def _month_index(day: str | Column) -> Column:
    """Months since year 0 of a date, so month differences are plain subtraction."""
    c = F.col(day) if isinstance(day, str) else day
    return F.year(c) * F.lit(12) + F.month(c) - F.lit(1)


def monthly_revenue_by_country(current_orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Orders and exact net per (order month, customer country) of dated current orders of known customers."""
    per_customer = (
        dated(current_orders)
        .groupBy("customer_id", month_label("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("net_amount").alias("_net"))
    )
    joined = per_customer.join(current_customers.select("customer_id", "country"), "customer_id", "inner")
    return joined.groupBy("month", "country").agg(
        F.sum("_n").alias("n_orders"), F.sum("_net").alias("net_revenue")
    )


def revenue_rollup_country_tier(current_orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Net revenue per (country, tier), per country and overall, as one rollup.

    ``grouping_level`` is 0 for (country, tier) rows, 1 for country
    subtotals and 2 for the grand total, so NULL values that form a group
    stay apart from the NULLs a subtotal shows.
    """
    per_customer = current_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net_amount").alias("_net")
    )
    base = per_customer.join(
        current_customers.select("customer_id", "country", "customer_tier"), "customer_id", "inner"
    )
    rolled = base.rollup("country", "customer_tier").agg(
        F.grouping_id().alias("_gid"), F.sum("_n").alias("n_orders"), F.sum("_net").alias("net_revenue")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("grouping_level"), "country", "customer_tier", "n_orders", "net_revenue")


def order_status_month_pivot(current_orders: DataFrame, statuses: tuple[str, ...] = ORDER_STATUSES) -> DataFrame:
    """Per order month, current orders in each known status (case and spaces ignored), the rest and the total.

    Conditional counts in one aggregation: one pass, no pivot discovery job.
    """
    status = canonical_label("status")
    known = [F.count_if(status == F.lit(s)).alias(s) for s in statuses]
    other = F.count_if(status.isNull() | ~status.isin(*statuses)).alias("other_status")
    return (
        dated(current_orders)
        .groupBy(month_label("order_date").alias("month"))
        .agg(*known, other, F.count(F.lit(1)).alias("n_orders"))
    )


def net_revenue_after_refunds(current_orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Monthly net of dated current orders, refunds against them, and the difference.

    Refunds are summed per order id before they meet the orders, then
    counted in the month of the order.
    """
    orders = dated(current_orders).select("order_id", month_label("order_date").alias("month"), "net_amount")
    refund_per_order = (
        returns.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(money("refund_amount")).alias("_refund"))
    )
    joined = orders.join(refund_per_order, "order_id", "left")
    zero = F.lit(0).cast(MONEY)
    per_month = joined.groupBy("month").agg(
        F.sum("net_amount").alias("net_revenue"),
        F.coalesce(F.sum("_refund"), zero).alias("refunds"),
    )
    return per_month.withColumn(
        "net_after_refunds", F.coalesce(F.col("net_revenue"), zero) - F.col("refunds")
    )


def reason_month_summary(returns: DataFrame) -> DataFrame:
    """Distinct return ids and exact refunds per (return month, reason group) of dated returns."""
    return (
        returns.where(F.col("return_date").isNotNull())
        .groupBy(month_label("return_date").alias("month"), reason_group("reason").alias("reason_group"))
        .agg(
            F.count_distinct("return_id").alias("n_returns"),
            F.coalesce(F.sum(money("refund_amount")), F.lit(0).cast(MONEY)).alias("refund_total"),
        )
    )


def return_lag_by_reason(returns: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Days from order to return per reason group: count, min, max, mean and lower median.

    The median comes from a per-group histogram of lag values (bounded by
    the number of distinct lags, not by the group size): the smallest lag
    whose cumulative count reaches half the group.
    """
    orders = dated(current_orders).select("order_id", "order_date")
    pairs = returns.where(F.col("return_date").isNotNull()).join(orders, "order_id", "inner")
    lags = pairs.select(
        reason_group("reason").alias("reason_group"),
        F.datediff("return_date", "order_date").alias("lag"),
    )
    hist = lags.groupBy("reason_group", "lag").agg(F.count(F.lit(1)).alias("_n"))
    by_lag = Window.partitionBy("reason_group").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.select(
        "reason_group",
        "lag",
        "_n",
        F.sum("_n").over(by_lag).alias("_cum"),
        F.sum("_n").over(Window.partitionBy("reason_group")).alias("_total"),
    )
    return hist.groupBy("reason_group").agg(
        F.sum("_n").alias("n_returns"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        (F.sum(F.col("lag").cast("long") * F.col("_n")) / F.sum("_n")).cast("double").alias("avg_lag"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("lag"))).cast("int").alias("median_lag"),
    )


def new_vs_returning_customers(current_orders: DataFrame) -> DataFrame:
    """Per order month, ordering customers split into first-month and earlier customers."""
    active = dated(current_orders).select("customer_id", _month_index("order_date").alias("_m")).distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_first"))
    tagged = active.join(first, "customer_id")
    per_month = tagged.groupBy("_m").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if(F.col("_m") == F.col("_first")).alias("n_new")
    )
    month = F.format_string("%04d-%02d", (F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"))
    return per_month.select(
        month.alias("month"), "n_customers", "n_new", (F.col("n_customers") - F.col("n_new")).alias("n_returning")
    )


def signup_cohort_retention(current_customers: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Share of each signup-month cohort ordering k calendar months after signing up, k >= 0."""
    cohort = current_customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", _month_index("signup_date").alias("_c")
    )
    sizes = cohort.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = dated(current_orders).select("customer_id", _month_index("order_date").alias("_m")).distinct()
    joined = active.join(cohort, "customer_id", "inner").where(F.col("_m") >= F.col("_c"))
    per_k = joined.groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since_signup")).agg(
        F.count(F.lit(1)).alias("n_active")
    )
    out = per_k.join(sizes, "_c")
    month = F.format_string("%04d-%02d", (F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
    return out.select(
        month.alias("cohort_month"),
        "months_since_signup",
        "n_active",
        "cohort_size",
        ratio("n_active", "cohort_size").alias("retention"),
    )


def average_order_value_by_tier(current_orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Orders and exact mean net per (trimmed tier, order year) of dated current orders of known customers."""
    per_customer = (
        dated(current_orders)
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("net_amount").alias("_net"),
            F.count("net_amount").alias("_n_net"),
        )
    )
    tiers = current_customers.select("customer_id", strip_space("customer_tier").alias("customer_tier"))
    joined = per_customer.join(tiers, "customer_id", "inner")
    agg = joined.groupBy("customer_tier", "order_year").agg(
        F.sum("_n").alias("n_orders"), F.sum("_net").alias("_net"), F.sum("_n_net").alias("_n_net")
    )
    return agg.select(
        "customer_tier",
        F.col("order_year").cast("int").alias("order_year"),
        "n_orders",
        F.try_divide(F.col("_net"), F.col("_n_net")).cast("double").alias("avg_net_amount"),
    )
