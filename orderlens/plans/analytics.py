"""Reports over the current state of orders and customers.

Each function takes a session and the folder holding the four raw tables
and returns a lazy DataFrame (the email clusters, rank-based and mined
reports materialise intermediate results in the checkpoint folder, and
reports with large joins are computed at once and read back from there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import utc_day
from orderlens.operators import (
    anomalies,
    current,
    customer_value,
    forecast,
    intervals,
    linking,
    monthly,
    products,
    profiles,
    propensity,
    recommend,
    restatements,
    returns,
    sales,
    segments,
    sequences,
    sketches,
)
from orderlens.operators.revenue import units_to_currency
from orderlens.plans.shop import Shop, emit
from orderlens.schemas import LANDED_AT
from orderlens.session import cut_lineage, stored, work_dir
from orderlens.sources.sinks import read_dataset, write_dataset


# Monthly and cohort reports


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return emit(monthly.monthly_revenue_by_country(shop.current_orders, shop.current_customers))


def revenue_rollup_country_tier(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return emit(monthly.revenue_rollup_country_tier(shop.current_orders, shop.current_customers))


def order_status_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    return monthly.order_status_month_pivot(Shop(spark, root).current_orders)


def net_revenue_after_refunds(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return emit(monthly.net_revenue_after_refunds(shop.current_orders, shop.returns))


def reason_month_summary(spark: SparkSession, root: str) -> DataFrame:
    return emit(monthly.reason_month_summary(Shop(spark, root).returns))


def return_lag_by_reason(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return monthly.return_lag_by_reason(shop.returns, shop.current_orders)


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return monthly.new_vs_returning_customers(Shop(spark, root).current_orders)


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return monthly.signup_cohort_retention(shop.current_customers, shop.current_orders)


def average_order_value_by_tier(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return monthly.average_order_value_by_tier(shop.current_orders, shop.current_customers)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return emit(restatements.revenue_restatements(Shop(spark, root).raw_orders))


def revenue_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return emit(anomalies.revenue_anomaly_days(shop.current_orders, shop.current_customers))


def basket_size_trend(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.basket_size_trend(shop.current_orders, shop.items)


def discount_effect_by_tier(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return profiles.discount_effect_by_tier(shop.current_orders, shop.current_customers, shop.returns)


def refund_reason_by_category(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return stored(emit(profiles.refund_reason_by_category(shop.returns, shop.items)), "refund-reasons", shop.tasks)


def order_refund_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return emit(returns.order_refund_reconciliation(shop.current_orders, shop.returns))


def return_comment_words(spark: SparkSession, root: str) -> DataFrame:
    return emit(returns.return_comment_words(Shop(spark, root).returns))


# Tables for other reports


def _published(rows: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table as the new contents of its dataset, and read it back."""
    rows = emit(rows)
    write_dataset(rows, folder, partition_by)
    return read_dataset(rows.sparkSession, folder, rows.schema)


def sales_fact_build(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish the line-level sales table, partitioned by order year and month."""
    shop = Shop(spark, root)
    history = current.tier_history(shop.raw_customers)
    lines = sales.sales_lines(shop.current_orders, shop.items, shop.current_customers, history)
    return _published(lines, output or work_dir(spark, "sales-fact"), ("year", "month")).drop("year", "month")


def customer_profile_build(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish one profile per current customer."""
    shop = Shop(spark, root)
    found = profiles.customer_profiles(shop.current_customers, shop.current_orders, shop.items, shop.returns)
    return _published(found, output or work_dir(spark, "customer-profiles"))


def product_master(spark: SparkSession, root: str) -> DataFrame:
    return products.product_master(Shop(spark, root).items)


def order_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return emit(profiles.order_total_mismatches(shop.current_orders, shop.items))


# Customer sequences and segments


def customer_churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return intervals.customers_at_risk(Shop(spark, root).current_orders)


def repeat_purchase_interval_by_product(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return stored(intervals.repeat_intervals(shop.current_orders, shop.items), "repeat-intervals", shop.tasks)


def order_status_durations(spark: SparkSession, root: str) -> DataFrame:
    return intervals.status_durations(Shop(spark, root).raw_orders)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per customer that they have not bought yet."""
    shop = Shop(spark, root)
    return recommend.recommend_products(shop.current_orders, shop.items)


def next_order_categories(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return sequences.next_order_categories(shop.current_orders, shop.items)


def order_gaps_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return sequences.order_gaps(Shop(spark, root).current_orders)


def running_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return emit(sequences.running_spend(Shop(spark, root).current_orders))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return emit(segments.rfm_segments(Shop(spark, root).current_orders))


def customer_value_clusters(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return segments.customer_value_clusters(shop.current_orders, shop.current_customers)


def customer_email_clusters(spark: SparkSession, root: str) -> DataFrame:
    return linking.customer_email_clusters(Shop(spark, root).raw_customers)


# Products and categories


def top_categories_per_month(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.top_categories_per_month(shop.current_orders, shop.items)


def category_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.category_yoy_growth(shop.current_orders, shop.items)


def top_products_by_allocated_revenue(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.top_products_by_allocated_revenue(shop.current_orders, shop.items)


def monthly_revenue_forecast(spark: SparkSession, root: str, horizon: int = 3, window: int | None = None) -> DataFrame:
    """Next months' allocated net revenue per category from a linear trend over the history.

    The history ends with the month in which the last row landed, so an order
    dated in the future does not move the forecast.
    """
    shop = Shop(spark, root)
    units = products.category_month_units(shop.current_orders, shop.items)
    arrived = shop.raw_orders.agg(F.date_format(F.max(LANDED_AT), "yyyy-MM")).first()[0]
    # A category is one series however it is spelled.
    units = units.where(F.col("month") <= arrived).withColumn("category", F.initcap(F.trim("category")))
    # One row per (month, category): small, and read twice below.
    history = cut_lineage(units.select("month", "category", units_to_currency("_units").alias("revenue")))
    last = forecast.last_history_month(history)
    if last is None:
        return forecast.trend_forecast(history, 0, horizon, window).limit(0)
    return forecast.trend_forecast(history, last, horizon, window)


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Spend expected of each current customer in the six months after the last order day."""
    shop = Shop(spark, root)
    # An order dated after its own arrival has a wrong date.
    as_of = shop.current_orders.where(F.col("order_date") <= utc_day(LANDED_AT)).agg(F.max("order_date")).first()[0]
    if as_of is None:
        return spark.createDataFrame([], "customer_id string, recent_spend double, expected_spend double")
    found = customer_value.customer_value_forecast(shop.current_customers, shop.current_orders, shop.returns, as_of)
    # Forecasts are written, so that readers need neither the model nor its plan.
    folder = work_dir(spark, "customer-value")
    found.write.parquet(folder)
    return spark.read.parquet(folder)


def return_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Every dated current order scored by a return model trained on the training split."""
    shop = Shop(spark, root)
    # Training makes many passes over the features; materialise them once.
    features = cut_lineage(
        propensity.order_features(shop.current_orders, shop.items, shop.current_customers, shop.returns)
    )
    model = propensity.fit_return_model(features)
    # Scores are written, so that readers need neither the model nor its plan.
    folder = work_dir(spark, "return-propensity")
    propensity.score_orders(model, features).write.parquet(folder)
    return spark.read.parquet(folder)


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.product_abc_classes(shop.current_orders, shop.items)


def product_return_rate(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.product_return_rate(shop.current_orders, shop.items, shop.returns)


def co_purchased_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return stored(products.co_purchased_pairs(shop.current_orders, shop.items), "product-pairs", shop.tasks)


def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return products.frequent_product_sets(shop.current_orders, shop.items)


# Estimates


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_customers_by_month(Shop(spark, root).orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.order_value_quantiles(Shop(spark, root).current_orders)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return sketches.top_products_by_lines(Shop(spark, root).items)


def approx_distinct_products_by_category(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_products_by_category(Shop(spark, root).items)
