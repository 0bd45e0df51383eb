"""Cleaning, enrichment, customer, revenue and return reports over a data root.

Each function takes a session and the folder holding the four raw tables
and returns a lazy DataFrame with the report's published columns. Money is
exact decimal inside and double in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import cleaning, customers, enrich, quality, returns, revenue
from orderlens.plans.shop import Shop, emit
from orderlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS
from orderlens.session import work_dir
from orderlens.sources.sinks import read_dataset, write_dataset


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder under the session's shared folder and read it back."""
    path = work_dir(df.sparkSession, name)
    write_dataset(df, path)
    return read_dataset(df.sparkSession, path, df.schema)


# Cleaning


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer rows with an id, tier lower-cased, signup date parsed."""
    return stored(Shop(spark, root).customers, "clean-customers")


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order rows with order and customer id, order date parsed."""
    return stored(Shop(spark, root).orders, "clean-orders")


def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines with an order id."""
    return stored(Shop(spark, root).items, "clean-order-items")


def clean_returns(spark: SparkSession, root: str) -> DataFrame:
    """Distinct returns with an order id, return date parsed."""
    return stored(Shop(spark, root).returns, "clean-returns")


def rejected_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order rows lacking an order or customer id, values as landed."""
    return stored(cleaning.rejected_orders(Shop(spark, root).raw_orders), "rejected-orders")


# Orders


def order_net_amount(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders with their exact net after discount."""
    return emit(Shop(spark, root).net_orders)


def negative_amount_flag(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders flagged when the total is below zero."""
    return enrich.with_negative_flag(Shop(spark, root).orders)


def rolling_7d_order_count(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned order with its customer's order count over the day and the six before."""
    return customers.rolling_order_count(Shop(spark, root).orders)


# Customers


def lifetime_net_spend(spark: SparkSession, root: str) -> DataFrame:
    """Exact net spend per customer id over all cleaned orders."""
    return emit(customers.lifetime_net_spend(Shop(spark, root).net_orders))


def _customer_spend(shop: Shop) -> DataFrame:
    return customers.customer_lifetime_spend(shop.customers, customers.lifetime_net_spend(shop.net_orders))


def customer_lifetime_spend(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned customer row with its lifetime spend, 0 if none."""
    return emit(_customer_spend(Shop(spark, root)))


def spend_rank_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Customers ranked by lifetime spend within their country."""
    return emit(customers.spend_rank_by_country(_customer_spend(Shop(spark, root))))


# Enrichment and referential checks


def orders_with_customers(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).enriched_orders


def orders_customers_items(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return enrich.orders_customers_items(shop.enriched_orders, shop.items)


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return stored(enrich.orphan_items(shop.items, shop.orders), "orphan-items")


def orphan_returns(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return stored(enrich.orphan_returns(shop.returns, shop.orders), "orphan-returns")


def customers_with_orders(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return enrich.customers_with_orders(shop.customers, shop.orders)


def customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return enrich.customers_without_orders(shop.customers, shop.orders)


def orders_with_items(spark: SparkSession, root: str) -> DataFrame:
    return emit(Shop(spark, root).order_lines)


def returns_with_items(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).return_lines


def returns_with_customers(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).returns_customers


def returns_with_valid_order(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return enrich.returns_with_valid_order(shop.returns, shop.enriched_orders)


# Refunds


def refund_total_per_return(spark: SparkSession, root: str) -> DataFrame:
    return emit(Shop(spark, root).refund_totals)


def returns_with_refund_total(spark: SparkSession, root: str) -> DataFrame:
    return emit(Shop(spark, root).refund_rows)


def refunds_with_net(spark: SparkSession, root: str) -> DataFrame:
    return emit(Shop(spark, root).refund_net)


def refund_exceeds_net(spark: SparkSession, root: str) -> DataFrame:
    return emit(returns.refund_exceeds_net(Shop(spark, root).refund_net))


def top_refunds(spark: SparkSession, root: str) -> DataFrame:
    return emit(returns.top_refunds(Shop(spark, root).refund_rows))


def top_customers_by_refund(spark: SparkSession, root: str) -> DataFrame:
    return emit(returns.top_customers_by_refund(Shop(spark, root).returns_customers))


# Return rates


def orders_per_return_by_category(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return returns.orders_per_return_by_category(shop.order_lines, shop.return_lines)


def return_rate_per_tier(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return returns.return_rate_per_tier(shop.enriched_orders, shop.returns_customers)


def return_rate_per_category(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return returns.return_rate_per_category(shop.order_lines, shop.returns)


# Revenue


def category_month_revenue(spark: SparkSession, root: str) -> DataFrame:
    return emit(revenue.category_month_revenue(Shop(spark, root).order_lines))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return emit(revenue.monthly_revenue(revenue.category_month_revenue(Shop(spark, root).order_lines)))


def _category_month_totals(shop: Shop) -> DataFrame:
    return revenue.category_month_totals(revenue.category_month_revenue(shop.order_lines))


def category_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return emit(_category_month_totals(Shop(spark, root)))


def revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return emit(revenue.revenue_share(_category_month_totals(Shop(spark, root))))


def allocated_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return revenue.allocated_revenue_share(shop.net_orders, shop.items)


# Data quality


def data_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the rejected, orphan-line, net-amount and refund-total datasets."""
    shop = Shop(spark, root)
    return quality.row_counts(
        {
            "rejected_orders": cleaning.rejected_orders(shop.raw_orders),
            "orphan_items": enrich.orphan_items(shop.items, shop.orders),
            "orders_with_net": shop.net_orders,
            "returns_with_refund_total": shop.refund_rows,
        }
    )


def _raw_tables(shop: Shop):
    return [
        (CUSTOMERS, shop.raw_customers),
        (ORDERS, shop.raw_orders),
        (ORDER_ITEMS, shop.raw_items),
        (RETURNS, shop.raw_returns),
    ]


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.union_all([quality.null_profile(df, spec) for spec, df in _raw_tables(shop)])


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.union_all([quality.duplicate_row_report(df, spec) for spec, df in _raw_tables(shop)])


def key_conflicts_report(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.union_all([quality.key_conflicts(df, spec) for spec, df in _raw_tables(shop)])


def date_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.union_all(
        [quality.date_parse_failures(df, spec) for spec, df in _raw_tables(shop) if spec.date_columns]
    )


def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(Shop(spark, root).raw_orders)


def returns_before_order(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.returns_before_order(shop.returns, shop.orders)

