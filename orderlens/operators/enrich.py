"""Enrichment joins between the cleaned tables.

All joins are equi-joins on one id column and keep bag semantics: a key with
two cleaned rows on each side yields four rows. NULL keys never match.
Spark chooses the join algorithm; with adaptive execution on, a side that
turns out small at run time is broadcast and skewed keys are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import net_amount

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "discount_pct"]
CUSTOMER_ATTRIBUTES = ["signup_date", "country", "customer_tier", "email"]
LINE_ATTRIBUTES = ["item_id", "product_id", "quantity", "unit_price", "category"]
RETURN_COLUMNS = ["return_id", "order_id", "return_date", "reason", "refund_amount"]


def with_net_amount(orders: DataFrame) -> DataFrame:
    """Add the exact decimal ``net_amount`` = total x (1 - discount / 100)."""
    return orders.withColumn("net_amount", net_amount("total_amount", "discount_pct"))


def with_negative_flag(orders: DataFrame) -> DataFrame:
    """Add ``is_negative_amount``: total below zero; NULL for a NULL total."""
    return orders.withColumn("is_negative_amount", F.col("total_amount") < 0)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order beside each cleaned row of its customer; unknown customers drop out."""
    return orders.join(customers, "customer_id", "inner").select(
        "customer_id", *[c for c in ORDER_COLUMNS if c != "customer_id"], *CUSTOMER_ATTRIBUTES
    )


def orders_customers_items(enriched_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Order-and-customer rows at line grain."""
    return enriched_orders.join(items, "order_id", "inner").select(
        *ORDER_COLUMNS, *CUSTOMER_ATTRIBUTES, *LINE_ATTRIBUTES
    )


def orders_with_items(net_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each line beside its order; the order's whole net repeats on every line."""
    return net_orders.join(items, "order_id", "inner").select(*ORDER_COLUMNS, "net_amount", *LINE_ATTRIBUTES)


def returns_with_items(returns: DataFrame, items: DataFrame) -> DataFrame:
    """Each return beside every line of its order (the order itself is not checked)."""
    return returns.join(items, "order_id", "inner").select(
        "order_id", *[c for c in RETURN_COLUMNS if c != "order_id"], *LINE_ATTRIBUTES
    )


def returned_orders(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Order rows with any return, each once; the ids of the returns are looked up in hash tables."""
    return orders.join(returns.select("order_id").hint("shuffle_hash"), "order_id", "left_semi").select(*orders.columns)


def returns_with_customers(returns: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Each return beside its order and customer; unknown orders or customers drop out."""
    return returns.join(enriched_orders, "order_id", "inner").select(
        "order_id",
        *[c for c in RETURN_COLUMNS if c != "order_id"],
        "customer_id",
        "order_date",
        "status",
        "total_amount",
        "discount_pct",
        *CUSTOMER_ATTRIBUTES,
    )


def returns_with_valid_order(returns: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Returns whose order and customer both exist, each once."""
    return returns.join(enriched_orders.select("order_id"), "order_id", "left_semi").select(*RETURN_COLUMNS)


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned customer rows with at least one cleaned order, each once."""
    return customers.join(orders.select("customer_id"), "customer_id", "left_semi")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned customer rows without any cleaned order."""
    return customers.join(orders.select("customer_id"), "customer_id", "left_anti")


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose order id matches no cleaned order.

    Each task looks its lines up in a hash table of the order ids dealt to it, each id once,
    so the lines are neither sorted nor held.
    """
    ids = orders.select("order_id").hint("shuffle_hash")
    return items.join(ids, "order_id", "left_anti").select(*items.columns)


def orphan_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Returns whose order id matches no cleaned order."""
    return returns.join(orders.select("order_id"), "order_id", "left_anti").select(*returns.columns)
