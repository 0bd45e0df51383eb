"""Allocated revenue on made-up orders with known answers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators.products import top_categories_per_month


def test_equal_categories_share_the_first_place(spark):
    orders = spark.createDataFrame([("O1", "2024-05-01", Decimal("10.00"))], "order_id string, day string, net_amount decimal(38,6)")
    orders = orders.select("order_id", F.to_date("day").alias("order_date"), "net_amount")
    lines = [(f"I{k}", "O1", f"P{k}", 1, 5.0, name) for k, name in enumerate(("Books", "Games", "Toys"))]
    items = spark.createDataFrame(lines, "item_id string, order_id string, product_id string, quantity int, unit_price double, category string")
    got = top_categories_per_month(orders, items).collect()
    assert {(r.category, r.category_rank) for r in got} == {("Books", 1), ("Games", 1), ("Toys", 1)}
