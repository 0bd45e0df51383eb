"""Pair counts are the same however baskets are dealt over tasks."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from orderlens.operators import products
from orderlens.plans import reports
from orderlens.plans.shop import Shop
from tests.compare import assert_same
from tests.conftest import data_root

SQL = (Path(reports.__file__).parent / "sql" / "co_purchased_product_pairs.sql").read_text()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("lines_per_task", [1, 3, 500])
def test_pairs_match_sql(spark, monkeypatch, dataset, lines_per_task):
    monkeypatch.setattr(products, "LINES_PER_TASK", lines_per_task)
    root = os.path.join(data_root(), dataset)
    shop = Shop(spark, root)
    pairs = products.co_purchased_pairs(shop.current_orders, shop.items)
    assert_same(pairs, root, SQL)


def test_lines_are_not_dealt_by_product(spark):
    """A product on very many lines would otherwise fill one task."""
    orders = spark.createDataFrame([("o1",), ("o2",)], "order_id string")
    items = spark.createDataFrame([(o, p) for o in ("o1", "o2") for p in ("a", "b")], "order_id string, product_id string")
    pairs = products.co_purchased_pairs(orders, items)
    assert "hashpartitioning(product_id" not in pairs._jdf.queryExecution().toString()
    assert pairs.collect() == [("a", "b", 2)]
