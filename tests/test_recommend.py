"""Recommendations on customers with planted tastes, made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlens.operators import recommend


@pytest.mark.parametrize("slice_products", [recommend.SLICE_PRODUCTS, 17])
def test_planted_tastes_are_found(spark, slice_products):
    rng = random.Random(4)
    orders, items, bought = [], [], {}
    for c in range(300):
        taste = c % 4
        bought[f"c{c}"] = {f"p{taste}-{p}" for p in rng.sample(range(15), 8)}
        for k, product in enumerate(sorted(bought[f"c{c}"])):
            orders.append((f"o{c}-{k // 3}", f"c{c}"))
            items.append((f"o{c}-{k // 3}", product))
    # One customer has everything, and one line names no product.
    everything = {f"p{t}-{p}" for t in range(4) for p in range(15)}
    orders.append(("all", "all"))
    items += [("all", p) for p in everything] + [("o1-0", None)]
    orders = spark.createDataFrame(sorted(set(orders)), "order_id string, customer_id string")
    items = spark.createDataFrame(items, "order_id string, product_id string")
    found = recommend.recommend_products(orders, items, k=5, slice_products=slice_products).collect()
    assert len(found) == 300 * 5 and {r.customer_id for r in found} == set(bought)
    assert not any(r.product_id in bought[r.customer_id] for r in found)
    liked = sum(r.product_id.startswith(f"p{int(r.customer_id[1:]) % 4}-") for r in found)
    assert liked > 0.95 * len(found)


def test_no_purchases(spark):
    orders = spark.createDataFrame([("o", "c")], "order_id string, customer_id string")
    items = spark.createDataFrame([("o", None)], "order_id string, product_id string")
    assert recommend.recommend_products(orders, items).count() == 0


@pytest.mark.parametrize("columns", [3, 10, 500, 640, 1000, 5003])
def test_best_places_are_the_highest_scores(columns):
    # Rounded, so that many scores tie.
    scores = np.random.default_rng(5).normal(size=(40, columns)).round(1).astype(np.float32)
    row, column = recommend.best_places(scores, 10)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (row == np.repeat(np.arange(40), expected.shape[1])).all()
    assert (column == expected.ravel()).all()
