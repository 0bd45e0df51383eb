"""Sketch estimates, mined product sets and value clusters against exact answers."""

from __future__ import annotations

import bisect
import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label
from orderlens.operators import products, sketches
from orderlens.plans import analytics
from orderlens.plans.shop import Shop
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def shop(request, spark):
    return Shop(spark, os.path.join(data_root(), request.param))


def test_distinct_customers_within_five_deviations(shop):
    est = {r["month"]: r["est_customers"] for r in sketches.distinct_customers_by_month(shop.orders).collect()}
    exact = {
        r["month"]: r["n"]
        for r in shop.orders.where("order_date IS NOT NULL")
        .groupBy(month_label("order_date").alias("month"))
        .agg(F.countDistinct("customer_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= max(1, 5 * sketches.DISTINCT_RSD * n), month


def test_distinct_products_within_five_deviations(shop):
    est = {r["category"]: r["est_products"] for r in sketches.distinct_products_by_category(shop.items).collect()}
    exact = {
        r["category"]: r["n"]
        for r in shop.items.where("category IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("category")
        .agg(F.countDistinct("product_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for cat, n in exact.items():
        assert abs(est[cat] - n) <= max(1, 5 * sketches.DISTINCT_RSD * n), cat


def test_quantiles_within_rank_error(shop):
    values = {}
    for r in (
        shop.current_orders.where("order_date IS NOT NULL AND net_amount IS NOT NULL")
        .select(month_label("order_date").alias("month"), F.col("net_amount").cast("double").alias("v"))
        .collect()
    ):
        values.setdefault(r["month"], []).append(r["v"])
    got = sketches.order_value_quantiles(shop.current_orders).collect()
    assert {r["month"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["month"]])
        n = len(vs)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            est = r[name]
            assert est in vs
            # The estimate's rank range must reach the target rank, within 1/accuracy.
            lo, hi = bisect.bisect_left(vs, est), bisect.bisect_right(vs, est)
            slack = n / sketches.QUANTILE_ACCURACY + 1
            assert lo - slack <= q * n <= hi + slack, (r["month"], name)


def test_top_products_are_exact(shop):
    counts = Counter(r["product_id"] for r in shop.items.where("product_id IS NOT NULL").select("product_id").collect())
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["product_id"], r["est_lines"]) for r in sketches.top_products_by_lines(shop.items).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == want


def test_frequent_sets_equal_brute_force(spark):
    root = os.path.join(data_root(), "odd")
    shop = Shop(spark, root)
    baskets = {}
    for r in products.basket_lines(shop.current_orders, shop.items).collect():
        baskets.setdefault(r["order_id"], set()).add(r["product_id"])
    min_count = products.min_basket_count(len(baskets), 1)
    # Level by level: a set can only be frequent if all its subsets are, and
    # each candidate is counted by testing it against every basket.
    want = {}
    level = {(p,): c for p, c in Counter(p for b in baskets.values() for p in b).items() if c >= min_count}
    size = 1
    while level:
        want.update(level)
        sets = sorted(level)
        candidates = {
            a + (b[-1],)
            for a, b in combinations(sets, 2)
            if a[:-1] == b[:-1] and all(s in level for s in combinations(a + (b[-1],), size))
        }
        counts = Counter(c for items in baskets.values() for c in candidates if items.issuperset(c))
        level = {c: n for c, n in counts.items() if n >= min_count}
        size += 1
    got = {tuple(r["itemset"]): r["n_orders"] for r in analytics.frequent_product_sets(spark, root).collect()}
    assert got == want
