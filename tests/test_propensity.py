"""The return model learns a planted signal and scores every dated order once."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from orderlens.operators import propensity
from orderlens.plans import analytics
from orderlens.plans.shop import Shop
from tests.conftest import data_root

DAY = dt.date(2024, 1, 1)


def built_tables(spark):
    """Made-up orders where deep discounts on many lines get returned.

    Odd rows: an order without a date (left out), an order without lines or
    a known customer (still scored), and a return naming an unknown order.
    """
    orders, items, returns = [], [], []
    for i in range(1200):
        oid = f"O{i:05d}"
        discount = float((i * 37) % 50)
        n_lines = 1 + (i * 11) % 5
        orders.append((oid, f"C{i % 90:03d}", DAY + dt.timedelta(days=i % 300), Decimal("100.00"), discount))
        for j in range(n_lines):
            items.append((oid, 1 + j % 2, ["Books", "Toys", "Garden"][(i + j) % 3], 10.0 + j))
        if discount >= 30 and n_lines >= 3:
            returns.append((oid,))
    orders.append(("O_NODATE", "C000", None, Decimal("5.00"), 0.0))
    orders.append(("O_BARE", "C_UNKNOWN", DAY, None, None))
    returns.append(("O_UNKNOWN",))
    customers = [(f"C{c:03d}", ["gold", "silver", None][c % 3], DAY - dt.timedelta(days=c)) for c in range(90)]
    return (
        spark.createDataFrame(orders, "order_id string, customer_id string, order_date date, net_amount decimal(18,2), discount_pct double"),
        spark.createDataFrame(items, "order_id string, quantity int, category string, unit_price double"),
        spark.createDataFrame(customers, "customer_id string, customer_tier string, signup_date date"),
        spark.createDataFrame(returns, "order_id string"),
    )


def test_model_finds_planted_signal(spark):
    orders, items, customers, returns = built_tables(spark)
    features = propensity.order_features(orders, items, customers, returns).cache()
    model = propensity.fit_return_model(features)
    scored = propensity.score_orders(model, features).cache()
    ids = [r["order_id"] for r in scored.select("order_id").collect()]
    assert len(ids) == len(set(ids)) == 1201
    assert "O_NODATE" not in ids and "O_BARE" in ids
    assert propensity.held_out_auc(scored) > 0.9
    splits = {r["split"]: r["count"] for r in scored.groupBy("split").count().collect()}
    assert set(splits) == {"train", "test"} and 0.7 < splits["train"] / 1201 < 0.9
    probs = [r[0] for r in scored.select("return_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_split_is_stable(spark):
    orders, items, customers, returns = built_tables(spark)
    a = propensity.order_features(orders, items, customers, returns).select("order_id", "split").collect()
    b = propensity.order_features(orders, items, customers, returns).select("order_id", "split").collect()
    assert sorted(a) == sorted(b)


def test_every_dated_current_order_is_scored(spark):
    root = os.path.join(data_root(), "odd")
    scored = analytics.return_propensity_model(spark, root)
    expected = Shop(spark, root).latest_orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    assert scored.count() == scored.select("order_id").distinct().count() == expected.count()
