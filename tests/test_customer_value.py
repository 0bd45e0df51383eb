"""The spend forecast on customers made up for the test, each with a steady rate of orders."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np

from orderlens.operators.customer_value import HORIZON_DAYS, customer_value_forecast

TODAY = dt.date(2024, 6, 30)
ORDERS = "order_id string, customer_id string, order_date date, net_amount decimal(18,2)"
RETURNS = "order_id string, return_date date, refund_amount double"


def test_forecast_of_steady_customers(spark):
    rng = random.Random(8)
    rows, later = [], {}
    for i in range(600):
        gap, price, name = rng.choice([10, 30, 90]), rng.choice([20, 60]), f"c{i}"
        stopped = i % 5 == 0
        later[name], n = 0, -700
        while n < HORIZON_DAYS:
            n += max(1, round(rng.expovariate(1 / gap)))
            if stopped and n > -300:
                break
            if n <= 0:
                rows.append((f"o{len(rows)}", name, TODAY + dt.timedelta(n), Decimal(price)))
            elif n <= HORIZON_DAYS:
                later[name] += price
    customers = spark.createDataFrame([(c,) for c in [*later, "new"]], "customer_id string")
    undated = [("x1", "c1", None, Decimal(10**6)), ("x2", "c1", TODAY + dt.timedelta(9), Decimal(10**6))]
    orders = spark.createDataFrame([*rows, *undated], ORDERS)
    returns = spark.createDataFrame([(rows[i][0], rows[i][2], 5.0) for i in range(0, len(rows), 20)], RETURNS)
    found = {r.customer_id: r.expected_spend for r in customer_value_forecast(customers, orders, returns, TODAY).collect()}
    assert len(found) == 601 and found.pop("new") == 0 and min(found.values()) >= 0
    expected, actual = np.array([found[c] for c in later]), np.array(list(later.values()))
    assert np.corrcoef(expected, actual)[0, 1] > 0.85
    assert abs(expected.sum() / actual.sum() - 1) < 0.15


def test_forecast_without_history(spark):
    customers = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    orders = spark.createDataFrame([("o1", "a", TODAY, Decimal(7))], ORDERS)
    found = customer_value_forecast(customers, orders, spark.createDataFrame([], RETURNS), TODAY).collect()
    assert sorted(map(tuple, found)) == [("a", 7.0, 7.0), ("b", 0.0, 0.0)]
