"""Order gaps, repeat purchases, status changes and restatements on small orders made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from orderlens.operators import intervals, restatements, sales, sequences

ORDER_FIELDS = "order_id string, customer_id string, order_date string, status string, total_amount double, discount_pct double, landed_at timestamp"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def at(n: float) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def current(spark, rows):
    return spark.createDataFrame([(f"o{i}", c, day(n) if n is not None else None) for i, (c, n) in enumerate(rows)], "order_id string, customer_id string, order_date date")


def test_customers_at_risk(spark):
    rows = [("often", n) for n in (0, 0, 1, 2, 3, 50)] + [("left", n) for n in (0, 2, 2, 4, 14)] + [("once", 1), ("undated", None), ("edge", 90), ("edge", 85), ("last", 100)]
    rows += [("edge3", 70), ("edge3", 60)]
    found = {r.customer_id: tuple(r)[1:] for r in intervals.customers_at_risk(current(spark, rows)).collect()}
    # "edge" is 10 days away with a usual gap of 5, "edge3" exactly three gaps: neither is above three.
    assert found == {"often": (5, day(50), 1, 50), "left": (4, day(14), 2, 86)}


def test_one_customer_with_a_tenth_of_all_orders(spark):
    rng = random.Random(3)
    rows = [("busy" if i % 10 == 0 else f"c{rng.randrange(60)}", rng.randrange(40)) for i in range(2000)]
    orders = current(spark, rows)
    held = [(f"o{i}", f"p{p}") for i in range(2000) for p in rng.sample(range(6), 2)]
    items = spark.createDataFrame([*held, *held[:50], ("o1", None)], "order_id string, product_id string")

    wanted, by_pair = defaultdict(list), defaultdict(list)
    for order, product in held:
        customer, n = rows[int(order[1:])]
        by_pair[customer, product].append((n, order))
    for (_, product), bought in by_pair.items():
        bought.sort()
        wanted[product] += [b[0] - a[0] for a, b in zip(bought, bought[1:])]
    found = {r.product_id: (r.n_repeats, r.median_days) for r in intervals.repeat_intervals(orders, items).collect()}
    assert found == {p: (len(v), sorted(v)[(len(v) - 1) // 2]) for p, v in wanted.items()}

    by_customer = defaultdict(list)
    for i, (customer, n) in enumerate(rows):
        by_customer[customer].append((n, f"o{i}"))
    gaps = {}
    for placed in by_customer.values():
        placed.sort()
        gaps |= {b[1]: b[0] - a[0] for a, b in zip([(None, None), *placed], placed) if a[0] is not None} | {placed[0][1]: None}
    assert {r.order_id: r.gap_days for r in sequences.order_gaps(orders).collect()} == gaps


def test_status_changes(spark):
    rows = [
        ("a", "c", "x", "pending", 1.0, 0.0, at(0)),
        ("a", "c", "x", "pending", 1.0, 0.0, at(5)),  # sent again
        ("a", "c", "x", " Pending", 1.0, 0.0, at(6)),  # another spelling
        ("a", "c", "x", "shipped", 1.0, 0.0, at(8.5)),
        ("a", "c", "y", "pending", 1.0, 0.0, at(9)),  # comes back
        ("a", "c", "z", "shipped", 1.0, 0.0, at(12)),
        ("b", "c", "x", "pending", 1.0, 0.0, at(0)),
        ("b", "c", "x", "shipped", 1.0, 0.0, at(1)),
        ("c", "c", "x", None, 1.0, 0.0, at(1)),
    ]
    found = intervals.status_durations(spark.createDataFrame(rows, ORDER_FIELDS)).collect()
    assert sorted(map(tuple, found)) == [("pending", "shipped", 3, 3, 8), ("shipped", "pending", 1, 0, 0)]


def test_orders_leave_their_old_month(spark):
    rows = [
        ("moves", "c", "2024-01-05", "pending", 10.0, 0.0, at(5)),
        ("moves", "c", "2024-02-05", "shipped", 10.0, 0.0, at(40)),
        ("undated", "c", "2024-01-06", "pending", 20.0, 50.0, at(6)),
        ("undated", "c", "?", "shipped", 20.0, 50.0, at(100)),
        ("unpriced", "c", "2024-01-07", "pending", None, 0.0, at(7)),
        ("other", None, "2024-01-07", "pending", 5.0, 0.0, at(130)),
    ]
    found = restatements.revenue_restatements(spark.createDataFrame(rows, ORDER_FIELDS)).collect()
    assert sorted((*tuple(r)[:3], None if r.net_revenue is None else float(r.net_revenue)) for r in found) == [
        ("2024-01", "2024-01", 3, 20.0),
        ("2024-01", "2024-02", 2, 10.0),
        ("2024-01", "2024-04", 1, None),
        ("2024-01", "2024-05", 1, None),
        ("2024-02", "2024-02", 1, 10.0),
        ("2024-02", "2024-04", 1, 10.0),
        ("2024-02", "2024-05", 1, 10.0),
    ]


def test_tier_on_the_order_day(spark):
    fields = "customer_id string, customer_tier string, valid_from timestamp, valid_to timestamp, is_current boolean"
    # Two changes at one instant: the later one in the history counts.
    history = [("c", "bronze", at(10.5), at(20)), ("c", "gold", at(20), at(20)), ("c", "silver", at(20), at(31)), ("c", "gold", at(31), None)]
    history = spark.createDataFrame([(*h, h[3] is None) for h in history], fields)
    days = [("c", day(0)), ("c", day(10)), ("c", day(19)), ("c", day(20)), ("c", day(30)), ("c", day(31)), ("c", None), ("unknown", day(3))]
    found = sales.tier_on_days(spark.createDataFrame(days, "customer_id string, order_date date"), history).collect()
    assert {(r.customer_id, r.order_date): r.tier_at_order for r in found} == dict(
        zip(days, ["bronze", "bronze", "bronze", "silver", "silver", "gold", None, None])
    )
