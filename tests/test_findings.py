"""Anomalies, classes, next orders, contradictions and faulty rows on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from orderlens.operators import anomalies, products, ranking, returns, sequences, validation
from orderlens.plans.validation import raw_data_validation
from orderlens.schemas import CUSTOMERS, ORDERS, RETURNS
from tests.conftest import data_root


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def test_anomalies_match_a_full_calendar(spark):
    rng = random.Random(4)
    rows = [(f"c{rng.randrange(9)}", day(rng.randrange(120)), Decimal(rng.choice([1, 5, 20, 90, -3]))) for _ in range(700)]
    rows += [("c1", day(60), None), ("c1", None, Decimal(5)), ("nobody", day(300), Decimal(1))]
    countries = {f"c{i}": ["x", "y", None][i % 3] for i in range(9)}
    orders = spark.createDataFrame(rows, "customer_id string, order_date date, net_amount decimal(18,2)")
    customers = spark.createDataFrame(list(countries.items()), "customer_id string, country string")

    revenue = Counter()
    for customer, when, net in rows:
        if customer in countries and when:
            revenue[countries[customer], when] += net or 0
    last = max(when for _, when in revenue)
    wanted = set()
    for country in ("x", "y", None):
        for n in range((last - day(0)).days + 1):
            now, usual = revenue[country, day(n)], sorted(revenue[country, day(n - 7 * k)] for k in range(1, 9))[3]
            if usual > 0 and (now > 3 * usual or 3 * now < usual):
                wanted.add((country, day(n), now, usual, "high" if now > usual else "low"))
    found = {tuple(r) for r in anomalies.revenue_anomaly_days(orders, customers).select("country", "day", "revenue", "usual_revenue", "direction").collect()}
    assert found == wanted and any(w[2] == 0 for w in wanted) and {w[4] for w in wanted} == {"high", "low"}


def test_next_orders_of_one_busy_customer(spark):
    rng = random.Random(5)
    orders = [(f"o{i:03}", "busy" if i % 3 == 0 else f"c{rng.randrange(40)}", day(rng.randrange(30))) for i in range(400)]
    held = {o: set(rng.sample("abcd", rng.randrange(3))) for o, _, _ in orders}
    items = spark.createDataFrame([(o, c) for o, cs in held.items() for c in [*cs, *cs, None]], "order_id string, category string")
    by_customer = defaultdict(list)
    for o, c, when in orders:
        if held[o]:
            by_customer[c].append((when, o))
    steps = [(held[a[1]], held[b[1]]) for seq in by_customer.values() for a, b in zip(sorted(seq), sorted(seq)[1:])]
    wanted = {}
    for a in "abcd":
        for b in "abcd":
            n, first, second = (sum(map(f, steps)) for f in (lambda s: a in s[0] and b in s[1], lambda s: a in s[0], lambda s: b in s[1]))
            wanted[a, b] = (n, round(n / first, 9), round(n / first / (second / len(steps)), 9))
    frame = spark.createDataFrame([*orders, ("late", "c1", None)], "order_id string, customer_id string, order_date date")
    found = {(r[0], r[1]): (r[2], round(r[3], 9), round(r[4], 9)) for r in sequences.next_order_categories(frame, items).collect()}
    assert found == wanted


def test_sum_of_greater_values(spark):
    values = [random.Random(6).randrange(50) for _ in range(500)]
    found = dict(map(tuple, ranking.with_greater_sum(spark.createDataFrame([(v,) for v in values], "v long"), "v", "ahead").collect()))
    assert found == {v: sum(w for w in values if w > v) for v in values}


def test_products_of_equal_revenue_share_a_class(spark):
    # Revenue 40, 20, 20, 15, 5 and 0: the second 20 starts at 60% of all, as the first does.
    worth = {"p1": 40, "p2": 20, "p3": 20, "p4": 15, "p5": 5, "free": 0, "unpriced": None, None: 50}
    orders = spark.createDataFrame([(f"o-{p}", None if w is None else Decimal(w)) for p, w in worth.items()], "order_id string, net_amount decimal(18,2)")
    fields = "order_id string, product_id string, quantity int, unit_price double"
    items = spark.createDataFrame([(f"o-{p}", p, 1, 1.0) for p in worth], fields)
    found = {r.product_id: (r.n_orders, r.revenue, r.abc_class) for r in products.product_abc_classes(orders, items).collect()}
    assert found == {
        "p1": (1, 40, "A"), "p2": (1, 20, "A"), "p3": (1, 20, "A"), "p4": (1, 15, "B"), "p5": (1, 5, "C"), "free": (1, 0, "C"), "unpriced": (1, 0, "C")
    }
    assert products.product_abc_classes(orders.limit(0), items).count() == 0


def test_contradictions_between_orders_and_returns(spark):
    orders = [("fine", " Returned\t", 10), ("unmarked", None, 10), ("missing", "returned", 10), ("small ones", "returned", 10), ("unpriced", "returned", None), ("open", "pending", 1)]
    back = [("fine", "r1", 10.0), ("unmarked", None, None), ("small ones", "r2", 5.0), ("small ones", "r2", 5.01), ("unpriced", "r3", 9.0), ("unknown", "r4", 1.0)]
    orders = spark.createDataFrame([(o, s, None if n is None else Decimal(n)) for o, s, n in orders], "order_id string, status string, net_amount decimal(18,2)")
    back = spark.createDataFrame(back, "order_id string, return_id string, refund_amount double")
    found = {r.order_id: (r.n_returns, float(r.refund_total), r.not_marked_returned, r.return_missing, r.over_refunded) for r in returns.order_refund_reconciliation(orders, back).collect()}
    assert found == {
        "unmarked": (0, 0, True, False, False), "missing": (0, 0, False, True, False), "small ones": (1, 10.01, False, False, True)
    }


def test_words_of_comments_in_any_script(spark):
    reasons = [("Other: Zu GROSS, zu groß: don't", 2.5), (" other:ÉTÉ été 42x", None), ("other:", 1.0), ("defective", 1.0), ("another: word", 1.0), (None, 1.0), ("OTHER:大きい zu", 1.0)]
    rows = spark.createDataFrame(reasons, "reason string, refund_amount double")
    found = {r.word: (r.n_comments, float(r.refund_total)) for r in returns.return_comment_words(rows).collect()}
    assert found == {
        "zu": (2, 3.5), "gross": (1, 2.5), "groß": (1, 2.5), "don": (1, 2.5), "t": (1, 2.5),
        "été": (1, 0), "été": (1, 0), "x": (1, 0), "大きい": (1, 1),
    }


def test_faulty_rows_carry_all_their_reasons(spark):
    at = dt.datetime(2024, 1, 1)
    raw = [("o1", "c1", "2024-02-30", "x", -1.0, 0.0, at), ("o1", "c1", "2024-02-30", "x", -1.0, 0.0, at + dt.timedelta(1)), ("o2", None, None, "x", 1.0, 0.0, at), ("o3", "c9", "01/02/2024", "x", 1.0, 0.0, at)]
    raw.append(("o4", "c1", "2024-02-03", "x", 1.0, 0.0, at))
    orders = spark.createDataFrame(raw, ORDERS.schema)
    customers = spark.createDataFrame([("c1", None, None, None, None, at)], CUSTOMERS.schema)
    found = {r.order_id: (r.n_copies, r.reasons, r.rejected) for r in validation.faulty_rows(orders, ORDERS, validation.known_ids(customers, CUSTOMERS)).collect()}
    assert found == {"o1": (2, ["bad_date", "negative_amount"], False), "o2": (1, ["missing_key"], True), "o3": (1, ["unknown_customer"], False)}


def test_quarantine_and_cleaned_rows_make_up_the_raw_rows(spark, scratch):
    root = f"{data_root()}/odd"
    raw_data_validation(spark, root, scratch)
    for spec in (CUSTOMERS, ORDERS, RETURNS):
        raw = spark.read.parquet(f"{root}/{spec.name}.parquet").select(spec.content_columns).distinct()
        kept = raw.dropna(subset=list(spec.required))
        rejected = spark.read.parquet(f"{scratch}/{spec.name}/version-1").where("rejected = 'true'").select(spec.content_columns)
        assert rejected.count() > 0 and Counter(raw.collect()) == Counter(kept.collect()) + Counter(rejected.collect())
