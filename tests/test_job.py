"""The batch job on Parquet tables and on CSV exports of the same rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from orderlens.operators import enrich
from orderlens.plans import job
from orderlens.plans.shop import Shop
from orderlens.schemas import RETURNS, TABLES
from orderlens.sources.tables import load, read_csv_table
from tests.conftest import data_root


def test_csv_exports_give_the_same_tables(spark, scratch):
    root = os.path.join(data_root(), "odd")
    exports = os.path.join(scratch, "exports")
    options = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name, spec in TABLES.items():
        raw = load(spark, root, name).select(*spec.content_columns)
        raw.write.options(**options).csv(os.path.join(exports, f"{name}.csv"))
        # An empty text and NULL are both an empty field.
        wanted = Counter(tuple(None if v == "" else v for v in r) for r in raw.collect())
        assert Counter(map(tuple, load(spark, exports, name, "csv").collect())) == wanted
    from_parquet = job.run_job(spark, root, os.path.join(scratch, "a"))
    from_csv = job.run_job(spark, exports, os.path.join(scratch, "b"), fmt="csv")
    assert from_csv.published == from_parquet.published
    assert all(from_parquet.published.values())


def test_orphan_lines_with_missing_and_repeated_ids(spark):
    lines = [("a", 1), ("b", 2), ("b", 2), ("c", 3), (None, 4)]
    items = spark.createDataFrame(lines, "order_id string, quantity int")
    orders = spark.createDataFrame([("a",), ("a",), (None,)], "order_id string")
    assert sorted(map(tuple, enrich.orphan_items(items, orders).collect()), key=str) == sorted(lines[1:], key=str)
    assert enrich.orphan_items(items, orders.limit(0)).count() == 5
    assert enrich.orphan_items(items.limit(0), orders).count() == 0


def test_only_returned_orders_are_joined_with_their_customers(spark):
    orders = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("c", "z"), (None, "x")], "order_id string, customer_id string")
    returns = spark.createDataFrame([("a",), ("a",), ("c",), ("d",), (None,)], "order_id string")
    assert sorted(map(tuple, enrich.returned_orders(orders, returns).collect())) == [("a", "x"), ("a", "x"), ("c", "z")]
    assert enrich.returned_orders(orders, returns.limit(0)).count() == 0
    shop = Shop(spark, os.path.join(data_root(), "odd"))
    wanted = enrich.returns_with_customers(shop.returns, shop.enriched_orders)
    assert Counter(shop.returns_customers.collect()) == Counter(wanted.collect())
    assert "LeftSemi" in shop.returns_customers._jdf.queryExecution().optimizedPlan().toString()


def test_stored_tables_of_orders_are_joined_without_a_shuffle(spark, scratch):
    shop = Shop(spark, os.path.join(data_root(), "odd"))
    cleaned = {name: Counter(getattr(shop, name).collect()) for name in job.CLEANED}
    job.store_cleaned(shop, scratch)
    for name, rows in cleaned.items():
        assert Counter(getattr(shop, name).collect()) == rows
    for joined in (enrich.orphan_items(shop.items, shop.orders), shop.order_lines.hint("merge")):
        assert "Exchange hashpartitioning" not in joined._jdf.queryExecution().executedPlan().toString()


def test_csv_text_comes_back_unchanged(spark, scratch):
    # Reasons made up for the test; each is one record of a file in standard quoting.
    reasons = ['says "no"', "a,b", "back\\slash", 'ends in \\"', "two\nlines", "two\r\nlines", " spaces ", "größer", '"', "tab\there"]
    lines = ["return_id,order_id,return_date,reason,refund_amount"]
    lines += [f'R{i},O{i},2024-01-01,"{r.replace(chr(34), chr(34) * 2)}",{i}.5' for i, r in enumerate(reasons)]
    lines += ['R,O,,"",not a number', "R,O,x,plain,"]
    path = os.path.join(scratch, "order_returns.csv")
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    rows = read_csv_table(spark, path, RETURNS)
    assert rows.count() == len(reasons) + 2
    assert rows.select("reason").count() == len(reasons) + 2
    found = sorted(map(tuple, rows.collect()), key=str)
    wanted = [(f"R{i}", f"O{i}", "2024-01-01", r, i + 0.5) for i, r in enumerate(reasons)]
    assert found == sorted([*wanted, ("R", "O", None, None, None), ("R", "O", "x", "plain", None)], key=str)


def test_csv_with_other_columns_fails(spark, scratch):
    path = os.path.join(scratch, "order_returns.csv")
    with open(path, "w") as f:
        f.write("order_id,return_id,return_date,reason,refund_amount\nO,R,,,\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, path, RETURNS).collect()
