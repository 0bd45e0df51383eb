"""Previews show rows of their stage, none more often than it occurs there."""

from __future__ import annotations

import os
from collections import Counter

from orderlens.plans import previews
from orderlens.plans.shop import Shop
from tests.conftest import data_root


def test_records_are_rows_of_their_stage(spark):
    root = os.path.join(data_root(), "sf0.001")
    stages = previews.stages(Shop(spark, root))
    shown = {name: Counter() for name in stages}
    numbers = {name: [] for name in stages}
    for r in previews.stage_previews(spark, root).collect():
        shown[r.dataset][r.record] += 1
        numbers[r.dataset].append(r.row_no)
    for name, table in stages.items():
        rows = Counter(r.record for r in previews.as_records(table).collect())
        assert not shown[name] - rows, name
        assert sorted(numbers[name]) == list(range(1, min(20, rows.total()) + 1)), name


def test_stages_of_returns_start_from_the_same_rows(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(previews, "stored", lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    previews.stage_previews(spark, os.path.join(data_root(), "sf0.001"))
    assert plans[0].count("InMemoryTableScan") >= 4
