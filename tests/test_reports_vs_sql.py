"""Every report that has reference SQL returns the same rows as DuckDB does."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from orderlens.plans import analytics, job, loads, merges, reports, streams, validation
from tests.compare import assert_same
from tests.conftest import data_root

SQL_DIR = Path(reports.__file__).parent / "sql"
MODULES = [reports, job, analytics, streams, loads, merges, validation]


def _report(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, name, dataset):
    root = os.path.join(data_root(), dataset)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert_same(_report(name)(spark, root), root, sql)
