"""Current-state tables merged file by file, also when files land late or a run is repeated."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from orderlens.plans import merges
from tests.compare import assert_same
from tests.conftest import data_root
from tests.test_streaming import N_FILES, land_in_files

SQL_DIR = Path(merges.__file__).parent / "sql"


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name, table, merge",
    [
        ("orders_latest_state", "shop_orders", merges.merge_orders),
        ("customers_current", "customers", merges.merge_customers),
        ("customer_tier_history", "customers", merges.merge_tiers),
    ],
)
def test_merged_files_equal_one_pass(spark, scratch, dataset, name, table, merge):
    source = os.path.join(data_root(), dataset)
    landing, target = os.path.join(scratch, "landing"), os.path.join(scratch, "target")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    # The later half lands first.
    land_in_files(spark, source, landing, table, N_FILES // 2, N_FILES - 1)
    assert_same(merge(spark, landing, target, files_per_batch=2), landing, sql)
    land_in_files(spark, source, landing, table, 0, N_FILES // 2 - 1)
    assert_same(merge(spark, landing, target, files_per_batch=2), landing, sql)
    # Nothing new has landed.
    assert_same(merge(spark, landing, target), landing, sql)
    # A lost record of progress: every file is merged once more.
    (Path(target) / "_checkpoint").rename(Path(target) / "_lost")
    assert_same(merge(spark, landing, target), landing, sql)
