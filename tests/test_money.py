"""Money that does not fit is NULL and stops no job."""

from __future__ import annotations

from orderlens.functions.money import money, net_amount


def test_amounts_out_of_range(spark):
    rows = spark.createDataFrame([(1e300, 0.0), (float("nan"), 0.0), (10.0, 1e300), (10.0, 12.5)], "total_amount double, discount_pct double")
    assert [r[0] for r in rows.select(net_amount().cast("double")).collect()] == [None, None, None, 8.75]
    assert [r[0] is None for r in rows.select(money("total_amount")).collect()] == [True, True, False, False]
