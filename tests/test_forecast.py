"""The per-category trend forecast equals a direct least-squares fit."""

from __future__ import annotations

import math

import numpy as np
import pytest

from orderlens.operators import forecast

# Small hand-built monthly histories: a category with a gap month, one that
# sold in a single month only, one with two rows for the same month (they
# add up) and one whose history is longer than the fitting window.
ROWS = [
    ("2024-01", "A", 10.0),
    ("2024-02", "A", 12.0),
    ("2024-04", "A", 15.0),
    ("2024-05", "A", 19.5),
    ("2024-05", "B", 7.0),
    ("2024-03", "C", 4.0),
    ("2024-03", "C", 1.0),
    ("2024-04", "C", 6.0),
    ("2024-05", "C", 2.0),
] + [(f"{2021 + i // 12}-{i % 12 + 1:02d}", "D", float(i * i % 17)) for i in range(41)]


def expected(rows, last, horizon, window):
    """Brute force: fill each series with zeros, fit the tail with numpy, extrapolate."""
    by_cat = {}
    for month, cat, rev in rows:
        y, m = month.split("-")
        idx = int(y) * 12 + int(m) - 1
        by_cat.setdefault(cat, {}).setdefault(idx, 0.0)
        by_cat[cat][idx] += rev
    out = {}
    for cat, series in by_cat.items():
        months = [m for m in range(min(series), last + 1) if m > last - window]
        t = np.array([m - last for m in months], dtype=float)
        y = np.array([series.get(m, 0.0) for m in months])
        if len(t) > 1:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = 0.0, float(y[0])
        resid = y - (intercept + slope * t)
        for h in range(1, horizon + 1):
            point = intercept + slope * h
            if len(t) > 2:
                sigma = math.sqrt(float(resid @ resid) / (len(t) - 2))
                sxx = float(((t - t.mean()) ** 2).sum())
                half = forecast.Z_95 * sigma * math.sqrt(1 + 1 / len(t) + (h - t.mean()) ** 2 / sxx)
            else:
                half = None
            out[(cat, h)] = (point, half, len(t))
    return out


@pytest.mark.parametrize("window", [3, 24])
def test_trend_forecast_equals_least_squares(spark, window):
    history = spark.createDataFrame(ROWS, "month string, category string, revenue double")
    last = forecast.last_history_month(history)
    assert last == 2024 * 12 + 4
    got = forecast.trend_forecast(history, last, horizon=3, window=window).collect()
    want = expected(ROWS, last, 3, window)
    assert len(got) == len(want)
    for r in got:
        point, half, n = want[(r["category"], r["horizon"])]
        assert r["history_months"] == n
        assert r["forecast_revenue"] == pytest.approx(point, rel=1e-9, abs=1e-9)
        if half is None:
            assert r["lower_95"] is None and r["upper_95"] is None
        else:
            assert r["upper_95"] - r["forecast_revenue"] == pytest.approx(half, rel=1e-9, abs=1e-9)
    months = {(r["category"], r["horizon"]): r["month"] for r in got}
    assert months[("A", 1)] == "2024-06" and months[("D", 3)] == "2024-08"


def test_forecast_of_empty_history_is_empty(spark):
    history = spark.createDataFrame([], "month string, category string, revenue double")
    assert forecast.last_history_month(history) is None
