"""Per-category revenue forecast from the monthly history.

Each category's monthly revenue series runs from its first month with sales
to the last month of the whole history; a month without sales counts as 0.
Over that series, or its most recent ``window`` months if a window is given,
a straight line is fitted by least squares, and the next ``horizon`` months are read off the
line with a 95% prediction interval from the residual spread.

The fit needs only five sums per category (count, sum of t, of y, of t*t and
of t*y), so it is a plain ``groupBy`` aggregation whose partial sums combine
map-side; a hot category costs no more than any other. The month grid per
category is bounded by the calendar, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-sided 95% point of the normal distribution.
Z_95 = 1.959963984540054


def month_index(label: str | Column) -> Column:
    """Months since year 0 for a ``yyyy-MM`` label."""
    day = F.to_date(label if isinstance(label, Column) else F.col(label), "yyyy-MM")
    return F.year(day) * 12 + F.month(day) - 1


def month_label_of(index: str | Column) -> Column:
    """The ``yyyy-MM`` label of a month index."""
    i = index if isinstance(index, Column) else F.col(index)
    year = F.floor(i / 12).cast("int")
    month = (i - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def filled_series(monthly: DataFrame, last_month: int) -> DataFrame:
    """(category, m, revenue) with every month from the category's first to ``last_month``."""
    series = monthly.select("category", month_index("month").alias("m"), F.col("revenue").cast("double").alias("revenue"))
    series = series.where(F.col("m") <= last_month).groupBy("category", "m").agg(F.sum("revenue").alias("revenue"))
    grid = series.groupBy("category").agg(F.min("m").alias("_first")).select(
        "category", F.explode(F.sequence(F.col("_first"), F.lit(last_month))).alias("m")
    )
    return grid.join(series, ["category", "m"], "left").select(
        "category", "m", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")
    )


def trend_forecast(monthly: DataFrame, last_month: int, horizon: int = 3, window: int | None = None) -> DataFrame:
    """Linear-trend forecast per category for the ``horizon`` months after ``last_month``.

    ``monthly`` has columns month (``yyyy-MM``), category and revenue. Time is
    measured in months relative to ``last_month`` so the sums stay small. A
    category with one month in the window gets a flat line at that value; the
    interval needs at least three months and is NULL below that.
    """
    recent = filled_series(monthly, last_month)
    if window is not None:
        recent = recent.where(F.col("m") > last_month - window)
    t = (F.col("m") - F.lit(last_month)).cast("double")
    y = F.col("revenue")
    sums = recent.groupBy("category").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(t).alias("st"),
        F.sum(y).alias("sy"),
        F.sum(t * t).alias("stt"),
        F.sum(t * y).alias("sty"),
    )
    sxx = F.col("stt") - F.col("st") * F.col("st") / F.col("n")
    slope = F.when(sxx > 0, (F.col("sty") - F.col("st") * F.col("sy") / F.col("n")) / sxx).otherwise(F.lit(0.0))
    fit = (
        sums.select("category", "n", "st", "sy", (F.col("st") / F.col("n")).alias("t_mean"), sxx.alias("sxx"), slope.alias("slope"))
        .withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
        .drop("st", "sy")
    )
    # Residual spread: one more pass over the (small) per-category window.
    residual = (
        recent.join(fit.select("category", "slope", "intercept"), "category")
        .groupBy("category")
        .agg(F.sum(F.pow(y - (F.col("intercept") + F.col("slope") * t), 2)).alias("sse"))
    )
    model = fit.join(residual, "category").withColumn(
        "sigma", F.when(F.col("n") > 2, F.sqrt(F.col("sse") / (F.col("n") - 2)))
    )
    steps = model.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    ahead = F.col("horizon").cast("double")
    point = F.col("intercept") + F.col("slope") * ahead
    spread_t = F.when(F.col("sxx") > 0, F.pow(ahead - F.col("t_mean"), 2) / F.col("sxx")).otherwise(F.lit(0.0))
    half_width = F.lit(Z_95) * F.col("sigma") * F.sqrt(1 + 1 / F.col("n") + spread_t)
    return steps.select(
        "category",
        month_label_of(F.col("horizon") + F.lit(last_month)).alias("month"),
        F.col("horizon").cast("int"),
        point.alias("forecast_revenue"),
        (point - half_width).alias("lower_95"),
        (point + half_width).alias("upper_95"),
        F.col("slope").alias("trend_per_month"),
        F.col("n").cast("int").alias("history_months"),
    )


def last_history_month(monthly: DataFrame) -> int | None:
    """Index of the latest month in the history (one scalar)."""
    return monthly.agg(F.max(month_index("month"))).first()[0]
