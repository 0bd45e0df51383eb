"""Exact medians from how often each value occurs.

Values that take few distinct whole numbers, such as days or basket sizes, are
counted first. The median is then found in a table of a few rows per group,
however many values a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_lower_median(counts: DataFrame, keys: list[str], value: str, n: str, out: str) -> DataFrame:
    """Add the smallest ``value`` such that at least half of the group's values are at most it.

    ``counts`` has one row per group (``keys``) and distinct value, occurring ``n`` times.
    NULL values take no part.
    """
    group = Window.partitionBy(keys)
    weight = F.when(F.col(value).isNotNull(), F.col(n))
    upto = F.sum(weight).over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    reached = F.when(2 * F.col("_upto") >= F.col("_all"), F.col(value))
    return (
        counts.withColumns({"_upto": upto, "_all": F.sum(weight).over(group)})
        .withColumn(out, F.min(reached).over(group))
        .drop("_upto", "_all")
    )
