"""Monthly revenue by category, as line-repeated sums and as allocated shares.

The line-repeated figures add an order's whole net once per line it has;
they overstate revenue for multi-line orders and are kept because existing
dashboards read them. The allocated figures split
each order's net across its lines by line value, so every order counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import month_label
from orderlens.functions.money import money, ratio


def category_month_revenue(order_lines: DataFrame) -> DataFrame:
    """Exact sum of the order net over line rows per (month, category); NULLs form groups."""
    return (
        order_lines.withColumn("month", month_label("order_date"))
        .groupBy("month", "category")
        .agg(F.sum("net_amount").alias("category_revenue_per_month"))
    )


def monthly_revenue(category_revenue: DataFrame) -> DataFrame:
    """Monthly total from the (much smaller) per-category sums; NULL month included."""
    return category_revenue.groupBy("month").agg(F.sum("category_revenue_per_month").alias("monthly_total_revenue"))


def category_month_totals(category_revenue: DataFrame) -> DataFrame:
    """Per (dated month, category) revenue beside the month's total.

    The month total is a window over the aggregated table (a dozen or so
    categories per month), not a second pass over the lines.
    """
    dated = category_revenue.where(F.col("month").isNotNull())
    return dated.withColumn(
        "monthly_total_revenue", F.sum("category_revenue_per_month").over(Window.partitionBy("month"))
    )


def revenue_share(totals: DataFrame) -> DataFrame:
    """Category share of the month; NULL when the total is zero or NULL. Sorted by month."""
    return totals.withColumn(
        "revenue_share", ratio("category_revenue_per_month", "monthly_total_revenue")
    ).orderBy("month")


# Allocations are exact integers of 1e-8 currency units: a net amount has at
# most eight decimals (two for money, four for the discount percentage, two
# for the division by 100), and line weights are whole cents.
NET_UNITS_PER_CURRENCY = 100_000_000
UNITS = T.DecimalType(38, 0)


def line_weight_cents(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Allocation weight of a line in cents: quantity x price when positive, else 0 (NULL counts 0)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    cents = (q.cast(T.DecimalType(10, 0)) * money(p) * F.lit(100)).cast(UNITS)
    return F.when(cents > 0, cents).otherwise(F.lit(0).cast(UNITS))


def allocate_net(net_orders: DataFrame, items: DataFrame, by: list[str], distinct: bool = False) -> DataFrame:
    """Split each order row's net across its lines, summed per line attribute ``by``.

    A line's share is net x weight / (sum of the order's weights), or an
    equal split when all weights are 0. Lines are first reduced to one row
    per (order, ``by``) with their weight and line count, so the join with
    the orders carries aggregates instead of raw lines. ``distinct`` says that
    ``items`` has one row for each already.

    Shares are computed in 1e-8 units with six more decimals, so sums do not
    depend on the order in which Spark adds them, and equal claims get equal
    amounts; ``allocated_total`` rounds a sum to whole units. Identical order
    rows are each allocated in full. Returns the order columns, ``by`` and
    ``allocated_units``.
    """
    if distinct:
        per_key = items.select("order_id", *by, line_weight_cents().alias("_w"), F.lit(1).cast(UNITS).alias("_n"))
    else:
        per_key = items.groupBy("order_id", *by).agg(
            F.sum(line_weight_cents()).alias("_w"), F.count(F.lit(1)).cast(UNITS).alias("_n")
        )
    per_order = Window.partitionBy("order_id")
    per_key = per_key.select(
        "*",
        F.sum("_w").over(per_order).alias("_order_w"),
        F.sum("_n").over(per_order).alias("_order_n"),
    )
    joined = net_orders.join(per_key, "order_id", "inner")
    by_weight = F.col("_order_w") > 0
    joined = joined.withColumns(
        {
            "_units": (F.col("net_amount") * F.lit(NET_UNITS_PER_CURRENCY)).cast(UNITS),
            "_wt": F.when(by_weight, F.col("_w")).otherwise(F.col("_n")),
            "_tot": F.when(by_weight, F.col("_order_w")).otherwise(F.col("_order_n")),
        }
    )
    allocated = F.col("_units") * F.col("_wt") / F.col("_tot")
    return joined.withColumn("allocated_units", allocated).drop("_w", "_n", "_order_w", "_order_n", "_units", "_wt", "_tot")


def allocated_total() -> Column:
    """Sum of ``allocated_units`` in whole units, so that categories with equal revenue tie."""
    return F.round(F.sum("allocated_units"), 0).cast(UNITS)


def units_to_currency(c: str | Column) -> Column:
    """Turn a sum of 1e-8 allocation units into a double currency amount."""
    return (F.col(c) if isinstance(c, str) else c).cast("double") / F.lit(float(NET_UNITS_PER_CURRENCY))


def allocated_revenue_share(net_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Category share of monthly revenue where each order's net counts once.

    Uses order rows with a known date and net; orders without lines add nothing.
    Sums are exact in allocation units; the share is the ratio of those sums.
    """
    dated = net_orders.where(F.col("order_date").isNotNull() & F.col("net_amount").isNotNull())
    alloc = allocate_net(dated, items, ["category"]).withColumn("month", month_label("order_date"))
    per_cat = alloc.groupBy("month", "category").agg(allocated_total().alias("_cat"))
    per_cat = per_cat.withColumn("_month", F.sum("_cat").over(Window.partitionBy("month")))
    return per_cat.select(
        "month",
        "category",
        units_to_currency("_cat").alias("category_revenue_per_month"),
        units_to_currency("_month").alias("monthly_total_revenue"),
        ratio("_cat", "_month").alias("revenue_share"),
    )
