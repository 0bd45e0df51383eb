"""How the revenue of each order month was restated as late orders and corrections landed.

Only changes are counted. Where a month's arrivals bring a new version of an
order, the old version is taken out of its order month and the new one put into
its own. Running sums of these changes give the figures as of every month, so the
work grows with the versions that landed, not with orders times months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label, utc_day
from orderlens.operators.current import latest_order_versions, typed_orders
from orderlens.operators.enrich import with_net_amount
from orderlens.schemas import LANDED_AT


def revenue_restatements(raw_orders: DataFrame) -> DataFrame:
    """Orders and exact net revenue per order ``month``, as known at the end of each month in which rows landed."""
    landed = raw_orders.where(F.col(LANDED_AT).isNotNull()).withColumn("as_of_month", month_label(utc_day(LANDED_AT)))
    versions = with_net_amount(typed_orders(latest_order_versions(landed, ["as_of_month"])))
    counted = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    order = F.when(counted, F.struct(month_label("order_date").alias("month"), F.col("net_amount").alias("net")))
    versions = versions.select("order_id", "as_of_month", order.alias("_now"))
    before = F.lag("_now").over(Window.partitionBy("order_id").orderBy("as_of_month"))
    change = F.explode(
        F.array(
            F.struct(F.lit(1).alias("sign"), F.col("_now").alias("order")),
            F.struct(F.lit(-1).alias("sign"), F.col("_before").alias("order")),
        )
    )
    changes = versions.withColumn("_before", before).select("as_of_month", change.alias("_c")).where("_c.order IS NOT NULL")
    changes = changes.select("as_of_month", "_c.order.month", "_c.sign", F.expr("_c.sign * _c.order.net").alias("net"))
    changes = changes.groupBy("month", "as_of_month").agg(
        F.sum("sign").alias("n_orders"),
        F.sum("net").alias("net_revenue"),
        F.sum(F.when(F.col("net").isNotNull(), F.col("sign"))).alias("_priced"),
    )

    # From here on there is at most one row per order month and month of arrival.
    by_month = Window.partitionBy("month").orderBy("as_of_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    known = changes.select(
        "month",
        *[F.sum(c).over(so_far).alias(c) for c in ("n_orders", "net_revenue", "_priced")],
        F.col("as_of_month").alias("_from"),
        F.lead("as_of_month").over(by_month).alias("_until"),
        landed.agg(F.collect_set("as_of_month")).scalar().alias("_months"),
    )
    # A figure holds until the next change, in every month in which rows landed.
    holds = F.filter("_months", lambda m: (m >= F.col("_from")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return known.where("n_orders > 0").select(
        "month",
        F.explode(holds).alias("as_of_month"),
        "n_orders",
        F.when(F.col("_priced") > 0, F.col("net_revenue")).alias("net_revenue"),
    )
