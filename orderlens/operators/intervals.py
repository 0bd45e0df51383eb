"""Times between events: a customer's usual gap between orders, repeat purchases, and stays in an order status.

No step sorts all orders of one customer, or all purchases of one product, in
one task. Orders are first reduced to days, of which a customer or a pair of
customer and product has no more than the history has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import canonical_label
from orderlens.operators.medians import with_lower_median
from orderlens.schemas import LANDED_AT, ORDERS

# Customers at risk have stayed away for more than this many of their usual gaps.
CHURN_FACTOR = 3
DAY_SECONDS = 86400


def customers_at_risk(current_orders: DataFrame) -> DataFrame:
    """Customers who last ordered over three of their usual gaps before the last day of the history.

    The usual gap is the lower median of the days between a customer's successive
    order days. It is taken within one row per customer, from the sorted array of
    that customer's order days, so millions of small groups need one shuffle only.
    """
    dated = current_orders.where(F.col("order_date").isNotNull())
    days = dated.groupBy("customer_id").agg(F.sort_array(F.collect_set("order_date")).alias("_days"))
    n = F.size("_days")
    days = days.where(n >= 2)
    gaps = F.transform(F.slice("_days", 2, n), lambda day, i: F.datediff(day, F.get("_days", i)))
    usual = F.element_at(F.sort_array(gaps), F.floor(n / 2).cast("int"))
    last = F.element_at("_days", -1)
    today = dated.agg(F.max("order_date")).scalar()
    found = days.select(
        "customer_id",
        n.cast("long").alias("n_order_days"),
        last.alias("last_order_date"),
        usual.alias("usual_gap_days"),
        F.datediff(today, last).alias("current_gap_days"),
    )
    return found.where(F.col("current_gap_days") > CHURN_FACTOR * F.col("usual_gap_days"))


def repeat_intervals(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product: how often a customer ordered it again, and the lower median of the days until then.

    Purchases are counted per customer, product and day. All but the first order of
    a day follow an order of the same day; the first follows the day before.
    """
    orders = current_orders.where(F.col("order_date").isNotNull()).select("order_id", "customer_id", "order_date")
    held = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    days = orders.join(held, "order_id").groupBy("customer_id", "product_id", "order_date").agg(F.count("*").alias("_n"))
    before = F.lag("order_date").over(Window.partitionBy("customer_id", "product_id").orderBy("order_date"))
    interval = F.explode(
        F.array(
            F.struct(F.datediff("order_date", "_before").alias("days"), F.lit(1).cast("long").alias("n")),
            F.struct(F.lit(0).alias("days"), (F.col("_n") - 1).alias("n")),
        )
    )
    intervals = days.withColumn("_before", before).select("product_id", interval.alias("_i"))
    intervals = intervals.where("_i.days IS NOT NULL AND _i.n > 0")
    counts = intervals.groupBy("product_id", F.col("_i.days").alias("days")).agg(F.sum("_i.n").alias("n"))
    found = with_lower_median(counts, ["product_id"], "days", "n", "median_days")
    return found.groupBy("product_id").agg(F.sum("n").alias("n_repeats"), F.first("median_days").alias("median_days"))


def status_durations(raw_orders: DataFrame) -> DataFrame:
    """Per change of order status: how often it happened, and the median and longest stay in the status before it.

    A stay begins when the first row with a new status lands. A row that is sent
    again unchanged is no change, and a status that comes back begins a new stay.
    """
    rows = raw_orders.where("order_id IS NOT NULL AND status IS NOT NULL")
    first = rows.groupBy(ORDERS.content_columns).agg(F.min(LANDED_AT).alias("_at"))
    seen = Window.partitionBy("order_id").orderBy("_at", "_status")
    stays = first.select("order_id", canonical_label("status").alias("_status"), "_at")
    stays = stays.withColumn("_before", F.lag("_status").over(seen)).where("_before IS NULL OR _before != _status")
    changes = stays.select(
        F.col("_status").alias("from_status"),
        F.lead("_status").over(seen).alias("to_status"),
        F.floor((F.unix_micros(F.lead("_at").over(seen)) - F.unix_micros("_at")) / (DAY_SECONDS * 1_000_000)).cast("int").alias("days"),
    ).where("to_status IS NOT NULL")
    kinds = ["from_status", "to_status"]
    found = with_lower_median(changes.groupBy(*kinds, "days").agg(F.count("*").alias("n")), kinds, "days", "n", "median_days")
    return found.groupBy(kinds).agg(
        F.sum("n").alias("n_changes"), F.first("median_days").alias("median_days"), F.max("days").alias("max_days")
    )
