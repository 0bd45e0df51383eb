"""Per-customer order sequences: gaps between orders and running spend.

A window over all orders of a customer would put every order of the busiest
customer (several percent of all orders) into one task. Orders are therefore
first reduced to one row per customer and day. A customer has no more of those
than the history has days, so the step from day to day is a small window, and
the orders of one day meet that day's row in a join on customer and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import ratio
from orderlens.session import cut_lineage

DAY = ["customer_id", "order_date"]


def order_gaps(current_orders: DataFrame) -> DataFrame:
    """Each dated order with the date of its customer's previous order and the gap in days.

    Orders of one day follow each other by order id.
    """
    orders = current_orders.where(F.col("order_date").isNotNull()).select("customer_id", "order_id", "order_date")
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = orders.groupBy(DAY).agg(F.min("order_id").alias("_first")).withColumn("_before", before)
    previous = F.when(F.col("order_id") == F.col("_first"), F.col("_before")).otherwise(F.col("order_date"))
    return orders.join(days, DAY).select(
        "customer_id",
        "order_id",
        "order_date",
        previous.alias("prev_order_date"),
        F.datediff("order_date", previous).alias("gap_days"),
    )


def running_spend(current_orders: DataFrame) -> DataFrame:
    """Each dated order with its position in the customer's sequence and the spend so far; NULL nets count as 0."""
    orders = current_orders.where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_id", "order_date", F.coalesce("net_amount", F.lit(0)).alias("_net")
    )
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = orders.groupBy(DAY).agg(F.sum("_net").alias("_net"), F.count("*").alias("_n"))
    days = days.select(
        *DAY,
        F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_net_before"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
    )
    same_day = Window.partitionBy(DAY).orderBy("order_id")
    so_far = same_day.rowsBetween(Window.unboundedPreceding, 0)
    ranked = orders.withColumns({"_seq": F.row_number().over(same_day), "_sum": F.sum("_net").over(so_far)})
    return ranked.join(days, DAY).select(
        "customer_id",
        "order_id",
        "order_date",
        (F.col("_n_before") + F.col("_seq")).cast("int").alias("order_seq"),
        (F.col("_net_before") + F.col("_sum")).alias("running_net_spend"),
    )


def next_order_categories(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each pair of categories, how often a customer's next order holds the second after one with the first.

    Only dated orders with a category on a line take part. ``share`` is the part of
    the steps from the first category that lead to the second; ``lift`` compares it with
    the part of all steps that do.

    Each order carries its few categories as one sorted list. Steps are counted per
    pair of lists, and only these counts are spread out into pairs of categories.
    """
    held = items.where(F.col("category").isNotNull()).groupBy("order_id")
    held = held.agg(F.array_sort(F.collect_set("category")).alias("_held"))
    orders = current_orders.where(F.col("order_date").isNotNull()).select(*DAY, "order_id").join(held, "order_id")
    after = F.lead("_first").over(Window.partitionBy("customer_id").orderBy("order_date"))
    days = orders.groupBy(DAY).agg(F.min(F.struct("order_id", "_held"))["_held"].alias("_first"))
    days = days.select(*DAY, after.alias("_after"))
    later = F.lead("_held").over(Window.partitionBy(DAY).orderBy("order_id"))
    steps = orders.withColumn("_later", later).join(days, DAY)
    steps = steps.select("_held", F.coalesce("_later", "_after").alias("_next")).where(F.col("_next").isNotNull())
    counts = cut_lineage(steps.groupBy("_held", "_next").agg(F.count(F.lit(1)).alias("_n")))

    total = counts.agg(F.sum("_n")).scalar()
    first = counts.select(F.explode("_held").alias("category"), "_n").groupBy("category").agg(F.sum("_n").alias("_from"))
    second = counts.select(F.explode("_next").alias("next_category"), "_n").groupBy("next_category").agg(F.sum("_n").alias("_to"))
    pairs = counts.select(F.explode("_held").alias("category"), "_next", "_n")
    pairs = pairs.select("category", F.explode("_next").alias("next_category"), "_n")
    pairs = pairs.groupBy("category", "next_category").agg(F.sum("_n").alias("n_steps"))
    share = ratio("n_steps", "_from")
    return pairs.join(first, "category").join(second, "next_category").select(
        "category", "next_category", "n_steps", share.alias("share"), (share / ratio(F.col("_to"), total)).alias("lift")
    )
