"""The line-level sales table: each order line with its share of the order's net and the buyer at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import epoch_seconds, month_label
from orderlens.operators.revenue import allocate_net, units_to_currency


def tier_on_days(days: DataFrame, history: DataFrame) -> DataFrame:
    """Add to each (``customer_id``, ``order_date``) the tier that the customer had at the end of that day (UTC).

    Days before the first known tier take the first one. Days of customers without
    a tier, and NULL days, take NULL. ``history`` has the validity intervals of
    ``current.tier_history``.

    This is an as-of join: the days and the tier changes of a customer are put in one
    order of time, and each day takes the last tier before it. No day is
    compared with more than that one change. ``days`` must be distinct, so that
    a customer has no more of them than the history.
    """
    in_turn = [F.col("valid_from"), F.col("valid_to").asc_nulls_last(), F.col("customer_tier")]
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy(in_turn)) == 1
    # The first tier counts from the beginning of time, which is where NULL sorts.
    changes = history.withColumn("_at", F.when(~first, F.col("valid_from"))).withColumn("_is_day", F.lit(False))
    end = F.timestamp_seconds(epoch_seconds(F.date_add("order_date", 1)))
    asked = days.withColumn("_at", end).withColumn("_is_day", F.lit(True))
    rows = asked.unionByName(changes.drop("is_current"), allowMissingColumns=True)
    # At the same instant a day comes before a change, which only counts from then on.
    time = Window.partitionBy("customer_id").orderBy(F.col("_at").asc_nulls_first(), F.col("_is_day").desc(), *in_turn)
    before = F.last("customer_tier", ignorenulls=True).over(time.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_tier", before).where("_is_day").select(*days.columns, F.col("_tier").alias("tier_at_order"))


def sales_lines(current_orders: DataFrame, items: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Every line of a current order, with ``line_net``, country and tier of the customer, and the order's ``year`` and ``month``.

    The lines' shares of an order add up to its net. Country and tier are looked up
    once per customer and day, and orders meet them by both, so the busiest
    customer's orders are spread over its days. ``items`` are distinct, as cleaning leaves them.
    """
    days = current_orders.select("customer_id", "order_date").distinct()
    buyers = tier_on_days(days, history).join(customers.select("customer_id", "country"), "customer_id", "left")
    buyers = buyers.select(F.col("customer_id").alias("_id"), F.col("order_date").alias("_day"), "country", "tier_at_order")
    orders = current_orders.select("order_id", "order_date", "customer_id", "net_amount")
    orders = orders.join(buyers, (F.col("customer_id") == F.col("_id")) & F.col("order_date").eqNullSafe(F.col("_day")))
    lines = allocate_net(orders, items, ["item_id", "product_id", "category", "quantity", "unit_price"], distinct=True)
    return lines.select(
        "order_id",
        "item_id",
        "product_id",
        "category",
        "quantity",
        "order_date",
        "customer_id",
        "country",
        "tier_at_order",
        units_to_currency("allocated_units").alias("line_net"),
        F.year("order_date").alias("year"),
        month_label("order_date").alias("month"),
    )
