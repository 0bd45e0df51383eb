"""Days on which a country's revenue is far from what is usual on that weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import MONEY

# The same weekday of this many weeks before a day tells what is usual there.
WEEKS = 8
# A day stands out above this many times the usual revenue, or below that part of it.
FACTOR = 3


def revenue_anomaly_days(current_orders: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Country and day with revenue above three times, or below a third of, the usual one.

    The usual revenue is the lower median of the same weekday in the eight weeks
    before; days without orders count as 0, and can stand out themselves. Only days
    with a positive usual revenue, up to the last order day, are judged.

    Revenue is first summed per country and day. Each of these few rows is then sent
    to the days that it is compared with, so no calendar has to be filled up.
    """
    dated = current_orders.where(F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id", "order_date").agg(F.sum("net_amount").alias("_net"))
    daily = per_customer.join(current_customers.select("customer_id", "country"), "customer_id")
    daily = daily.groupBy("country", "order_date").agg(F.coalesce(F.sum("_net"), F.lit(0).cast(MONEY)).alias("_net"))
    weeks = F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("_week")
    sent = daily.select("country", "order_date", "_net", weeks)
    own = F.col("_week") == 0
    days = sent.groupBy("country", F.date_add("order_date", F.col("_week") * 7).alias("day")).agg(
        F.sum(F.when(own, F.col("_net"))).alias("_own"), F.collect_list(F.when(~own, F.col("_net"))).alias("_before")
    )
    revenue = F.coalesce("_own", F.lit(0)).alias("revenue")
    # Weeks without orders are missing from the list; they count as zeros.
    none = F.array_repeat(F.lit(0).cast(daily.schema["_net"].dataType), F.lit(WEEKS) - F.size("_before"))
    usual = F.element_at(F.array_sort(F.concat("_before", none)), WEEKS // 2).alias("usual_revenue")
    judged = days.select("country", "day", revenue, usual).where("usual_revenue > 0")
    high, low = F.col("revenue") > F.col("usual_revenue") * FACTOR, F.col("revenue") * FACTOR < F.col("usual_revenue")
    last = daily.agg(F.max("order_date")).scalar()
    found = judged.withColumn("direction", F.when(high, "high").when(low, "low"))
    return found.where(F.col("direction").isNotNull() & (F.col("day") <= last))
