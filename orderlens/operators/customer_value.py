"""What each customer will spend in the next six months, learned from the six months before.

The model sees every customer as they were six months before the forecast day and
learns what they spent since. It is then applied to the same measures as of the
forecast day, so nothing that it learns from lies after the days that it describes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import money
from orderlens.session import cut_lineage

HORIZON_DAYS = 182
MEASURES = ["orders", "spend", "refunds", "recent_orders", "recent_spend", "year_spend", "freshness", "months_active"]


def customer_measures(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer with measures of their orders up to ``as_of``, and ``later_spend`` over the horizon after it.

    ``orders`` has an order's refunds beside it. A customer without orders has zeros.
    """
    age = F.datediff(F.lit(as_of), "order_date")
    past, recent, later = age >= 0, age.between(0, HORIZON_DAYS - 1), age.between(-HORIZON_DAYS, -1)
    net = F.col("net_amount").cast("double")

    def total(when, value=net):
        return F.coalesce(F.sum(F.when(when, value)), F.lit(0.0))

    sums = orders.groupBy("customer_id").agg(
        F.count_if(past).cast("double").alias("orders"),
        total(past).alias("spend"),
        total(past & (F.datediff(F.lit(as_of), "return_date") >= 0), F.col("refund")).alias("refunds"),
        F.count_if(recent).cast("double").alias("recent_orders"),
        total(recent).alias("recent_spend"),
        total(age.between(0, 2 * HORIZON_DAYS - 1)).alias("year_spend"),
        # 1 for an order on the day itself, halved for every two months since
        F.coalesce(F.pow(F.lit(0.5), F.min(F.when(past, age)) / 60), F.lit(0.0)).alias("freshness"),
        F.coalesce(F.max(F.when(past, age)) / 30, F.lit(0.0)).alias("months_active"),
        total(later).alias("later_spend"),
    )
    return customers.select("customer_id").join(sums, "customer_id", "left").fillna(0.0)


def customer_value_forecast(customers: DataFrame, current_orders: DataFrame, returns: DataFrame, as_of: dt.date) -> DataFrame:
    """Each customer's spend in the last six months and the spend expected in the next six, never below 0.

    Customers who had not ordered by the start of the learning period teach the model nothing.
    """
    refunds = returns.groupBy("order_id").agg(
        F.sum(money("refund_amount")).cast("double").alias("refund"), F.min("return_date").alias("return_date")
    )
    orders = current_orders.where(F.col("order_date").isNotNull()).join(refunds, "order_id", "left")
    orders = cut_lineage(orders.select("customer_id", "order_date", "net_amount", "refund", "return_date"))
    vectors = VectorAssembler(inputCols=MEASURES, outputCol="features")
    before = customer_measures(customers, orders.where(F.col("order_date") <= F.lit(as_of)), as_of - dt.timedelta(HORIZON_DAYS))
    known = cut_lineage(vectors.transform(before.where("orders > 0")).select("features", "later_spend"))
    now = vectors.transform(customer_measures(customers, orders, as_of))
    if known.isEmpty():
        expected = now.withColumn("prediction", F.col("recent_spend"))
    else:
        expected = LinearRegression(labelCol="later_spend", regParam=0.01).fit(known).transform(now)
    # A customer who never ordered gives the model nothing to go by.
    spend = F.when(F.col("orders") > 0, F.greatest("prediction", F.lit(0.0))).otherwise(0.0)
    return expected.select("customer_id", "recent_spend", spend.alias("expected_spend"))
