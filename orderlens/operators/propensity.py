"""Return propensity: score each order's chance of being returned.

Every dated current order gets one feature row, built with grouped
aggregations and equi-joins only:

* order: net amount, discount, day of week and month of the order date;
* lines: number of lines, total quantity, distinct categories, highest unit
  price and the order's main category (most units, ties to the greater name);
* customer: tier, days from signup to the order, and how many current orders
  the customer placed on earlier days.

The order status is left out on purpose: a status such as ``returned`` is
the outcome itself, not something known when the order is placed.

The label is whether any cleaned return names the order. Orders are split
into training and held-out sets by a hash of the order id, so the split is
the same on every run and on every recomputation after an executor loss.
A logistic regression (Spark ML, trained with distributed tree aggregation)
is fitted on the training orders with classes weighted to equal total
weight, and every order, training and held-out, is scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_FEATURES = [
    "net_amount",
    "discount_pct",
    "n_lines",
    "total_quantity",
    "n_categories",
    "max_unit_price",
    "tenure_days",
    "customer_orders",
    "day_of_week",
    "order_month",
]
CATEGORICAL_FEATURES = ["customer_tier", "main_category"]
TRAIN_FRACTION = 0.8


def held_out_share(key: str | Column) -> Column:
    """A uniform value in [0, 1) from a hash of the key; the same on every run."""
    k = key if isinstance(key, Column) else F.col(key)
    return F.xxhash64(k).bitwiseAND(F.lit(0x7FFFFFFF).cast("bigint")).cast("double") / F.lit(float(2**31))


def order_features(current_orders: DataFrame, items: DataFrame, customers: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per dated current order: features, ``is_returned`` label and ``split``."""
    orders = current_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date", "net_amount", "discount_pct"
    )
    per_category = items.groupBy("order_id", "category").agg(
        F.count(F.lit(1)).alias("_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units"), F.max("unit_price").alias("_price")
    )
    lines = per_category.groupBy("order_id").agg(
        F.sum("_lines").alias("n_lines"),
        F.sum("_units").alias("total_quantity"),
        F.count("category").alias("n_categories"),
        F.max("_price").alias("max_unit_price"),
        F.max(F.struct("_units", "category")).getField("category").alias("main_category"),
    )
    # A customer has at most one row per calendar day here, so neither the
    # window nor the join with the orders meets a large group.
    days = orders.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "order_date", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("customer_orders"))
    days = days.join(customers.select("customer_id", "customer_tier", "signup_date"), "customer_id", "left")
    returned = returns.select("order_id").distinct().withColumn("_returned", F.lit(1))
    joined = (
        orders.join(lines, "order_id", "left")
        .join(days, ["customer_id", "order_date"], "left")
        .join(returned, "order_id", "left")
    )
    share = held_out_share("order_id")
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        F.coalesce(F.col("net_amount").cast("double"), F.lit(0.0)).alias("net_amount"),
        F.coalesce(F.col("discount_pct"), F.lit(0.0)).alias("discount_pct"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("double").alias("total_quantity"),
        F.coalesce(F.col("n_categories"), F.lit(0)).cast("double").alias("n_categories"),
        F.coalesce(F.col("max_unit_price"), F.lit(0.0)).alias("max_unit_price"),
        F.coalesce(F.datediff("order_date", "signup_date"), F.lit(0)).cast("double").alias("tenure_days"),
        F.col("customer_orders").cast("double").alias("customer_orders"),
        F.dayofweek("order_date").cast("double").alias("day_of_week"),
        F.month("order_date").cast("double").alias("order_month"),
        F.coalesce(F.col("customer_tier"), F.lit("unknown")).alias("customer_tier"),
        F.coalesce(F.col("main_category"), F.lit("none")).alias("main_category"),
        F.coalesce(F.col("_returned"), F.lit(0)).cast("int").alias("is_returned"),
        F.when(share < TRAIN_FRACTION, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def _pipeline(reg_param: float, max_iter: int) -> Pipeline:
    indexed = [c + "_idx" for c in CATEGORICAL_FEATURES]
    encoded = [c + "_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled", withMean=True, withStd=True),
            VectorAssembler(inputCols=["_scaled", *encoded], outputCol="_features"),
            LogisticRegression(
                featuresCol="_features",
                labelCol="is_returned",
                weightCol="_weight",
                regParam=reg_param,
                maxIter=max_iter,
            ),
        ]
    )


def fit_return_model(features: DataFrame, reg_param: float = 0.01, max_iter: int = 50) -> PipelineModel:
    """Fit the model on the training orders, classes weighted to equal total weight."""
    train = features.where(F.col("split") == "train")
    positive = train.agg(F.avg("is_returned")).first()[0] or 0.0
    if positive in (0.0, 1.0):
        weighted = train.withColumn("_weight", F.lit(1.0))
    else:
        weighted = train.withColumn(
            "_weight",
            F.when(F.col("is_returned") == 1, F.lit(0.5 / positive)).otherwise(F.lit(0.5 / (1.0 - positive))),
        )
    return _pipeline(reg_param, max_iter).fit(weighted)


def score_orders(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Every order with its label, split and predicted return probability."""
    scored = model.transform(features.withColumn("_weight", F.lit(1.0)))
    return scored.select(
        "order_id",
        "customer_id",
        "order_date",
        "is_returned",
        "split",
        vector_to_array("probability").getItem(1).alias("return_probability"),
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out orders."""
    test = scored.where(F.col("split") == "test").select(
        F.col("is_returned").cast("double").alias("label"), F.col("return_probability").alias("score")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(test)
