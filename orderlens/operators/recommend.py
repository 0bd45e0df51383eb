"""Products to recommend: matrix factorisation of what customers bought, then the best products that each has not bought yet.

Spark's alternating least squares learns a short vector per customer and per
product. Scoring all pairs would give a table of customers times products, so
each task scores a few customers at a time against the catalogue and keeps only
the best products. The catalogue is sent to the tasks in slices of a fixed
number of products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import with_global_position
from orderlens.session import work_dir

TOP_PRODUCTS = 10
RANK = 16
ITERATIONS = 10
# How much more a purchase counts than a product not bought.
CONFIDENCE = 20.0
# Products sent to the tasks at once: 16 MB of vectors at rank 16, besides their ids.
SLICE_PRODUCTS = 1 << 18
# Scores held by a task at once, 4 bytes each. Few enough for the processor's cache.
SCORES = 1 << 22
# Scores of a customer of which the highest is looked at first.
GROUP = 64


def purchases(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many current orders of a customer hold a product: ``customer_id``, ``product_id``, ``n``."""
    held = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    return held.join(current_orders.select("order_id", "customer_id"), "order_id").groupBy("customer_id", "product_id").agg(F.count("*").alias("n"))


def best_places(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of each row, ties to the first columns; all, if there are fewer.

    The highest scores lie in the ``k`` groups of columns with the highest maxima, so
    only these groups are searched for the lowest score that is still among the best.
    Finding the maxima is much faster than a search.
    """
    rows, columns = scores.shape
    k, groups = min(k, columns), columns // GROUP
    searched = scores
    if groups > k:
        # Every so many columns form a group; those left over at the end are always searched.
        grouped = groups * GROUP
        highest = scores[:, :grouped].reshape(rows, GROUP, groups).max(axis=1)
        found = np.argpartition(-highest, k - 1, axis=1)[:, :k]
        places = (found[:, :, None] + groups * np.arange(GROUP)).reshape(rows, -1)
        searched = np.hstack([np.take_along_axis(scores, places, axis=1), scores[:, grouped:]])
    least = -np.partition(-searched, k - 1, axis=1)[:, k - 1 : k]
    row, column = np.divmod(np.flatnonzero(scores >= least), columns)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def best_unbought(customers: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The ``k`` products with the highest scores per customer, without those bought.

    ``customers`` has ``customer_id``, ``vector`` and ``bought``, the numbers of
    products; ``products`` has ``item`` (that number), ``product_id`` and ``vector``,
    and is at most one slice.
    """
    products = products.orderBy("item").toArrow()
    if not len(products):
        return customers.sparkSession.createDataFrame([], "customer_id string, product_id string, score double")
    numbers, names = products["item"].to_numpy(), products["product_id"].combine_chunks()
    vectors = np.stack(products["vector"].to_numpy()).astype(np.float32)
    sent = customers.sparkSession.sparkContext.broadcast((numbers, names, vectors))

    def run(batches):
        numbers, names, vectors = sent.value
        size = max(1, SCORES // len(numbers))
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                scores = np.stack(part["vector"].to_numpy(zero_copy_only=False)).astype(np.float32) @ vectors.T
                bought = part["bought"].flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), part["bought"].value_lengths().to_numpy())
                place = np.minimum(np.searchsorted(numbers, bought), len(numbers) - 1)
                here = numbers[place] == bought
                scores[row[here], place[here]] = -np.inf
                customer, product = best_places(scores, k)
                value = scores[customer, product]
                kept = np.isfinite(value)
                yield pa.RecordBatch.from_pydict(
                    {
                        "customer_id": part["customer_id"].take(pa.array(customer[kept])),
                        "product_id": names.take(pa.array(product[kept])),
                        "score": value[kept].astype(np.float64),
                    }
                )

    return customers.select("customer_id", "vector", "bought").mapInArrow(run, "customer_id string, product_id string, score double")


def recommend_products(current_orders: DataFrame, items: DataFrame, k: int = TOP_PRODUCTS, slice_products: int = SLICE_PRODUCTS) -> DataFrame:
    """Up to ``k`` products per customer that they have not bought: ``customer_id``, ``rank``, ``product_id``, ``score``.

    Customers without a purchase of a known product get none, and neither does one
    who has bought everything. Scores only compare products of one customer.
    """
    spark = current_orders.sparkSession
    folder = work_dir(spark, "recommendations")
    purchases(current_orders, items).write.parquet(f"{folder}/purchases")
    bought = spark.read.parquet(f"{folder}/purchases")
    if bought.isEmpty():
        return spark.createDataFrame([], "customer_id string, rank int, product_id string, score double")
    # The factorisation takes whole numbers for customers and products.
    users = with_global_position(bought.select("customer_id").distinct(), ["customer_id"], "user")
    numbered = with_global_position(bought.select("product_id").distinct(), ["product_id"], "item")
    ratings = bought.join(users, "customer_id").join(numbered, "product_id")
    ratings.select("customer_id", F.col("user").cast("int"), F.col("item").cast("int"), F.log1p("n").alias("rating")).write.parquet(f"{folder}/ratings")
    ratings = spark.read.parquet(f"{folder}/ratings")
    als = ALS(rank=RANK, maxIter=ITERATIONS, implicitPrefs=True, alpha=CONFIDENCE, regParam=0.05, userCol="user", itemCol="item", ratingCol="rating", seed=1)
    model = als.fit(ratings)

    # No longer than the catalogue per customer.
    baskets = ratings.groupBy("user", "customer_id").agg(F.collect_list("item").alias("bought"))
    customers = baskets.join(model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("vector")), "user")
    customers.write.parquet(f"{folder}/customers")
    vectors = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("vector"))
    numbered.join(vectors, "item").write.parquet(f"{folder}/products")
    customers, products = (spark.read.parquet(f"{folder}/{name}") for name in ("customers", "products"))

    # Products are numbered without gaps, so ranges of numbers are slices of equal size.
    last = products.agg(F.max("item")).first()[0]
    found = None
    for start in range(0, last + 1, slice_products):
        part = products.where(F.col("item").between(start, start + slice_products - 1))
        best = best_unbought(customers, part, k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ranked.select("customer_id", "rank", "product_id", "score").write.parquet(f"{folder}/best")
    return spark.read.parquet(f"{folder}/best")
