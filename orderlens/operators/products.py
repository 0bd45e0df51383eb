"""Product and category reports: allocated revenue rankings, growth, return rates and baskets.

Allocated revenue splits each current order's net across its lines by line
value (``revenue.allocate_net``), so an order counts once however many
lines it has. Top-k filters over a ranking window are planned by Spark as a
per-partition group limit before the shuffle, so only k candidates per
group and partition travel.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_label
from orderlens.functions.money import ratio
from orderlens.operators.medians import with_lower_median
from orderlens.operators.ranking import with_greater_sum
from orderlens.operators.revenue import UNITS, allocate_net, allocated_total, units_to_currency
from orderlens.session import cut_lineage


# Products of one basket that meet all its others in one task.
LINES_PER_TASK = 500
# Percentages of all revenue at which classes A and B end.
ABC_SHARES = (80, 95)


def _allocatable(current_orders: DataFrame) -> DataFrame:
    return current_orders.where(F.col("net_amount").isNotNull()).select("order_id", "order_date", "net_amount")


def category_month_units(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Exact allocated revenue (1e-8 units) per (month, non-NULL category) of dated current orders."""
    orders = _allocatable(current_orders).where(F.col("order_date").isNotNull())
    alloc = allocate_net(orders, items, ["category"])
    return (
        alloc.where(F.col("category").isNotNull())
        .groupBy(month_label("order_date").alias("month"), "category")
        .agg(allocated_total().alias("_units"))
    )


def top_categories_per_month(current_orders: DataFrame, items: DataFrame, k: int = 3) -> DataFrame:
    """Categories whose allocated revenue is among the month's ``k`` highest distinct values."""
    units = category_month_units(current_orders, items)
    ranked = units.withColumn(
        "category_rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("_units").desc()))
    ).where(F.col("category_rank") <= k)
    return ranked.select(
        "month", "category", units_to_currency("_units").alias("revenue"), F.col("category_rank").cast("int")
    )


def category_yoy_growth(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Allocated category revenue per month beside the same month a year earlier and the growth."""
    units = category_month_units(current_orders, items).withColumn(
        "_m", F.year(F.to_date("month", "yyyy-MM")) * 12 + F.month(F.to_date("month", "yyyy-MM"))
    )
    earlier = units.select(
        F.col("category").alias("_c"), (F.col("_m") + 12).alias("_pm"), F.col("_units").alias("_prev")
    )
    joined = units.join(
        earlier, (units["category"] == earlier["_c"]) & (units["_m"] == earlier["_pm"]), "left"
    )
    growth = F.when(F.col("_prev") != 0, ratio(F.col("_units") - F.col("_prev"), F.col("_prev")))
    return joined.select(
        "month",
        "category",
        units_to_currency("_units").alias("revenue"),
        units_to_currency("_prev").alias("prev_year_revenue"),
        growth.alias("yoy_growth"),
    )


def top_products_by_allocated_revenue(current_orders: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most allocated revenue per category, ties by product id."""
    alloc = allocate_net(_allocatable(current_orders), items, ["category", "product_id"])
    per_product = (
        alloc.where(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(allocated_total().alias("_units"))
    )
    order = Window.partitionBy("category").orderBy(F.col("_units").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("product_rank", F.row_number().over(order)).where(F.col("product_rank") <= k)
    return ranked.select(
        "category", F.col("product_rank").cast("int"), "product_id", units_to_currency("_units").alias("revenue")
    )


def product_abc_classes(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each sold product with its orders, allocated revenue and class.

    Class A are the products that bring the first 80% of all revenue above 0, best
    first, class B those up to 95%, and class C the rest. Equal revenue means equal class.
    """
    orders = current_orders.select("order_id", "net_amount")
    alloc = allocate_net(orders, items, ["product_id"]).where(F.col("product_id").isNotNull())
    products = alloc.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(allocated_total(), F.lit(0).cast(UNITS)).alias("_units")
    )
    # Read for the class limits and for the result.
    products = cut_lineage(products)
    earning = products.where(F.col("_units") > 0)
    total = earning.agg(F.sum("_units")).scalar()
    ahead = with_greater_sum(earning, "_units", "_ahead")
    limits = [ahead.where(F.col("_ahead") * 100 < total * share).agg(F.min("_units")).scalar() for share in ABC_SHARES]
    is_a, is_b = (F.col("_units") >= limit for limit in limits)
    return products.select(
        "product_id", "n_orders", units_to_currency("_units").alias("revenue"), F.when(is_a, "A").when(is_b, "B").otherwise("C").alias("abc_class")
    )


def basket_lines(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of current orders' lines with a product."""
    return (
        items.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
        .join(current_orders.select("order_id"), "order_id", "left_semi")
    )


def product_return_rate(current_orders: DataFrame, items: DataFrame, returns: DataFrame) -> DataFrame:
    """Per product: current orders holding it, how many of them have a return, and the ratio."""
    returned = returns.where(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_ret", F.lit(True))
    lines = basket_lines(current_orders, items).join(returned, "order_id", "left")
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("_ret").isNotNull()).alias("n_returned_orders")
    )
    return per_product.withColumn("return_rate", ratio("n_returned_orders", "n_orders"))


def co_purchased_pairs(current_orders: DataFrame, items: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered product pairs (a < b) held by at least ``min_orders`` baskets.

    Each basket joins its lines with each other; partial sums keep the pairs of
    popular products from travelling one by one. A basket with very many products is
    dealt over several tasks by one side of the join. Lines are never dealt by product,
    because one product can be on a tenth of all lines.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    lines = basket_lines(current_orders, items).withColumn("_parts", F.ceil(size / LINES_PER_TASK).cast("int"))
    a = lines.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("_parts")).cast("int").alias("_part"), F.col("product_id").alias("product_a"))
    b = lines.select("order_id", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"), F.col("product_id").alias("product_b"))
    return (
        a.join(b, ["order_id", "_part"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .where(F.col("n_orders") >= min_orders)
    )


def min_basket_count(n_baskets: int, min_fraction_per_mille: int) -> int:
    """Exact ceil(fraction x baskets) for a fraction given in thousandths."""
    return -(-n_baskets * min_fraction_per_mille // 1000)


def frequent_product_sets(current_orders: DataFrame, items: DataFrame, min_per_mille: int = 1) -> DataFrame:
    """Every product set held by at least ``min_per_mille`` thousandths of the non-empty baskets.

    Mined with Spark's parallel FP-growth. The support threshold is set half
    a basket below the exact count threshold, so the floating point product
    inside FP-growth rounds up to exactly that count.
    """
    baskets = basket_lines(current_orders, items).groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    baskets = baskets.persist()
    try:
        n = baskets.count()
        if n == 0:
            schema = "itemset array<string>, set_size int, n_orders bigint"
            return current_orders.sparkSession.createDataFrame([], schema)
        min_count = min_basket_count(n, min_per_mille)
        support = (min_count - 0.5) / n
        assert math.ceil(support * n) == min_count
        model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
        sets = model.freqItemsets.where(F.col("freq") >= min_count).select(
            F.array_sort("items").alias("itemset"),
            F.size("items").cast("int").alias("set_size"),
            F.col("freq").alias("n_orders"),
        )
        # The mined sets are written to the checkpoint folder while the
        # baskets are still cached; readers then do not mine again.
        return cut_lineage(sets)
    finally:
        baskets.unpersist()


def product_master(items: DataFrame) -> DataFrame:
    """One row per product on order lines: its category in one spelling, its usual price and its number of lines.

    The category is the one on most of the product's lines, whatever its case; it is
    spelled as on most lines of all products. The usual price is the positive price on
    most lines. Ties go to the first text and to the higher price.

    Lines are counted once per product, category and price. All answers come from
    that much smaller table.
    """
    lines = items.where(F.col("product_id").isNotNull())
    counts = lines.groupBy("product_id", "category", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_name", F.lower("category"))

    def most(value: str, keys: list[str], out: str) -> DataFrame:
        """The value with the largest count per group, ties to the smallest value."""
        per_value = counts.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.sum("n").alias("_n"))
        return per_value.groupBy(keys).agg(F.min(F.struct(-F.col("_n"), value))[value].alias(out))

    categories = most("_name", ["product_id"], "_name").join(most("category", ["_name"], "category"), "_name")
    price = F.when((F.col("unit_price") > 0) & ~F.isnan("unit_price"), F.col("unit_price"))
    prices = counts.groupBy("product_id", price.alias("_price")).agg(F.sum("n").alias("_n"))
    known = F.when(F.col("_price").isNotNull(), F.struct("_n", "_price"))
    prices = prices.groupBy("product_id").agg(F.max(known)["_price"].alias("usual_price"), F.sum("_n").alias("n_lines"))
    return prices.join(categories, "product_id", "left").select("product_id", "category", "usual_price", "n_lines")


def basket_size_trend(current_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order month the mean and lower median of distinct products and of lines per current order with lines."""
    baskets = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("product_id").alias("products"))
    orders = current_orders.where(F.col("order_date").isNotNull()).select("order_id", month_label("order_date").alias("month"))
    # One row per month and basket size from here on.
    sizes = orders.join(baskets, "order_id").groupBy("month", "products", "lines").agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for size in ("products", "lines"):
        counts = with_lower_median(sizes.groupBy("month", size).agg(F.sum("n").alias("n")), ["month"], size, "n", f"median_{size}")
        mean = F.try_divide(F.sum(F.col(size) * F.col("n")), F.sum("n")).alias(f"mean_{size}")
        parts.append(counts.groupBy("month").agg(F.sum("n").alias("n_orders"), mean, F.first(f"median_{size}").alias(f"median_{size}")))
    products, lines = parts
    return products.join(lines.drop("n_orders"), "month")
