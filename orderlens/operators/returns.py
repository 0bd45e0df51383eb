"""Return analysis: refund totals, top refunds, return rates and over-refund flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.labels import canonical_label, reason_group
from orderlens.functions.money import MONEY, money, ratio


def refund_total_per_return(returns: DataFrame) -> DataFrame:
    """Exact sum of refunds per return id (NULL id is one group), any order, negatives included."""
    return returns.groupBy("return_id").agg(F.sum(money("refund_amount")).alias("total_refund_amount"))


def returns_with_refund_total(returns_customers: DataFrame, totals: DataFrame) -> DataFrame:
    """Each enriched return with the total refunded under its return id; 0 if NULL or no id."""
    joined = returns_customers.join(totals, "return_id", "left")
    return joined.withColumn(
        "total_refund_amount", F.coalesce(F.col("total_refund_amount"), F.lit(0).cast(MONEY))
    )


def refunds_with_net(refund_rows: DataFrame, net_orders: DataFrame) -> DataFrame:
    """Each return row beside the net of every cleaned row of its order."""
    net = net_orders.select("order_id", "net_amount")
    return refund_rows.join(net, "order_id", "inner").select(*refund_rows.columns, "net_amount")


def refund_exceeds_net(refund_net: DataFrame) -> DataFrame:
    """Flag a return whose refund total is strictly above its order's net (exact decimals)."""
    return refund_net.select(
        "return_id",
        "total_refund_amount",
        "net_amount",
        (F.col("total_refund_amount") > F.col("net_amount")).alias("refund_exceeds_net"),
    )


def top_k(df: DataFrame, order_by: list[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their 1-based position.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of at most k rows per partition, so nothing large reaches one task.
    """
    top = df.orderBy(*order_by).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_refunds(refund_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k largest individual return totals, ties by return id, among known-customer returns."""
    candidates = refund_rows.where(F.col("return_id").isNotNull()).select("return_id", "total_refund_amount").distinct()
    out = top_k(candidates, [F.col("total_refund_amount").desc(), F.col("return_id").asc()], k)
    return out.select("rank_no", "return_id", "total_refund_amount")


def top_customers_by_refund(returns_customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest summed refunds (all-NULL counts 0), ties by customer id."""
    per_customer = returns_customers.groupBy("customer_id").agg(
        F.coalesce(F.sum(money("refund_amount")), F.lit(0).cast(MONEY)).alias("total_refund_amount")
    )
    out = top_k(per_customer, [F.col("total_refund_amount").desc(), F.col("customer_id").asc()], k)
    return out.select("rank_no", "customer_id", "total_refund_amount")


def orders_per_return_by_category(order_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Line-level order count over line-level return count per category.

    Each side is counted per category first, so the join is between two
    small tables instead of between their lines.
    """
    orders = order_lines.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count_per_category")
    )
    returned = return_lines.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count("return_id").alias("return_count_per_category")
    )
    joined = orders.join(returned, "category", "inner")
    return joined.withColumn(
        "orders_per_return", ratio("order_count_per_category", "return_count_per_category")
    )


def return_rate_per_tier(enriched_orders: DataFrame, returns_customers: DataFrame) -> DataFrame:
    """Returns per order for each tier present among enriched returns; NULL tier is a group."""
    orders = enriched_orders.groupBy("customer_tier").agg(F.count(F.lit(1)).alias("order_count_per_tier"))
    returned = returns_customers.groupBy("customer_tier").agg(F.count("return_id").alias("return_count_per_tier"))
    joined = returned.join(orders, returned["customer_tier"].eqNullSafe(orders["customer_tier"]), "left")
    return joined.select(
        returned["customer_tier"],
        F.coalesce(orders["order_count_per_tier"], F.lit(0)).alias("order_count_per_tier"),
        returned["return_count_per_tier"],
        ratio(returned["return_count_per_tier"], orders["order_count_per_tier"]).alias("return_rate_per_tier"),
    )


def return_rate_per_category(order_lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Of the distinct orders holding a category, the fraction with any return."""
    pairs = order_lines.select("order_id", "category").distinct()
    returned = returns.select("order_id").distinct().withColumn("_returned", F.lit(1))
    flagged = pairs.join(returned, "order_id", "left")
    counts = flagged.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count("_returned").alias("n_returned_orders")
    )
    return counts.withColumn("return_rate", ratio("n_returned_orders", "n_orders"))


def order_refund_reconciliation(current_orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Current orders whose status, returns and refunds contradict each other, with a flag per contradiction.

    Refunds count over all returns of an order together, so several small ones can be too much.
    """
    refunds = returns.groupBy("order_id").agg(
        F.count_distinct("return_id").alias("n_returns"), F.sum(money("refund_amount")).alias("refund_total")
    ).withColumn("_returned", F.lit(True))
    orders = current_orders.select("order_id", canonical_label("status").alias("status"), "net_amount")
    joined = orders.join(refunds, "order_id", "left").withColumns(
        {"n_returns": F.coalesce("n_returns", F.lit(0)), "refund_total": F.coalesce("refund_total", F.lit(0).cast(MONEY))}
    )
    returned, marked = F.col("_returned").isNotNull(), F.col("status").eqNullSafe("returned")
    over = returned & F.coalesce(F.col("refund_total") > F.col("net_amount"), F.lit(False))
    flags = {"not_marked_returned": returned & ~marked, "return_missing": ~returned & marked, "over_refunded": over}
    return joined.withColumns(flags).drop("_returned").where("not_marked_returned or return_missing or over_refunded")


def return_comment_words(returns: DataFrame) -> DataFrame:
    """Words of the comments that customers give instead of a listed reason: returns that hold them, and their refunds.

    A word is a run of letters and combining marks of any script, in lower case.
    """
    comments = returns.where(reason_group("reason") == "other")
    text = F.substr("reason", F.locate(":", F.col("reason")) + 1)
    words = F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)")), F.lower)
    rows = comments.select(F.explode(F.array_distinct(words)).alias("word"), money("refund_amount").alias("_refund"))
    return rows.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_comments"), F.coalesce(F.sum("_refund"), F.lit(0).cast(MONEY)).alias("refund_total")
    )
