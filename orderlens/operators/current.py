"""Current state of orders and customers from landed versions.

Order headers and customer rows land several times: a pending order lands
again with its final status, a customer comes back with a new tier. The
current state keeps, per id, the version with the greatest arrival time.
It is computed as a ``max`` over a struct ordered by arrival time and then
by the row's values (NULL lowest, text in byte order), so ties resolve the
same way everywhere. ``max`` is associative, commutative and idempotent:
merging batches in any grouping, or merging a batch twice, gives the same
table, which is what makes an upsert of new arrivals safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_day
from orderlens.functions.labels import canonical_label, lower_tier
from orderlens.operators.cleaning import deal

ORDER_VERSION_ORDER = ["landed_at", "status", "order_date", "customer_id", "total_amount", "discount_pct"]
CUSTOMER_VERSION_ORDER = ["landed_at", "customer_tier", "signup_date", "country", "email"]


def _latest(raw: DataFrame, key: str, order: list[str], per: list[str] | None = None) -> DataFrame:
    """Per non-NULL key (and value of ``per``), the row greatest in ``order`` (raw values, dates still text)."""
    keys = [key, *(per or [])]
    best = raw.where(F.col(key).isNotNull()).groupBy(keys).agg(F.max(F.struct(*order)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order])


def latest_order_versions(raw_orders: DataFrame, per: list[str] | None = None) -> DataFrame:
    """Latest raw version of each order id, values as landed (date unparsed); with ``per``, the latest for each value of these columns."""
    return _latest(raw_orders, "order_id", ORDER_VERSION_ORDER, per).select(
        *(per or []), "order_id", "customer_id", "order_date", "status", "total_amount", "discount_pct", "landed_at"
    )


def latest_orders(raw_orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per order id from its latest landed version; order date parsed. With ``tasks``, dealt by order id over so many tasks."""
    return typed_orders(latest_order_versions(deal(raw_orders, "order_id", tasks) if tasks else raw_orders))


def typed_orders(versions: DataFrame) -> DataFrame:
    """Raw order versions with the order date parsed."""
    return versions.withColumn("order_date", parse_day("order_date"))


def merge_order_versions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw order rows into a table of latest raw versions."""
    cols = ["order_id", "customer_id", "order_date", "status", "total_amount", "discount_pct", "landed_at"]
    return latest_order_versions(target.select(*cols).unionByName(batch.select(*cols)))


def latest_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Latest raw version of each customer id (values as landed)."""
    return _latest(raw_customers, "customer_id", CUSTOMER_VERSION_ORDER).select(
        "customer_id", "signup_date", "country", "customer_tier", "email", "landed_at"
    )


def latest_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer id from its latest version; tier lower-cased, signup date parsed."""
    return typed_customers(latest_customer_versions(raw_customers))


def typed_customers(versions: DataFrame) -> DataFrame:
    """Raw customer versions with the tier lower-cased and the signup date parsed."""
    return versions.withColumns(
        {"signup_date": parse_day("signup_date"), "customer_tier": lower_tier("customer_tier")}
    )


def merge_customer_versions(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw customer rows into a table of latest raw versions."""
    cols = ["customer_id", "signup_date", "country", "customer_tier", "email", "landed_at"]
    return latest_customer_versions(target.select(*cols).unionByName(batch.select(*cols)))


def tier_history(raw_customers: DataFrame) -> DataFrame:
    """Validity intervals of each customer's tier by arrival time.

    Tiers compare lower-cased and stripped. Rows are ordered by arrival and,
    at equal arrival, by tier; consecutive equal tiers form one version, and
    a tier that comes back after another starts a new one. The history is a
    pure function of all arrivals, so merging new arrivals means recomputing
    it for the customers they touch.
    """
    rows = (
        raw_customers.where(F.col("customer_id").isNotNull() & F.col("customer_tier").isNotNull())
        .select("customer_id", canonical_label("customer_tier").alias("customer_tier"), "landed_at")
        .distinct()
    )
    seq = Window.partitionBy("customer_id").orderBy("landed_at", "customer_tier")
    starts = rows.withColumn("_prev", F.lag("customer_tier").over(seq)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("customer_tier"))
    )
    versions = Window.partitionBy("customer_id").orderBy("landed_at", "customer_tier")
    return starts.select(
        "customer_id",
        "customer_tier",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(versions).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_tier_history(history: DataFrame, landed: DataFrame, batch: DataFrame) -> DataFrame:
    """History after a batch: customers untouched by it keep their rows, touched ones are rebuilt.

    They are rebuilt from all their landed rows, so a row that lands late takes its
    place between older ones. ``landed`` may hold the batch already.
    """
    touched = batch.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    kept = history.join(touched, "customer_id", "left_anti")
    rebuilt = tier_history(landed.unionByName(batch).join(touched, "customer_id", "left_semi"))
    return kept.unionByName(rebuilt)
