"""Customer ids linked through shared email addresses, as connected components.

Each email links its smallest customer id to every other one that uses it, so
an address with many users adds one link per user. The components of those
links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.labels import canonical_label
from orderlens.operators.components import connected_components


def email_edges(raw_customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, email) with the email trimmed and lower-cased, empty emails dropped."""
    email = canonical_label("email")
    return (
        raw_customers.where(F.col("customer_id").isNotNull())
        .select("customer_id", email.alias("email"))
        .where(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )


def connected_customers(edges: DataFrame) -> DataFrame:
    """Per customer id of ``edges``: the smallest customer id of its component and the component size."""
    first = edges.groupBy("email").agg(F.min("customer_id").alias("first_id"))
    clusters = connected_components(edges.join(first, "email"), "customer_id", "first_id")
    labels = (
        edges.select("customer_id")
        .distinct()
        .join(clusters, F.col("customer_id") == F.col("node"), "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id"))
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")


def customer_email_clusters(raw_customers: DataFrame) -> DataFrame:
    """Customer ids grouped by shared emails, directly or through chains of others."""
    return connected_customers(email_edges(raw_customers))
