"""Shared preparation of embedding tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is neither null, empty nor zero and holds finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """One row per vec_id that is not null, with the smallest of its remaining values."""
    rest = [c for c in vectors.columns if c != "vec_id"]
    least = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("least"))
    return least.select("vec_id", *(F.col(f"least.{c}").alias(c) for c in rest))
