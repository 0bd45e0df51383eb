"""Bounded samples of labelled documents, and the split that keeps a fifth of all documents for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids that no model learns from; a null id belongs to it."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def sample(labelled: DataFrame, key: str, rows: int) -> DataFrame:
    """``rows`` rows of a labelled table, or all if there are fewer, chosen by a hash of ``key`` so that reruns agree."""
    return labelled.orderBy(F.xxhash64(key), key).limit(rows)
