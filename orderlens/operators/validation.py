"""Faults in raw rows, with the reasons for each.

Copies of a row are counted first, so every distinct row is judged once. A row
that lacks a required key cannot be cleaned and is rejected; rows with other
faults stay in the cleaned tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import is_parse_failure
from orderlens.operators.cleaning import has_keys
from orderlens.schemas import TableSpec

# Money columns that must not be below zero.
AMOUNTS = ("total_amount", "refund_amount")


def known_ids(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """The ids of a table's rows that survive cleaning, each once."""
    return raw.where(has_keys(spec.required)).select(spec.id_column).distinct()


def faulty_rows(raw: DataFrame, spec: TableSpec, parent_ids: DataFrame | None = None) -> DataFrame:
    """Distinct rows of a raw table that have a fault, with ``n_copies``, ``reasons`` and ``rejected``.

    ``parent_ids`` holds, in one column, the ids that the column of the same name may refer to.
    """
    rows = raw.groupBy(*spec.content_columns).agg(F.count(F.lit(1)).alias("n_copies"))
    missing_key = ~has_keys(spec.required)
    found = {"missing_key": missing_key}
    for column in spec.date_columns:
        found["bad_date"] = is_parse_failure(column)
    for column in set(AMOUNTS) & set(spec.content_columns):
        found["negative_amount"] = F.col(column) < 0
    if parent_ids is not None:
        (parent,) = parent_ids.columns
        ids = parent_ids.select(F.col(parent).alias("_parent"))
        rows = rows.join(ids, F.col(parent) == F.col("_parent"), "left")
        found[f"unknown_{parent.removesuffix('_id')}"] = F.col(parent).isNotNull() & F.col("_parent").isNull()
    reasons = F.array_compact(F.array(*[F.when(found[reason], F.lit(reason)) for reason in sorted(found)]))
    judged = rows.select(*spec.content_columns, "n_copies", reasons.alias("reasons"), missing_key.alias("rejected"))
    return judged.where(F.size("reasons") > 0)
