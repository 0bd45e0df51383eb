"""Validation of the four raw tables, with a quarantine for rows that cleaning cannot keep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.validation import faulty_rows, known_ids
from orderlens.plans.shop import Shop
from orderlens.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS
from orderlens.session import work_dir
from orderlens.sources.sinks import read_dataset, write_dataset


def raw_data_validation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every faulty raw row with its reasons.

    The faulty rows of each table are written with all their columns to a dataset of
    the table's name under ``output``. Its partition ``rejected=true`` is the
    quarantine: the rows that no cleaned table holds.
    """
    shop = Shop(spark, root)
    customers, orders = known_ids(shop.raw_customers, CUSTOMERS), known_ids(shop.raw_orders, ORDERS)
    tables = [
        (CUSTOMERS, shop.raw_customers, None),
        (ORDERS, shop.raw_orders, customers),
        (ORDER_ITEMS, shop.raw_items, orders),
        (RETURNS, shop.raw_returns, orders),
    ]
    output = output or work_dir(spark, "faulty-rows")
    found = []
    for spec, raw, parents in tables:
        rows = faulty_rows(raw, spec, parents)
        write_dataset(rows, f"{output}/{spec.name}", ("rejected",))
        stored = read_dataset(spark, f"{output}/{spec.name}", rows.schema)
        record_id = F.col(spec.id_column).alias("record_id")
        found.append(stored.select(F.lit(spec.name).alias("table_name"), record_id, "n_copies", "reasons", "rejected"))
    return reduce(DataFrame.unionByName, found)
