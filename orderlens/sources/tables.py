"""Reading raw tables under their declared schemas.

The shop's tables land as Parquet (one dataset per table) or as headed CSV
exports. Both are read under the declared schema, never inferred. A CSV value
that does not fit its type becomes NULL; a Parquet column of another type fails
the read unless Spark can widen it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import TABLES, TableSpec


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw table under a data root."""
    return os.path.join(root, f"{table}.{fmt}")


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet table under the declared schema (all columns nullable)."""
    return spark.read.schema(spec.schema).parquet(path)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec, with_landed_at: bool = False) -> DataFrame:
    """Read a headed CSV export under the declared schema.

    A field in double quotes may hold commas, line breaks and doubled quotes;
    a backslash is an ordinary character. Surrounding spaces stay. An empty field,
    quoted or not, and a value that does not fit the declared type become NULL,
    and the row stays. A header that names other columns, or in another order,
    fails the read. Exports carry no arrival time unless ``with_landed_at`` is set.

    Since a record can span lines, each file is read by one task. ``path`` may be
    a folder; export large tables as many files.
    """
    schema = spec.schema if with_landed_at else spec.content_schema
    options = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"', "mode": "PERMISSIVE"}
    return spark.read.schema(schema).options(**options).csv(path)


def load(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the four raw tables from a data root, as ``parquet`` or ``csv``."""
    read = {"parquet": read_table, "csv": read_csv_table}[fmt]
    return read(spark, table_path(root, table, fmt), TABLES[table])


def stream_path(path: str) -> str:
    """Path a file stream can watch for a table.

    A landing directory is watched as it is; a single table file is matched
    through a one-file glob, since a file stream needs a directory or glob.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of several tables in one, after ``table_name``; columns that a table lacks are NULL."""
    named = [df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
