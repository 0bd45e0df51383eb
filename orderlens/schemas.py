"""Declared schemas of the four raw tables and their cleaning rules.

Every table lands with the columns of the shop's CSV exports plus
``landed_at``, the arrival time of the row. Dates arrive as raw text and are
parsed during cleaning. Money arrives as double with two decimals and is
handled as exact decimals inside computations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LANDED_AT = "landed_at"


@dataclass(frozen=True)
class TableSpec:
    """Name, content columns and cleaning rules of one raw table."""

    name: str
    schema: T.StructType
    required: tuple[str, ...]
    date_columns: tuple[str, ...] = ()
    id_column: str | None = None

    @property
    def content_columns(self) -> list[str]:
        """Columns of the export, without the arrival time."""
        return [f.name for f in self.schema.fields if f.name != LANDED_AT]

    @property
    def content_schema(self) -> T.StructType:
        return T.StructType([f for f in self.schema.fields if f.name != LANDED_AT])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    cols = [T.StructField(n, t, True) for n, t in fields]
    cols.append(T.StructField(LANDED_AT, T.TimestampType(), True))
    return T.StructType(cols)


CUSTOMERS = TableSpec(
    name="customers",
    schema=_schema(
        ("customer_id", T.StringType()),
        ("signup_date", T.StringType()),
        ("country", T.StringType()),
        ("customer_tier", T.StringType()),
        ("email", T.StringType()),
    ),
    required=("customer_id",),
    date_columns=("signup_date",),
    id_column="customer_id",
)

ORDERS = TableSpec(
    name="shop_orders",
    schema=_schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_date", T.StringType()),
        ("status", T.StringType()),
        ("total_amount", T.DoubleType()),
        ("discount_pct", T.DoubleType()),
    ),
    required=("order_id", "customer_id"),
    date_columns=("order_date",),
    id_column="order_id",
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    schema=_schema(
        ("item_id", T.StringType()),
        ("order_id", T.StringType()),
        ("product_id", T.StringType()),
        ("quantity", T.IntegerType()),
        ("unit_price", T.DoubleType()),
        ("category", T.StringType()),
    ),
    required=("order_id",),
    id_column="item_id",
)

RETURNS = TableSpec(
    name="order_returns",
    schema=_schema(
        ("return_id", T.StringType()),
        ("order_id", T.StringType()),
        ("return_date", T.StringType()),
        ("reason", T.StringType()),
        ("refund_amount", T.DoubleType()),
    ),
    required=("order_id",),
    date_columns=("return_date",),
    id_column="return_id",
)

TABLES: dict[str, TableSpec] = {t.name: t for t in (CUSTOMERS, ORDERS, ORDER_ITEMS, RETURNS)}
