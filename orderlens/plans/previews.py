"""Twenty rows of every stage of the batch job, for reading the data before and after cleaning."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators import cleaning, customers, enrich, returns, revenue
from orderlens.plans.job import store_cleaned
from orderlens.plans.shop import Shop, emit
from orderlens.schemas import TABLES
from orderlens.session import stored, task_settings, work_dir

PREVIEW_ROWS = 20


def stages(shop: Shop) -> dict[str, DataFrame]:
    """All tables from raw input to reports, in the order in which the job makes them."""
    raw = {
        "customers": shop.raw_customers,
        "order_items": shop.raw_items,
        "shop_orders": shop.raw_orders,
        "order_returns": shop.raw_returns,
    }
    spend = customers.customer_lifetime_spend(shop.customers, customers.lifetime_net_spend(shop.net_orders))
    totals = revenue.category_month_totals(revenue.category_month_revenue(shop.order_lines))
    return {
        **{name: df.select(TABLES[name].content_columns) for name, df in raw.items()},
        "rejected_orders": cleaning.rejected_orders(shop.raw_orders),
        "clean_customers": shop.customers,
        "clean_order_items": shop.items,
        "clean_orders": shop.orders,
        "clean_returns": shop.returns,
        "negative_amount_flag": enrich.with_negative_flag(shop.orders),
        "orders_with_customers": shop.enriched_orders,
        "orders_customers_items": enrich.orders_customers_items(shop.enriched_orders, shop.items),
        "orphan_items": enrich.orphan_items(shop.items, shop.orders),
        "order_net_amount": shop.net_orders,
        "spend_rank_by_country": customers.spend_rank_by_country(spend),
        "rolling_7d_order_count": customers.rolling_order_count(shop.orders),
        "revenue_share": revenue.revenue_share(totals),
        "orders_per_return_by_category": returns.orders_per_return_by_category(shop.order_lines, shop.return_lines),
        "return_rate_per_tier": returns.return_rate_per_tier(shop.enriched_orders, shop.returns_customers),
        "returns_with_refund_total": shop.refund_rows,
        "refunds_with_net": shop.refund_net,
        "refund_exceeds_net": returns.refund_exceeds_net(shop.refund_net),
    }


def as_records(rows: DataFrame) -> DataFrame:
    """Each row as one JSON object, NULL columns included."""
    return emit(rows).select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))


def preview(tables: dict[str, DataFrame], n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` rows of each table, numbered from 1, or all if it has fewer.

    Each task stops at ``n`` rows, so nothing is sorted to choose them. All tables are
    parts of one query, in which Spark runs a shuffle that several of them need once.
    """
    parts = [as_records(df.limit(n)).select(F.lit(name).alias("dataset"), "record") for name, df in tables.items()]
    number = F.row_number().over(Window.partitionBy("dataset").orderBy("record"))
    return reduce(DataFrame.unionAll, parts).select("dataset", number.alias("row_no"), "record")


def stage_previews(spark: SparkSession, root: str) -> DataFrame:
    """Previews of all stages over a data root; each raw table is cleaned once and stored."""
    shop = Shop(spark, root)
    with task_settings(spark, shop.tasks):
        store_cleaned(shop, work_dir(spark, "previews"))
        # Four stages start from the returns with their customers, two of them from those with the order's net.
        shared = [rows.persist(StorageLevel.MEMORY_AND_DISK) for rows in (shop.returns_customers, shop.refund_net)]
        try:
            return stored(preview(stages(shop)), "preview-rows", shop.tasks)
        finally:
            for rows in shared:
                rows.unpersist()
