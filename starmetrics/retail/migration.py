"""Widen column types in the sales fact table without recreating published views or rewriting existing rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmetrics.functions.dates import month_start_sql
from starmetrics.functions.sql import literal
from starmetrics.plans.view import MetricView
from starmetrics.retail.publishing import SALES_WRAPPER
from starmetrics.retail.star import (
    CALENDAR,
    ORDERS,
    RELATIONS,
    SALES_ENRICHED,
    SALES_FULL_MODEL,
    retail_tables,
)
from starmetrics.scratch import materialize
from starmetrics.sources.tables import WarehouseTables
from starmetrics.sources.views import publish_view
from starmetrics.sources.warehouse import Warehouse

# Orders with ``loaded_at`` at or after this timestamp are written with the wider types.
CUTOVER = datetime(2025, 7, 1)
WIDER_TYPES = {"quantity": "bigint", "revenue": "decimal(26,2)"}


def retail_layer_migration(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    cutover: datetime = CUTOVER,
    types: Mapping[str, str] = WIDER_TYPES,
) -> DataFrame:
    """Publish the sales views over pre-cutover orders, then widen the fact table's types and append the rest.

    Returns the enriched view's totals by month and category, ``before`` and ``after`` the migration. Reruns are
    idempotent: the tables are overwritten first, so an interrupted run cannot cause duplicate orders.
    """
    target = target or Warehouse.scratch(spark)
    tables = retail_tables(spark, data_dir)
    target.require_apart_from(tables.folder)
    orders_df = tables[ORDERS.name]
    pre_cutover_sql = f"loaded_at < {literal(cutover)}"
    dimensions = {name: tables[name] for name in SALES_ENRICHED.lookups} | {
        "dim_dates": tables[CALENDAR.name]
    }
    target.build(dimensions | {ORDERS.name: orders_df.where(pre_cutover_sql)})
    for view in SALES_ENRICHED, SALES_WRAPPER:
        publish_view(WarehouseTables(target, RELATIONS), view, target)
    before_df = materialize(_query_published_sales(target, "before"))

    target.widen(ORDERS.name, types)
    target.append(
        ORDERS.name, orders_df.where(f"NOT {pre_cutover_sql} OR loaded_at IS NULL")
    )
    return before_df.union(_query_published_sales(target, "after"))


def _query_published_sales(target: Warehouse, stage: str) -> DataFrame:
    view = MetricView(SALES_FULL_MODEL, target)
    view = view.with_dimensions(
        stage=literal(stage), month=month_start_sql("order_date")
    )
    return view.query(
        ["order_count", "total_quantity", "total_revenue"],
        ["stage", "month", "product_category"],
    )
