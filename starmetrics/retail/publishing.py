"""Serving layer for BI tools: views for live queries and a summary table for imports."""

from pyspark.sql import DataFrame, SparkSession

from starmetrics.plans.summaries import Summary
from starmetrics.retail.star import (
    SALES_ENRICHED,
    SALES_FULL_MODEL,
    SUPPORT_DETAIL,
    retail_tables,
)
from starmetrics.sources.views import publish_view
from starmetrics.sources.warehouse import Warehouse

_ADDITIVE_MEASURES = ("total_revenue", "total_profit", "order_count")
SALES_WRAPPER = Summary(
    "vw_sales_measures",
    SALES_FULL_MODEL,
    _ADDITIVE_MEASURES,
    by=("order_date", "order_status", "product_category", "rep_name"),
)
SALES_SUMMARY = Summary(
    "sales_summary",
    SALES_FULL_MODEL,
    _ADDITIVE_MEASURES,
    by=("order_date", "product_category", "rep_name"),
)


def sales_enriched_view(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish ``vw_sales_enriched``: each order with its product, rep, customer and calendar attributes."""
    return publish_view(retail_tables(spark, data_dir), SALES_ENRICHED, target)


def support_detail_view(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish ``vw_support_detail``: each ticket that has a matching customer, with the customer's name."""
    return publish_view(retail_tables(spark, data_dir), SUPPORT_DETAIL, target)


def sales_wrapper_view(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Publish ``vw_sales_measures``: additive sales measures as plain columns, for live BI queries."""
    return publish_view(retail_tables(spark, data_dir), SALES_WRAPPER, target)


def sales_summary_snapshot(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Fully refresh the ``sales_summary`` table from all orders and return it."""
    target = target or Warehouse.scratch(spark)
    return target.store(
        SALES_SUMMARY.name, SALES_SUMMARY.with_parts(retail_tables(spark, data_dir))
    )
