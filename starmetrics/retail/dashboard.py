"""Refresh job for the sales and support dashboard, plus standalone queries for its datasets and widgets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from starmetrics.operators.slicers import Selections, selection_filter_sql
from starmetrics.retail import widgets
from starmetrics.retail.star import retail_tables
from starmetrics.retail.widgets import (
    CUSTOMER_TABLE,
    QUARTER_LABEL_SQL,
    SALES_DATASET,
    SUPPORT_DATASET,
    TICKET_DATASET,
    TICKET_TABLE,
)
from starmetrics.sources.warehouse import Warehouse

DEFAULT_SELECTIONS: Selections = {
    "year": 2024,
    "order_status": "Completed",
    "region": ("West", "East"),
}


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    selections: Selections | None = None,
) -> DataFrame:
    """Refresh all three dashboard pages and return the additive widgets, one row per widget and label.

    The three datasets are written first, and each widget is computed from its dataset without rescanning the
    fact tables. Aggregates are written alongside the datasets; the two row-level tables are published as views.
    ``selections`` filter the sales widgets.
    """
    target = target or Warehouse.scratch(spark)
    tables = retail_tables(spark, data_dir)
    datasets = {
        SALES_DATASET.name: SALES_DATASET.with_parts(tables),
        SUPPORT_DATASET.name: SUPPORT_DATASET.with_parts(tables),
        TICKET_DATASET: widgets.ticket_dataset(tables),
    }
    target.build(datasets)

    filter_sql = selection_filter_sql(selections or {})
    all_sales_df = target[SALES_DATASET.name]
    support_df = target[SUPPORT_DATASET.name]
    filtered_sales_df = all_sales_df.where(filter_sql)
    target.build(
        {
            "widget_values": widgets.sales_charts(filtered_sales_df).union(
                widgets.support_charts(support_df)
            ),
            "executive_cards": widgets.executive_cards(filtered_sales_df),
            "year_filter": widgets.year_filter(all_sales_df, selections or {}),
            "rep_matrix": widgets.rep_matrix(filtered_sales_df),
            "region_profile": widgets.region_scatter(filtered_sales_df),
            "support_cards": widgets.support_cards(support_df),
        }
    )
    _publish_rows(
        target,
        "customer_table",
        CUSTOMER_TABLE,
        SALES_DATASET.name,
        f"WHERE {filter_sql}",
    )
    _publish_rows(
        target, "ticket_table", TICKET_TABLE, TICKET_DATASET, "ORDER BY position"
    )
    return target["widget_values"]


def sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven sales measures at the base grain shared by all sales widgets."""
    label_expr = f"{QUARTER_LABEL_SQL} AS quarter_label"
    return _build_sales_dataset(spark, data_dir).selectExpr(
        *SALES_DATASET.by, label_expr, *SALES_DATASET.measures
    )


def support_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket measures by creation time, priority and status."""
    return SUPPORT_DATASET.frame(retail_tables(spark, data_dir))


def ticket_list_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets with their customers, newest first."""
    # The last two sort keys reduce skew by spreading rows with the same position across tasks.
    sort_keys = ["position", "ticket_id", spark_partition_id()]
    return widgets.ticket_dataset(retail_tables(spark, data_dir)).orderBy(*sort_keys)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue, profit, order and margin KPI cards."""
    return widgets.executive_cards(_build_sales_dataset(spark, data_dir))


def year_facet(
    spark: SparkSession, data_dir: str, selections: Selections = DEFAULT_SELECTIONS
) -> DataFrame:
    """Return the year filter options for the given selections."""
    return widgets.year_filter(_build_sales_dataset(spark, data_dir), selections)


def rep_quarter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and margin, grouped and sorted by rep and quarter, with subtotals and a grand total."""
    return widgets.rep_matrix(_build_sales_dataset(spark, data_dir))


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and order value by customer region."""
    return widgets.region_scatter(_build_sales_dataset(spark, data_dir))


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, revenue, order count and margin for each row of the sales dataset."""
    return _build_sales_dataset(spark, data_dir).select(*CUSTOMER_TABLE)


def support_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cards for open tickets, customer satisfaction and resolution hours."""
    return widgets.support_cards(
        SUPPORT_DATASET.with_parts(retail_tables(spark, data_dir))
    )


def _publish_rows(
    target: Warehouse, view_name: str, columns: Sequence[str], dataset: str, clause: str
) -> None:
    target.publish(
        view_name,
        f"SELECT {', '.join(columns)} FROM {target.qualified(dataset)} {clause}",
    )


def _build_sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return SALES_DATASET.with_parts(retail_tables(spark, data_dir))
