"""Sales reports built as queries against the sales models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr

from starmetrics.functions.dates import month_start_sql
from starmetrics.functions.numbers import ratio
from starmetrics.operators.aggregates import merge_partials
from starmetrics.operators.layouts import cross_tab, align_on_keys, with_variance
from starmetrics.operators.lookups import is_broadcastable, lookup
from starmetrics.operators.ranking import top_n_per_group, with_global_rank
from starmetrics.operators.slicers import Selections
from starmetrics.plans.model import get_base_aggregates
from starmetrics.plans.view import MetricView
from starmetrics.retail.star import (
    CALENDAR,
    CUSTOMERS,
    KEYED_MODEL,
    KEYED_SALES,
    REPS,
    SALES_FULL_MODEL,
    SALES_MODEL,
    SUPPORT_MODEL,
    retail_tables,
)
from starmetrics.scratch import materialize
from starmetrics.sources.tables import Tables

DEFAULT_SELECTIONS: Selections = {
    "year": 2025,
    "territory": ("West", "Central"),
    "customer_segment": ("Corporate", "Midsize"),
    "order_status": (),
}


def sales_view(spark: SparkSession, data_dir: str) -> MetricView:
    """Return the full sales model bound to the tables in ``data_dir``."""
    return MetricView(SALES_FULL_MODEL, retail_tables(spark, data_dir))


def _sales_view_without_customers(tables: Tables) -> MetricView:
    """Return the sales view without the customer join, so orders with no matching customer are included."""
    columns = ["customer_id", "order_date", "year", "order_status", "product_category"]
    orders_view = KEYED_SALES.without(CUSTOMERS.name).narrowed(
        [*columns, "quantity", "revenue", "cost", "profit"]
    )
    return MetricView(KEYED_MODEL, {orders_view.name: orders_view.frame(tables)})


def _query_coarse_sales(
    tables: Tables, measures: Sequence[str], by: Sequence[str] = (), **dimensions: str
) -> DataFrame:
    """Query at a coarse grain. If customers cannot be broadcast, pre-aggregate by customer to shrink the shuffle."""
    customers_df = tables[CUSTOMERS.name].select("customer_id")
    if is_broadcastable(customers_df):
        return (
            MetricView(SALES_FULL_MODEL, tables)
            .with_dimensions(**dimensions)
            .query(measures, by)
        )
    resolved_measures = KEYED_MODEL.measures_named(measures)
    view = _sales_view_without_customers(tables).with_dimensions(**dimensions)
    partials_df = view.aggregate(
        get_base_aggregates(resolved_measures), [*by, "customer_id"]
    )
    totals_df = merge_partials(
        [partials_df.join(customers_df, "customer_id", "semi")],
        by,
        get_base_aggregates(resolved_measures),
    )
    return totals_df.select(*by, *[measure.column() for measure in resolved_measures])


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures on the unjoined sales fact table, by customer and order status."""
    view = MetricView(SALES_MODEL, retail_tables(spark, data_dir))
    return view.query(SALES_MODEL.measure_names, by=["customer_id", "order_status"])


def sales_metrics_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all measures on the enriched sales view, by calendar, customer and product attributes."""
    by = ["year", "month_name", "day_of_week", "state", "product_category"]
    return sales_view(spark, data_dir).query(SALES_FULL_MODEL.measure_names, by)


def sales_grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grand totals for all sales measures."""
    return _query_coarse_sales(
        retail_tables(spark, data_dir), SALES_FULL_MODEL.measure_names
    )


def category_revenue_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit margin by product category."""
    return _query_coarse_sales(
        retail_tables(spark, data_dir),
        ["total_revenue", "profit_margin"],
        ["product_category"],
    )


def sales_daily_category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit margin by day and product category."""
    by = ["order_date", "product_category"]
    return sales_view(spark, data_dir).query(["total_revenue", "profit_margin"], by)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue in chronological order."""
    tables = retail_tables(spark, data_dir)
    return _query_coarse_sales(
        tables, ["total_revenue"], ["month"], month=month_start_sql("order_date")
    ).orderBy("month")


def sliced_sales_metrics(
    spark: SparkSession, data_dir: str, selections: Selections = DEFAULT_SELECTIONS
) -> DataFrame:
    """Return revenue, order count and margin by product category for orders matching ``selections``."""
    view = sales_view(spark, data_dir).slice(selections)
    return view.query(
        ["total_revenue", "order_count", "profit_margin"], by=["product_category"]
    )


def rep_revenue_ranking(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Rank reps by revenue for the given year. Ties share the same rank."""
    revenue_df = (
        sales_view(spark, data_dir)
        .slice({"year": year})
        .query(["total_revenue"], by=["rep_name"])
    )
    return with_global_rank(materialize(revenue_df), {"total_revenue": "desc"}).orderBy(
        "position"
    )


def rep_quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales to one row per rep, with revenue and margin columns for each calendar quarter."""
    years = range(CALENDAR.first_day.year, CALENDAR.last_day.year + 1)
    quarter_labels = {
        year * 10 + quarter: f"{year}_q{quarter}"
        for year in years
        for quarter in (1, 2, 3, 4)
    }
    quarterly_df = (
        sales_view(spark, data_dir)
        .with_dimensions(period="year * 10 + quarter")
        .query(["total_revenue", "profit_margin"], by=["rep_name", "period"])
        .withColumnsRenamed({"total_revenue": "revenue", "profit_margin": "margin"})
    )
    return cross_tab(
        quarterly_df, ["rep_name"], "period", quarter_labels, ["revenue", "margin"]
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retail calendar with daily order counts, including days with no orders."""
    tables = retail_tables(spark, data_dir)
    view = MetricView(SALES_MODEL, tables).where(CALENDAR.covers_sql("order_date"))
    daily_counts_df = view.query(["order_count"], by=["order_date"]).withColumnRenamed(
        "order_date", "date_key"
    )
    return (
        tables[CALENDAR.name]
        .join(daily_counts_df, "date_key", "left")
        .fillna({"order_count": 0})
    )


def top_customers_by_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` customers by revenue in each year and region, with their revenue share.

    Covers the same orders as the enriched view, but pre-aggregates them before the customer join to
    avoid skew: even a customer with a large share of all orders contributes only one row per year.
    """
    tables = retail_tables(spark, data_dir)
    customer_totals_df = _sales_view_without_customers(tables).query(
        ["total_revenue"], by=["customer_id", "year"]
    )
    customers_df = tables[CUSTOMERS.name].select(
        "customer_id", "customer_name", "region"
    )
    revenue_df = materialize(customer_totals_df.join(customers_df, "customer_id"))

    group_keys = ["year", "region"]
    top_customers_df = top_n_per_group(
        revenue_df, group_keys, {"total_revenue": "desc", "customer_id": "asc"}, count
    )
    market_totals_df = revenue_df.groupBy(*group_keys).agg(
        F.sum("total_revenue").alias("market_revenue")
    )
    revenue_share = ratio(col("total_revenue"), col("market_revenue")).alias(
        "revenue_share"
    )
    return lookup(
        top_customers_df, market_totals_df, group_keys, match_nulls=True
    ).select(
        *group_keys,
        "position",
        "customer_id",
        "customer_name",
        "total_revenue",
        revenue_share,
    )


def rep_quota_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's yearly completed revenue to quota, including reps with no sales and unmatched rep IDs."""
    tables = retail_tables(spark, data_dir)
    view = (
        MetricView(SALES_MODEL, tables)
        .where("order_date IS NOT NULL")
        .with_dimensions(year="year(order_date)")
    )
    revenue_df = materialize(view.query(["revenue_completed"], by=["rep_id", "year"]))
    years = revenue_df.agg(collect_set("year")).scalar()
    quotas_df = tables[REPS.name].select(
        "rep_id", explode(years).alias("year"), "annual_quota"
    )

    completed_revenue = expr("nvl(revenue_completed, 0BD)")
    aligned_df = align_on_keys([revenue_df, quotas_df], ["rep_id", "year"]).withColumn(
        "revenue_completed", completed_revenue
    )
    variance_df = with_variance(aligned_df, "revenue_completed", "annual_quota")
    return variance_df.withColumn(
        "attainment", ratio(completed_revenue, col("annual_quota"))
    )


def customer_sales_and_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and support measures for every customer, aggregating each fact table before joining."""
    tables = retail_tables(spark, data_dir)
    by = ["customer_id"]
    sales_df = MetricView(SALES_MODEL, tables).query(
        ["order_count", "total_revenue", "profit_margin"], by
    )
    support_df = MetricView(SUPPORT_MODEL, tables).query(
        ["ticket_count", "open_tickets", "avg_csat"], by
    )
    customers_df = tables[CUSTOMERS.name].selectExpr(
        "customer_id", "customer_name", "segment AS customer_segment"
    )
    joined_df = customers_df.join(sales_df, by, "left").join(support_df, by, "left")
    return joined_df.fillna(0, ["order_count", "ticket_count", "open_tickets"])
