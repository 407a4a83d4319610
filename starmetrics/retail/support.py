"""Cleaning and reporting for the raw support ticket exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, expr, get, lower, size, split, when

from starmetrics.functions.dates import strict_timestamp_sql, month_start_sql
from starmetrics.functions.text import canonical_spelling, trim_to_null
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.view import MetricView
from starmetrics.retail.star import SUPPORT_MODEL, TICKETS, retail_tables

PRIORITIES = ("Low", "Medium", "High", "Critical")
# Delimiters between the product area and the issue in a ticket description.
SEPARATORS = (" - ", " -- ", ": ")

CREATED_MONTH_SQL = month_start_sql(strict_timestamp_sql("created_at"))


def clean_tickets(tickets_df: DataFrame) -> DataFrame:
    """Parse timestamps, normalize priorities and split descriptions into ``area`` and ``issue``.

    Unparseable values become null; malformed rows are not dropped and do not fail the job.
    """
    description_parts = split("issue_description", "|".join(SEPARATORS), limit=2)
    area = when(size("_pieces") == 2, lower(trim_to_null(get("_pieces", 0))))
    return tickets_df.withColumn("_pieces", description_parts).select(
        "ticket_id",
        "customer_id",
        *[
            expr(strict_timestamp_sql(name)).alias(name)
            for name in ("created_at", "resolved_at")
        ],
        canonical_spelling(col("priority"), PRIORITIES).alias("priority"),
        "status",
        area.alias("area"),
        trim_to_null(element_at("_pieces", -1)).alias("issue"),
        "resolution_hours",
        "csat_score",
    )


def ticket_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all rows of the raw ticket exports."""
    return clean_tickets(retail_tables(spark, data_dir)[TICKETS.name])


def support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket measures by the raw, unnormalized priority and status."""
    view = MetricView(SUPPORT_MODEL, retail_tables(spark, data_dir))
    return view.query(SUPPORT_MODEL.measure_names, by=["priority", "status"])


def support_monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket measures by creation month, grouping unparseable timestamps under a null month."""
    view = MetricView(SUPPORT_MODEL, retail_tables(spark, data_dir)).with_dimensions(
        month=CREATED_MONTH_SQL
    )
    return view.query(SUPPORT_MODEL.measure_names, by=["month"])


def cleaned_support_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures over cleaned tickets by normalized priority and product area."""
    model = extend_model(SUPPORT_MODEL, dimensions=[{"name": "area"}])
    view = MetricView(model, {TICKETS.name: ticket_cleanup(spark, data_dir)})
    return view.query(model.measure_names, by=["priority", "area"])
