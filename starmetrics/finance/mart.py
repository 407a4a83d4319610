"""Finance data mart: period reports that share a single stored as-of date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, trunc, year, zeroifnull

from starmetrics.finance import reports
from starmetrics.finance.anchored import AnchoredReports
from starmetrics.healthcare.star import CLAIMS, CLAIMS_MODEL, healthcare_tables
from starmetrics.operators.aggregates import union_all
from starmetrics.operators.layouts import align_on_keys, with_variance
from starmetrics.plans import periods
from starmetrics.plans.presentation import metric_catalog
from starmetrics.scratch import materialize
from starmetrics.sources.warehouse import Warehouse

PERIOD_TABLE = "reporting_period"
CATALOG_TABLE = "metric_catalog"
OUTLOOK_TABLE = "facility_outlook"
ANCHOR_DATES = (date(2025, 6, 15), date(2024, 2, 29))


def reporting_period(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write and return the reporting period. ``as_of`` defaults to the latest claim date, never the system date.

    Also use this to change a published mart's as-of date, since its views read the stored row.
    """
    target = target or Warehouse.scratch(spark)
    claims = healthcare_tables(spark, data_dir)[CLAIMS.name]
    return target.store(
        PERIOD_TABLE, periods.reporting_period(claims, "claim_date", as_of)
    )


def publish_mart(
    spark: SparkSession, data_dir: str, target: Warehouse, as_of: date | None = None
) -> None:
    """Write the reporting period and metric catalog, then publish report views that read the stored as-of date."""
    reporting_period(spark, data_dir, target, as_of)
    target.store(CATALOG_TABLE, metric_catalog(spark, CLAIMS_MODEL))
    sql_builder = AnchoredReports(
        healthcare_tables(spark, data_dir).for_views(target),
        target.qualified(PERIOD_TABLE),
    )
    views = {
        "vw_mtd_metrics": sql_builder.month_to_date(
            reports.MTD_MEASURES, ["facility_region"]
        ),
        "vw_facility_mtd": sql_builder.month_to_date(
            reports.MTD_MEASURES, ["facility_id"]
        ),
        "vw_projection_metrics": sql_builder.projection(
            reports.PROJECTED_MEASURES, ["procedure_category"]
        ),
        "vw_facility_projection": sql_builder.projection(
            reports.PROJECTED_MEASURES, ["facility_id"]
        ),
        "vw_variance_metrics": sql_builder.variance(),
        "vw_trend_metrics": sql_builder.trend(),
    }
    for name, query in views.items():
        target.publish(name, query)


def facility_outlook(mart: Warehouse, year_to_date: bool = False) -> DataFrame:
    """Read each facility's month-to-date, projected and budgeted billing for the as-of month from the mart's views."""
    as_of = lit(periods.as_of_date(mart[PERIOD_TABLE])).cast("date")
    variance_df = mart["vw_variance_metrics"].where(
        col("month").between(trunc(as_of, "year"), as_of)
    )
    is_as_of_month = col("month") == trunc(as_of, "month")
    budget_df = variance_df.where(is_as_of_month & col("has_budget"))
    metric_dfs = [
        mart["vw_facility_mtd"]
        .where("span = 'current'")
        .selectExpr("facility_id", "total_billed AS mtd_billed"),
        mart["vw_facility_projection"].select("facility_id", "projected_billed"),
        budget_df.groupBy("facility_id").agg(
            F.sum("budget").cast("decimal(28,2)").alias("month_budget")
        ),
    ]
    if year_to_date:
        # The trend view includes every facility, so restrict it to those with claims in the as-of year.
        trend_df = mart["vw_trend_metrics"].where(year("month") == year(as_of))
        ytd_df = trend_df.groupBy("facility_id").agg(
            max_by("ytd_billed", "month").alias("ytd_billed")
        )
        active_facilities = variance_df.where("has_actual").select(
            col("facility_id").alias("active")
        )
        metric_dfs.append(
            ytd_df.join(active_facilities, expr("facility_id <=> active"), "semi")
        )
    combined_df = align_on_keys(metric_dfs, ["facility_id"])
    amount_cols = [zeroifnull(name).alias(name) for name in combined_df.columns[1:]]
    return combined_df.select("facility_id", as_of.alias("as_of_date"), *amount_cols)


def finance_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the mart for one as-of date, then write and return each facility's outlook for that month."""
    target = target or Warehouse.scratch(spark)
    publish_mart(spark, data_dir, target, as_of)
    outlook_df = with_variance(
        facility_outlook(target),
        "projected_billed",
        "month_budget",
        "projected_variance",
    )
    return target.store(OUTLOOK_TABLE, outlook_df)


def finance_mart_reanchor(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    as_of_dates: Sequence[date] = ANCHOR_DATES,
) -> DataFrame:
    """Publish the mart once, then set each as-of date in turn and return a facility outlook snapshot for each."""
    target = target or Warehouse.scratch(spark)
    publish_mart(spark, data_dir, target)
    snapshots = []
    for as_of in as_of_dates:
        reporting_period(spark, data_dir, target, as_of)
        snapshots.append(materialize(facility_outlook(target, year_to_date=True)))
    return with_variance(union_all(snapshots), "mtd_billed", "month_budget").select(
        "as_of_date",
        "facility_id",
        "mtd_billed",
        "projected_billed",
        "month_budget",
        "variance",
        "ytd_billed",
    )
