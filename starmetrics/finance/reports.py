"""Finance reports: month-to-date metrics, budget variance and billing trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from starmetrics.functions.numbers import ratio, round_to_cents
from starmetrics.healthcare.star import BUDGET, CALENDAR, CLAIMS, claims_view
from starmetrics.operators.layouts import align_on_keys, with_variance
from starmetrics.plans import periods
from starmetrics.plans.presentation import catalog_values
from starmetrics.plans.view import MetricView

DATE_ROLES = {
    "admit": "claim_date",
    "discharge": "discharge_date",
    "posting": "posting_date",
}

_HEADLINE_MEASURES = ["total_billed", "total_paid", "claim_count", "unique_patients"]
MTD_MEASURES = [*_HEADLINE_MEASURES, "denial_rate"]
PROJECTED_MEASURES = {
    "billed": "total_billed",
    "allowed": "total_allowed",
    "paid": "total_paid",
}


def aggregate_monthly_budget(budget_df: DataFrame) -> DataFrame:
    """Sum budget lines by month, facility and procedure category."""
    month = trunc("budget_month", "month").alias("month")
    return budget_df.groupBy(month, "facility_id", "procedure_category").agg(
        F.sum("budget_amount").alias("budget")
    )


def mtd_metrics(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare month-to-date claims measures by region with the same days of the prior month and prior year."""
    view = claims_view(spark, data_dir)
    return periods.month_to_date(
        view,
        "claim_date",
        as_of or _get_latest_claim_date(view),
        MTD_MEASURES,
        ["facility_region"],
    )


def projection_metrics(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Project month-end amounts by procedure category from the month-to-date run rate."""
    view = claims_view(spark, data_dir)
    return periods.run_rate(
        view,
        "claim_date",
        as_of or _get_latest_claim_date(view),
        PROJECTED_MEASURES,
        ["procedure_category"],
    )


def variance_metrics(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare billing with budget by month, facility and category, keeping unmatched groups from both sides."""
    group_keys = ["month", "facility_id", "procedure_category"]
    view = _filter_as_of(claims_view(spark, data_dir), as_of).with_dimensions(
        month="claim_month"
    )
    actual_df = view.query(["total_billed"], group_keys).withColumnRenamed(
        "total_billed", "actual"
    )
    combined_df = align_on_keys(
        [actual_df, aggregate_monthly_budget(view.tables[BUDGET.name])], group_keys
    )
    variance_df = with_variance(combined_df, "actual", "budget")
    return variance_df.withColumn(
        "variance_ratio", ratio(col("variance"), col("budget"))
    )


def trend_metrics(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute gap-filled monthly billing by facility, with period changes, three-month moving average and YTD total."""
    view = _filter_as_of(claims_view(spark, data_dir), as_of)
    trend_df = periods.monthly_trend(
        view, "claim_date", "total_billed", ["facility_id"]
    )
    return trend_df.withColumnRenamed("year_to_date", "ytd_billed")


def fiscal_ytd_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fiscal year-to-date billing, claim counts and patient counts by insurance type and month."""
    column_mapping = {
        "total_billed": "ytd_billed",
        "claim_count": "ytd_claims",
        "unique_patients": "ytd_patients",
        "revenue_per_patient": "ytd_revenue_per_patient",
    }
    ytd_df = periods.fiscal_year_to_date(
        claims_view(spark, data_dir),
        "claim_date",
        list(column_mapping),
        ["insurance_type"],
        CALENDAR.fiscal_start_month,
    )
    return ytd_df.withColumn(
        "total_billed", round_to_cents(col("total_billed"), 38)
    ).withColumnsRenamed(column_mapping)


def rolling_year_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct patient counts and revenue per patient by facility over the trailing twelve months."""
    measures = ["unique_patients", "total_billed", "revenue_per_patient"]
    return periods.trailing_months(
        claims_view(spark, data_dir), "claim_date", measures, ["facility_id"]
    )


def date_role_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's headline measures by admission month, discharge month and posting month."""
    return periods.by_date_role(
        claims_view(spark, data_dir), DATE_ROLES, _HEADLINE_MEASURES, ["facility_id"]
    )


def metric_catalog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metric values by facility in long format, enriched with metric catalog metadata."""
    measures = [*_HEADLINE_MEASURES, "payment_rate"]
    return catalog_values(
        claims_view(spark, data_dir), measures, by=["claim_month", "facility_id"]
    )


def _get_latest_claim_date(view: MetricView) -> date | None:
    return periods.as_of_date(
        periods.reporting_period(view.tables[CLAIMS.name], "claim_date")
    )


def _filter_as_of(view: MetricView, as_of: date | None) -> MetricView:
    """Filter out claims dated after ``as_of``, keeping claims with a null date."""
    return (
        view.where(f"claim_date IS NULL OR claim_date <= DATE '{as_of}'")
        if as_of
        else view
    )
