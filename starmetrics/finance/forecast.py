"""Twelve-month billing forecast by procedure category."""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, lit, when, zeroifnull

from starmetrics.functions.dates import month_diff_sql
from starmetrics.functions.sql import literal
from starmetrics.healthcare.star import claims_view
from starmetrics.operators.forecasting import seasonal_forecast
from starmetrics.operators.layouts import align_on_keys
from starmetrics.scratch import materialize

BASELINE_MONTHS = 36


def monthly_billed_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast monthly billing for ``year`` from all earlier claims and return it alongside actuals.

    The baseline for evaluating the forecast is the monthly mean of the previous three years.
    Returns twelve rows for every category with a claim before ``year``. If the history starts mid-month,
    that partial month is scaled up to a full month based on the days covered.
    """
    claims = claims_view(spark, data_dir).where(
        f"claim_date <= {literal(date(year, 12, 31))}"
    )
    (min_date,) = (
        claims.with_measures(earliest={"min": "claim_date"}).query(["earliest"]).first()
    )
    start_date = (
        min_date if min_date and min_date.year < year else date(year - 1, 12, 1)
    )
    start_month = start_date.replace(day=1)
    history_months = 12 * (year - start_date.year) - start_date.month + 1
    days_in_month = monthrange(start_date.year, start_date.month)[1]
    scale_factor = when(
        col("step") == 0, days_in_month / (days_in_month - start_date.day + 1)
    ).otherwise(1.0)

    group_keys = ["procedure_category", "step"]
    monthly_df = materialize(
        claims.with_dimensions(step=month_diff_sql(literal(start_month), "claim_date"))
        .query(["total_billed", "claim_rows"], group_keys)
        .withColumnsRenamed({"total_billed": "amount", "claim_rows": "rows"})
    )
    history_df = monthly_df.where(f"step < {history_months}")
    scaled_history_df = history_df.withColumns(
        {name: col(name) * scale_factor for name in ("amount", "rows")}
    )
    forecast_df = seasonal_forecast(
        scaled_history_df, ["procedure_category"], history_months, horizon=12
    )
    baseline_sum_sql = (
        f"sum(amount) FILTER (WHERE step >= {history_months - BASELINE_MONTHS})"
    )
    actual_df = monthly_df.where(f"step >= {history_months}").select(
        *group_keys, "amount"
    )
    baseline_df = (
        history_df.groupBy("procedure_category")
        .agg(
            expr(
                f"nvl(CAST({baseline_sum_sql} AS DOUBLE), 0) / {BASELINE_MONTHS} AS baseline"
            )
        )
        .withColumn(
            "step", expr(f"explode(sequence({history_months}, {history_months + 11}))")
        )
    )
    return (
        align_on_keys([baseline_df, actual_df, forecast_df], group_keys)
        .where("baseline IS NOT NULL")
        .select(
            "procedure_category",
            add_months(lit(start_month), "step").alias("month"),
            zeroifnull("amount").alias("actual_billed"),
            col("baseline").alias("baseline_billed"),
            F.round(zeroifnull("forecast"), 2).alias("forecast_billed"),
        )
    )
