"""Billing completion factors by service month, accounting for late-posted claims."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from starmetrics.functions.dates import month_diff_sql
from starmetrics.functions.numbers import ratio
from starmetrics.functions.sql import literal
from starmetrics.healthcare.star import claims_view
from starmetrics.operators.lookups import lookup
from starmetrics.plans.view import MetricView
from starmetrics.scratch import materialize


def aggregate_by_posting_lag(claims: MetricView) -> DataFrame:
    """Aggregate claim line counts and billed amounts by service month and posting lag in months."""
    dated_claims = claims.where("claim_date IS NOT NULL")
    claims_with_lag = dated_claims.with_dimensions(
        lag_months=month_diff_sql("claim_date", "posting_date")
    )
    return claims_with_lag.query(
        ["claim_rows", "total_billed"], by=["claim_month", "lag_months"]
    ).selectExpr(
        "claim_month",
        "lag_months",
        "claim_rows AS posted_rows",
        "zeroifnull(total_billed) AS posted_billed",
    )


def posting_lag_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative billed amount and completion factor by service month and posting lag."""
    window = Window.partitionBy("claim_month")
    running_total = F.sum("posted_billed").over(window.orderBy("lag_months"))
    return aggregate_by_posting_lag(claims_view(spark, data_dir)).withColumns(
        {
            "cumulative_billed": running_total,
            "completion": ratio(running_total, F.sum("posted_billed").over(window)),
        }
    )


def final_billed_estimate(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    maturity_days: int = 365,
) -> DataFrame:
    """Estimate each service month's final billed amount, including claims not yet posted.

    Includes all postings through ``as_of``, which defaults to the latest posting date. A month that started at
    least ``maturity_days`` days earlier is treated as complete. Immature months use the completion factor of the
    mature months at the same age in days. The estimate is null if no factor is available or the month has not started.
    """
    dated_claims = claims_view(spark, data_dir).where("claim_date IS NOT NULL")
    daily_df = materialize(
        dated_claims.query(["total_billed"], by=["claim_month", "posting_date"])
    )
    as_of = as_of or daily_df.agg(F.max("posting_date")).first()[0] or date.max
    posted_df = daily_df.where(f"posting_date <= {literal(as_of)}").selectExpr(
        "claim_month",
        f"datediff({literal(as_of)}, claim_month) AS age_days",
        "datediff(posting_date, claim_month) AS lag_days",
        "zeroifnull(total_billed) AS billed",
    )
    # Derive completion factors by evaluating each mature month at the age of every immature month.
    immature_ages = [
        age for age in range(maturity_days) if (as_of - timedelta(age)).day == 1
    ]
    factors_df = (
        posted_df.where(col("age_days") >= maturity_days)
        .withColumn("age_days", expr(f"explode({literal(immature_ages)})"))
        .groupBy("age_days")
        .agg(
            ratio(
                F.sum(expr("if(lag_days <= age_days, billed, 0)")), F.sum("billed")
            ).alias("share")
        )
    )
    monthly_df = posted_df.groupBy("claim_month", "age_days").agg(
        F.sum("billed").alias("posted_billed")
    )
    completion = when(
        (col("age_days") >= maturity_days) | (col("share") > 1), 1.0
    ).otherwise(col("share"))
    return lookup(
        monthly_df, factors_df.where("share > 0"), ["age_days"], "left"
    ).select(
        *monthly_df.columns,
        completion.alias("expected_completion"),
        ratio(col("posted_billed"), completion).alias("estimated_billed"),
    )
