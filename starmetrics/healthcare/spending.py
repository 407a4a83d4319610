"""Bucket patients into spend bands, using the total billed measure as both a filter and a dimension."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, stddev_samp

from starmetrics.functions.keys import first_match
from starmetrics.functions.numbers import ratio, round_to_cents
from starmetrics.healthcare.star import CLAIMS_MODEL, PATIENTS, healthcare_tables
from starmetrics.operators.lookups import lookup
from starmetrics.operators.medians import exact_median
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.view import MetricView
from starmetrics.scratch import materialize

# Inclusive lower bound of the annual billed amount for each band.
SPEND_BAND_BOUNDS = (0, 1_000, 10_000, 100_000)


def patient_spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient spend band's billed share, exact median and standard deviation by year and insurance type.

    Only patients with a positive annual billed amount are included. Claims are aggregated before the patient
    join to avoid skew: a record shared by many patients contributes only one row per year to that join.
    """
    tables = healthcare_tables(spark, data_dir)
    view = MetricView(
        extend_model(CLAIMS_MODEL, [{"name": "patient_id"}]), tables
    ).where("patient_id IS NOT NULL")
    spend = col("total_billed")
    annual_totals = view.query(["total_billed"], ["patient_id", "claim_year"]).where(
        spend > 0
    )
    enriched_df = annual_totals.join(
        tables[PATIENTS.name].select("patient_id", "insurance_type"),
        "patient_id",
        "left",
    )
    band = first_match(
        [
            (spend >= lower_bound, lower_bound)
            for lower_bound in reversed(SPEND_BAND_BOUNDS)
        ],
        None,
    )
    spend_df = materialize(
        enriched_df.select(
            "claim_year", "insurance_type", band.alias("band_from"), spend
        )
    )

    group_cols = spend_df.columns[:3]
    medians = materialize(
        exact_median(spend_df, group_cols, "total_billed", "median_billed")
    )
    # Deviations from the median are exact and small, which avoids floating-point precision loss in the stddev.
    deviation = spend - round_to_cents(col("median_billed"), 28)
    band_stats = (
        lookup(spend_df, medians, group_cols, match_nulls=True)
        .groupBy(medians.columns)
        .agg(count("*"), F.sum(spend), stddev_samp(deviation))
        .toDF(*medians.columns, "patients", "total_billed", "stddev_billed")
    )
    billed_share = ratio(
        spend, F.sum(spend).over(Window.partitionBy(group_cols[:2]))
    ).alias("billed_share")
    return band_stats.select(
        *group_cols,
        "patients",
        "total_billed",
        billed_share,
        "median_billed",
        "stddev_billed",
    )
