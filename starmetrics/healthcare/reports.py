"""Claims reports, defined as queries against the claims model."""

from pyspark.sql import DataFrame, SparkSession

from starmetrics.healthcare.star import CALENDAR, CLAIMS_MODEL, claims_view
from starmetrics.operators.slicers import Selections, facet_counts
from starmetrics.operators.subtotals import cube_levels
from starmetrics.plans.periods import by_time_grain
from starmetrics.plans.presentation import formatted_report

DEFAULT_SELECTIONS: Selections = {
    "claim_status": ("Denied", "Appealed"),
    "insurance_type": ("Employer", "Individual"),
    "facility_region": "Coastal",
    "procedure_category": (),
}

PERCENTILES = (50, 90, 99)
# KLL sketch size (k). The sketch retains fewer than 3 * k values, with a rank error of about 0.02%.
SKETCH_SIZE = 16_384


def claims_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all claims model measures by year and facility region."""
    return claims_view(spark, data_dir).query(
        CLAIMS_MODEL.measure_names, by=["claim_year", "facility_region"]
    )


def claims_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing and payment metrics by fiscal quarter. Claims outside the calendar form one null group."""
    return claims_view(spark, data_dir).query(
        [
            "total_billed",
            "total_paid",
            "claim_count",
            "unique_patients",
            "payment_rate",
        ],
        by=["fiscal_year", "fiscal_quarter", "quarter_label"],
    )


def payer_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denial and payment rates by year, insurance type and plan."""
    totals = ["claim_count", "denied_claims", "total_billed", "total_paid"]
    rates = ["denial_rate", "payment_rate", "avg_patient_responsibility"]
    return claims_view(spark, data_dir).query(
        totals + rates, by=["claim_year", "insurance_type", "plan_name"]
    )


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim volume, patient counts, billing, and denial and readmission rates by provider."""
    totals = ["claim_count", "unique_patients", "total_billed"]
    rates = [
        "avg_claim_value",
        "revenue_per_patient",
        "denial_rate",
        "readmission_rate",
    ]
    group_cols = ["provider_name", "specialty", "provider_title"]
    return claims_view(spark, data_dir).query(totals + rates, group_cols)


def facility_stay_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length of stay, readmissions, emergency claims and surgical revenue by facility and month."""
    count_measures = [
        "claim_count",
        "inpatient_claims",
        "readmission_count",
        "emergency_claims",
    ]
    return claims_view(spark, data_dir).query(
        [
            *count_measures,
            "total_los_days",
            "surgical_revenue",
            "avg_length_of_stay",
            "readmission_rate",
        ],
        by=["facility_name", "facility_city", "claim_month"],
    )


def procedure_diagnosis_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, allowed and paid amounts by procedure and primary diagnosis."""
    amount_measures = ["total_billed", "total_allowed", "total_paid"]
    return claims_view(spark, data_dir).query(
        [
            *amount_measures,
            "claim_count",
            "unique_providers",
            "avg_claim_value",
            "payment_rate",
        ],
        by=["cpt_code", "procedure_name", "primary_diagnosis_code"],
    )


def claims_request_by_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the model using business synonyms. Output columns use the canonical field names."""
    return claims_view(spark, data_dir).query(
        ["charges", "out of pocket", "denials", "collection rate", "ALOS"],
        by=["payer", "service line"],
    )


def claims_time_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing metrics and distinct counts by day, month, quarter and year."""
    measures = [
        "total_billed",
        "claim_count",
        "unique_patients",
        "unique_providers",
        "revenue_per_patient",
    ]
    return by_time_grain(claims_view(spark, data_dir), "claim_date", measures)


def claims_geography_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claims by facility, state, region and grand total, counting distinct patients at each level."""
    hierarchy = ["facility_region", "facility_state", "facility_name"]
    return claims_view(spark, data_dir).subtotals(
        [
            "total_billed",
            "claim_count",
            "unique_patients",
            "denial_rate",
            "revenue_per_patient",
        ],
        {
            "facility": hierarchy,
            "state": hierarchy[:2],
            "region": hierarchy[:1],
            "total": [],
        },
    )


def claims_demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of claims metrics over gender, ethnicity, insurance type and procedure category."""
    return claims_view(spark, data_dir).subtotals(
        ["total_billed", "claim_count", "unique_patients", "denial_rate"],
        cube_levels(["gender", "ethnicity", "insurance_type", "procedure_category"]),
        label="rolled_up",
    )


def claims_facet_counts(
    spark: SparkSession, data_dir: str, selections: Selections = DEFAULT_SELECTIONS
) -> DataFrame:
    """Count claim rows for each facet value, applying the filters selected on the other facets."""
    view = claims_view(spark, data_dir)
    fields = view.keys(selections)
    return facet_counts(
        view.facts(fields), fields, dict(zip(fields, selections.values()))
    )


def formatted_claims_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five formatted measures with their display names, one row per facility and measure."""
    measures = [
        "total_billed",
        "claim_count",
        "denied_claims",
        "avg_claim_value",
        "denial_rate",
    ]
    report = formatted_report(
        claims_view(spark, data_dir), measures, by=["facility_id"]
    )
    return report.unpivot("facility_id", None, "display_name", "formatted")


def claims_fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiscal calendar with daily claim counts, including days with no claims."""
    view = claims_view(spark, data_dir).where(CALENDAR.covers_sql("claim_date"))
    daily_counts = view.query(["claim_count"], by=["claim_date"]).withColumnRenamed(
        "claim_date", "date_key"
    )
    calendar_df = view.tables[CALENDAR.name].drop("quarter_label")
    return calendar_df.join(daily_counts, "date_key", "left").fillna({"claim_count": 0})


def approx_billed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billed amount percentiles by year and procedure category using bounded-size KLL sketches.

    The sketches store integer cents, so each estimate is an actual amount from its group.
    """
    view = claims_view(spark, data_dir).with_measures(
        amount_count={"count": "billed_amount"},
        cents={
            "expr": f"kll_sketch_agg_bigint(CAST(billed_amount * 100 AS BIGINT), {SKETCH_SIZE})"
        },
    )
    group_cols = ["claim_year", "procedure_category"]
    percentile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS DECIMAL(18, 2)) AS p{percentile}"
        for percentile in PERCENTILES
    ]
    sketches_df = view.query(["amount_count", "cents"], group_cols).where(
        "amount_count > 0"
    )
    return sketches_df.selectExpr(*group_cols, "amount_count", *percentile_exprs)
