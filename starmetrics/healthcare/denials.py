"""Expected denial rates by facility, insurance type and procedure category, for case-mix-adjusted benchmarking."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.sql import literal
from starmetrics.healthcare.star import claims_view
from starmetrics.operators.rates import with_expected_rate
from starmetrics.scratch import materialize

# Fit the facility last so its effect captures only what case mix does not explain.
_FACTORS = ["procedure_category", "insurance_type", "facility_id"]


def expected_denial_rates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Fit denial rates on claim lines before ``cutoff`` and return them with actual denials from that date on."""
    train_filter = f"claim_date < {literal(cutoff)}"
    score_filter = f"claim_date >= {literal(cutoff)}"
    conditions = {
        "training_rows": train_filter,
        "training_denials": f"{train_filter} AND claim_status = 'Denied'",
        "scored_rows": score_filter,
        "denied_rows": f"{score_filter} AND claim_status = 'Denied'",
    }
    measures = {
        name: {"count": 1, "where": condition} for name, condition in conditions.items()
    }
    counts_df = materialize(
        claims_view(spark, data_dir)
        .with_measures(**measures)
        .query(list(measures), by=_FACTORS)
    )
    rates_df = with_expected_rate(
        counts_df, _FACTORS, rows="training_rows", events="training_denials"
    )
    # Round so that floating-point summation order does not change the rates between runs.
    rate = F.round("expected_rate", 9).alias("expected_rate")
    return rates_df.where("scored_rows > 0").select(
        *reversed(_FACTORS), "scored_rows", "denied_rows", rate
    )
