"""Roll up claims from materialized summaries and audit overcounting caused by summing distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmetrics.functions.numbers import ratio
from starmetrics.healthcare.star import LEDGER_MODEL, claims_view, healthcare_tables
from starmetrics.operators.aggregates import Aggregate, aggregate
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.summaries import Summary
from starmetrics.plans.view import MetricView
from starmetrics.sources.warehouse import Warehouse

PAYMENT_SUMMARY = Summary(
    "claims_payment_summary",
    LEDGER_MODEL,
    measures=("total_billed", "total_paid"),
    by=("claim_year", "claim_month", "facility_id", "insurance_type", "claim_status"),
)
PATIENT_SKETCHES = Summary(
    "claims_patient_sketches",
    extend_model(
        LEDGER_MODEL,
        measures=[{"name": "approx_patients", "approx_distinct": "patient_id"}],
    ),
    measures=("claim_rows", "approx_patients"),
    by=("claim_year", "claim_month", "facility_region", "facility_id"),
)


def stored_summary_rollup(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Materialize a monthly billing and payment summary, then roll it up by year and insurance type."""
    view = _materialize_summary_view(
        PAYMENT_SUMMARY, spark, data_dir, target
    ).with_measures(
        summary_rows={"count": 1}, mean_summary_billed={"mean": "total_billed"}
    )
    measures = [
        "summary_rows",
        "total_billed",
        "total_paid",
        "mean_summary_billed",
        "payment_rate",
    ]
    return view.query(measures, by=["claim_year", "insurance_type"])


def approx_unique_patients_rollup(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Materialize patient sketches by month and facility, then estimate distinct patients by year and region."""
    grouping_sets = {
        "year_region": ["claim_year", "facility_region"],
        "year": ["claim_year"],
        "region": ["facility_region"],
        "total": [],
    }
    return _materialize_summary_view(
        PATIENT_SKETCHES, spark, data_dir, target
    ).subtotals(PATIENT_SKETCHES.measures, grouping_sets)


def distinct_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact distinct counts by year and region with the sums of finer-grained distinct counts."""
    group_cols = ["claim_year", "facility_region"]
    measures = ["claim_count", "unique_patients"]
    grouping_sets = {
        "group": group_cols,
        "cell": [*group_cols, "claim_month", "facility_id", "claim_status"],
    }
    aggregates = [
        Aggregate(prefix + measure, "sum", measure, f"level = '{level}'")
        for measure in measures
        for prefix, level in (("", "group"), ("summed_", "cell"))
    ]
    audit_df = aggregate(
        claims_view(spark, data_dir).subtotals(measures, grouping_sets),
        group_cols,
        aggregates,
    )
    overcount_ratio = ratio(col("summed_unique_patients"), col("unique_patients"))
    return audit_df.withColumn("patient_overcount", overcount_ratio)


def _materialize_summary_view(
    summary: Summary, spark: SparkSession, data_dir: str, target: Warehouse | None
) -> MetricView:
    target = target or Warehouse.scratch(spark)
    return summary.view(
        target.store(
            summary.name, summary.with_parts(healthcare_tables(spark, data_dir))
        )
    )
