"""Role-based patient masking, and the claims views and drill-through queries that use it."""

from collections import ChainMap
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmetrics.functions.sql import literal
from starmetrics.healthcare.star import (
    ADMINISTRATORS,
    CLAIMS,
    CLAIMS_DETAIL,
    CLAIMS_MODEL,
    PATIENTS,
    claims_view,
    healthcare_tables,
)
from starmetrics.operators.aggregates import union_all
from starmetrics.operators.lookups import lookup, prune_columns
from starmetrics.operators.slicers import Selections
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.summaries import Summary
from starmetrics.plans.view import MetricView
from starmetrics.scratch import materialize
from starmetrics.sources.views import DetailView, publish_view
from starmetrics.sources.warehouse import Warehouse

# Group memberships for each caller role.
CALLER_GROUPS = {"admin": ADMINISTRATORS, "analyst": ()}

CLAIMS_SUMMARY = Summary(
    "vw_claims_summary",
    CLAIMS_MODEL,
    measures=(
        "total_billed",
        "total_allowed",
        "total_paid",
        "total_patient_responsibility",
        "claim_count",
        "unique_patients",
        "denied_claims",
        "readmission_count",
        "inpatient_claims",
        "surgical_revenue",
        "emergency_claims",
        "total_los_days",
    ),
    by=(
        "claim_month",
        "claim_year",
        "quarter_label",
        "fiscal_year",
        "month_name",
        "procedure_category",
        "is_surgical",
        "specialty",
        "facility_name",
        "facility_type",
        "facility_region",
        "facility_state",
        "gender",
        "ethnicity",
        "insurance_type",
        "plan_name",
        "age_group",
        "claim_status",
    ),
)

DENIED_SURGERY: Selections = {
    "fiscal_year": "FY2025",
    "claim_status": "Denied",
    "is_surgical": True,
}


def patient_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient rows once per caller role, with that role's masking applied."""
    return union_all(
        healthcare_tables(spark, data_dir, groups)[PATIENTS.name].selectExpr(
            f"{literal(caller)} AS caller", "*"
        )
        for caller, groups in CALLER_GROUPS.items()
    )


def age_groups_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by caller role and age group. A masked birth date can put a patient in an older group.

    Birth dates for all roles are fetched in a single join before claim lines are unpivoted to one row per role.
    """
    tables = healthcare_tables(spark, data_dir)
    dob_exprs = [
        f"struct({PATIENTS.policy.columns_sql(['dob'], CALLER_GROUPS[caller])[0]}) AS {caller}"
        for caller in CALLER_GROUPS
    ]
    dob_df = tables.as_stored(PATIENTS.name).selectExpr("patient_id", *dob_exprs)
    claims = tables[CLAIMS.name]
    unpivoted_df = lookup(claims, dob_df, ["patient_id"], "left").unpivot(
        claims.columns, list(CALLER_GROUPS), "caller", "patient"
    )
    model = extend_model(replace(CLAIMS_MODEL, joins=()), [{"name": "caller"}])
    measures = ["total_billed", "claim_count", "unique_patients"]
    return MetricView(model, {CLAIMS.name: unpivoted_df}).query(
        measures, ["caller", "age_group"]
    )


def claims_detail_view(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    groups: Collection[str] = (),
) -> DataFrame:
    """Publish ``vw_claims_detail``: claim lines joined to the four lookup dimensions, masked for the caller."""
    return publish_view(
        healthcare_tables(spark, data_dir, groups), CLAIMS_DETAIL, target
    )


def claims_summary_view(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    groups: Collection[str] = (),
) -> DataFrame:
    """Publish ``vw_claims_summary``: governed claims measures as plain columns, for reporting tools."""
    return publish_view(
        healthcare_tables(spark, data_dir, groups), CLAIMS_SUMMARY, target
    )


def drill_through(
    view: MetricView, selections: Selections, detail_view: DetailView = CLAIMS_DETAIL
) -> DataFrame:
    """Return the detail rows that match the selected dimension values.

    Claims are filtered first, so only matching rows are joined to the patient and provider dimensions.
    """
    required_exprs = [
        *detail_view.columns,
        *detail_view.lookups.values(),
        detail_view.where,
    ]
    claim_lines = materialize(
        prune_columns(view.slice(selections).source_rows(), required_exprs)
    )
    return detail_view.frame(ChainMap({detail_view.fact: claim_lines}, view.tables))


def claims_drill_through(
    spark: SparkSession,
    data_dir: str,
    selections: Selections = DENIED_SURGERY,
    groups: Collection[str] = (),
) -> DataFrame:
    """Return the claim lines underlying a report value, masked for the caller."""
    claim_cols = ["claim_id", "claim_date", "billed_amount"]
    dim_cols = [
        "patient_name",
        "insurance_type",
        "provider_name",
        "procedure_name",
        "facility_name",
    ]
    return drill_through(
        claims_view(spark, data_dir, groups),
        selections,
        CLAIMS_DETAIL.narrowed(claim_cols + dim_cols),
    )
