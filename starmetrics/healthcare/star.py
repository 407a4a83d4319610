"""Tables, masking policy, fiscal calendar, detail view and metric model for the healthcare star schema."""

from collections.abc import Collection
from datetime import date
from importlib.resources import files

from pyspark.sql import SparkSession

from starmetrics.functions.masks import MASK_DOB, MASK_NAME, MASK_SSN, MaskPolicy
from starmetrics.plans.definitions import extend_model, load_model
from starmetrics.plans.view import MetricView
from starmetrics.sources.calendars import Calendar
from starmetrics.sources.tables import Table, Tables
from starmetrics.sources.views import DetailView

PATIENT_POLICY = MaskPolicy(
    {"patient_name": MASK_NAME, "ssn": MASK_SSN, "dob": MASK_DOB}
)
ADMINISTRATORS = (PATIENT_POLICY.exempt_group,)

PATIENTS = Table(
    "dim_patients",
    {
        "patient_id": "bigint",
        "patient_name": "string",
        "ssn": "string",
        "dob": "date",
        "gender": "string",
        "ethnicity": "string",
        "insurance_type": "string",
        "plan_name": "string",
        "state": "string",
        "zip_code": "string",
        "enrollment_date": "date",
    },
    policy=PATIENT_POLICY,
)
PROVIDERS = Table(
    "dim_providers",
    {
        "provider_id": "bigint",
        "provider_name": "string",
        "specialty": "string",
        "npi_number": "string",
        "title": "string",
    },
    has_copies=True,
)
PROCEDURES = Table(
    "dim_procedures",
    {
        "procedure_id": "bigint",
        "cpt_code": "string",
        "procedure_name": "string",
        "procedure_category": "string",
        "avg_duration_mins": "int",
        "is_surgical": "boolean",
    },
)
FACILITIES = Table(
    "dim_facilities",
    {
        "facility_id": "bigint",
        "facility_name": "string",
        "facility_type": "string",
        "city": "string",
        "state": "string",
        "region": "string",
        "bed_count": "int",
    },
)

# Key, date and status columns shared by posted claims and raw submissions.
CLAIM_HEADER = {
    "claim_id": "bigint",
    "patient_id": "bigint",
    "provider_id": "bigint",
    "procedure_id": "bigint",
    "facility_id": "bigint",
    "claim_date": "date",
    "claim_status": "string",
}
CLAIMS = Table(
    "fact_claims",
    {
        **CLAIM_HEADER,
        "billed_amount": "decimal(18,2)",
        "allowed_amount": "decimal(18,2)",
        "paid_amount": "decimal(18,2)",
        "patient_responsibility": "decimal(18,2)",
        "primary_diagnosis_code": "string",
        "length_of_stay_days": "int",
        "is_readmission": "boolean",
        "posted_at": "timestamp_ntz",
    },
)
SUBMISSIONS = Table(
    "raw_claims",
    {
        **CLAIM_HEADER,
        "base_billed": "decimal(12,2)",
        "primary_diagnosis_code": "string",
        "is_readmission": "boolean",
        "received_at": "timestamp_ntz",
    },
)
BUDGET = Table(
    "fact_financial_budget",
    {
        "budget_line_id": "bigint",
        "budget_month": "date",
        "facility_id": "bigint",
        "procedure_category": "string",
        "budget_amount": "decimal(18,2)",
    },
)

CALENDAR = Calendar(
    "fiscal_calendar",
    first_day=date(2022, 1, 1),
    last_day=date(2025, 12, 31),
    attributes=(
        *Calendar.BASIC,
        "fiscal_year",
        "fiscal_quarter",
        "is_weekend",
        "quarter_label",
    ),
    fiscal_start_month=10,
)

LOOKUP_KEYS = {
    PATIENTS.name: "patient_id",
    PROVIDERS.name: "provider_id",
    PROCEDURES.name: "procedure_id",
    FACILITIES.name: "facility_id",
}
CLAIMS_DETAIL = DetailView(
    "vw_claims_detail",
    fact=CLAIMS.name,
    lookups=LOOKUP_KEYS,
    columns=(
        *(
            name
            for name in CLAIMS.columns
            if name not in (*LOOKUP_KEYS.values(), "posted_at")
        ),
        "patient_name",
        "gender",
        "insurance_type",
        "plan_name",
        "dim_patients.state AS patient_state",
        "provider_name",
        "specialty",
        "procedure_name",
        "procedure_category",
        "cpt_code",
        "is_surgical",
        "facility_name",
        "facility_type",
        "region AS facility_region",
    ),
)

TABLES = (PATIENTS, PROVIDERS, PROCEDURES, FACILITIES, CLAIMS)
RELATIONS = (*TABLES, SUBMISSIONS, BUDGET, CALENDAR, CLAIMS_DETAIL)

CLAIMS_MODEL = load_model(files(__package__) / "models" / "claims.yaml")
# Operations and finance also report by facility id (including unmatched ids), discharge date and posting date.
LEDGER_MODEL = extend_model(
    CLAIMS_MODEL,
    dimensions=[
        {"name": "facility_id"},
        {
            "name": "discharge_date",
            "expr": "date_add(claim_date, greatest(length_of_stay_days, 0))",
        },
        {"name": "posting_date", "expr": "CAST(posted_at AS DATE)"},
    ],
    measures=[
        {
            "name": "claim_rows",
            "comment": "Claim lines, repeated ones included.",
            "count": 1,
        }
    ],
)


def healthcare_tables(
    spark: SparkSession, data_dir: str, groups: Collection[str] = ()
) -> Tables:
    """Return the healthcare tables, masked unless ``groups`` includes an exempt group."""
    return Tables(spark, data_dir, RELATIONS, groups)


def claims_view(
    spark: SparkSession, data_dir: str, groups: Collection[str] = ()
) -> MetricView:
    """Return the claims metric view, including ledger fields, over the tables in ``data_dir``."""
    return MetricView(LEDGER_MODEL, healthcare_tables(spark, data_dir, groups))
