"""Pre-publish audits: re-identification risk after masking, and row reduction at a summary's grain."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmetrics.functions.sql import literal
from starmetrics.healthcare.publishing import CLAIMS_SUMMARY
from starmetrics.healthcare.star import PATIENTS, claims_view, healthcare_tables
from starmetrics.operators.aggregates import union_all
from starmetrics.operators.grains import profile_grain

# Column combinations that an attacker might already know and use to re-identify a patient.
QUASI_IDENTIFIERS: Mapping[str, Sequence[str]] = {
    "name": ("patient_name",),
    "birth_gender_state": ("dob", "gender", "state"),
    "birth_gender_zip": ("dob", "gender", "zip_code"),
    "birth_number": ("dob", "ssn"),
}


def masked_patient_anonymity(
    spark: SparkSession, data_dir: str, groups: Collection[str] = (), crowd: int = 5
) -> DataFrame:
    """Count the patients a caller could re-identify after masking, per set of quasi-identifiers.

    A patient is unique if no other patient has the same values in those columns, and exposed if their
    equivalence class (including the patient) is smaller than the k-anonymity threshold ``crowd``.
    """
    patients = healthcare_tables(spark, data_dir, groups)[PATIENTS.name]
    return union_all(
        patients.groupBy(*columns)
        .agg(count("*").alias("alike"))
        .selectExpr(
            f"{literal(identifier_name)} AS knowledge",
            "zeroifnull(sum(alike)) AS patients",
            "count_if(alike = 1) AS unique_patients",
            f"zeroifnull(sum(alike) FILTER (WHERE alike < {literal(crowd)})) AS exposed_patients",
        )
        for identifier_name, columns in QUASI_IDENTIFIERS.items()
    )


def claims_summary_grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the claims summary's row count and the reduction from dropping each dimension, without building it."""
    return profile_grain(claims_view(spark, data_dir).facts(CLAIMS_SUMMARY.by))
