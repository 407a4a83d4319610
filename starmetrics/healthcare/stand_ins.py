"""Synthetic patient and claim attributes for test copies of the star schema, derived only from the key."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from starmetrics.functions.keys import (
    cyclic_choice,
    cyclic_date,
    key_modulo,
    weighted_choice,
)
from starmetrics.healthcare.star import PATIENTS, SUBMISSIONS, healthcare_tables

# The three parts of a synthetic SSN: (key multiplier, minimum value, number of values).
SSN_PARTS = ((7, 100, 900), (13, 10, 90), (31, 1000, 9000))

# Synthetic date settings: (start date, cycle length in days, step in days between consecutive keys).
BIRTH_DATES = (date(1930, 1, 1), 28000, 397)
ENROLLMENT_DATES = (date(2020, 1, 1), 1400, 53)
CLAIM_DATES = (date(2022, 1, 1), 1461, 3)

# Percentage weights, and the multipliers that distribute the values across keys.
STATUS_WEIGHTS = {
    "Paid": 70,
    "Denied": 12,
    "Pending": 10,
    "Under Review": 5,
    "Appealed": 3,
}
STATUS_MULTIPLIER = 7
READMISSION_WEIGHTS = {True: 5, False: 95}
READMISSION_MULTIPLIER = 41

PROVIDER_SLOTS = 15
PROCEDURE_SLOTS = 25


def synthetic_ssn(key: Column) -> Column:
    """Generate an SSN in 3-2-4 format. Values repeat every 9,000 keys, so do not use it as a join key."""
    parts = [
        minimum + key_modulo(key, modulus, multiplier, offset=minimum)
        for multiplier, minimum, modulus in SSN_PARTS
    ]
    return concat_ws("-", *parts)


def with_synthetic_identity(patients: DataFrame) -> DataFrame:
    """Replace each patient's name, SSN, birth date and enrollment date with synthetic values."""
    key = col("patient_id")
    return patients.withColumns(
        {
            "patient_name": concat(lit("Patient "), key),
            "ssn": synthetic_ssn(key),
            "dob": cyclic_date(key, *BIRTH_DATES),
            "enrollment_date": cyclic_date(key, *ENROLLMENT_DATES),
        }
    )


def with_synthetic_attributes(claims: DataFrame) -> DataFrame:
    """Set each claim's status, readmission flag, provider and procedure slots, and date."""
    key = col("claim_id")
    return claims.withColumns(
        {
            "claim_status": weighted_choice(key, STATUS_WEIGHTS, STATUS_MULTIPLIER),
            "is_readmission": weighted_choice(
                key, READMISSION_WEIGHTS, READMISSION_MULTIPLIER
            ),
            "provider_slot": cyclic_choice(key, range(1, PROVIDER_SLOTS + 1)),
            "procedure_slot": cyclic_choice(key, range(1, PROCEDURE_SLOTS + 1)),
            "claim_date": cyclic_date(key, *CLAIM_DATES),
        }
    )


def patient_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a test copy of the patient dimension with synthetic identifiers and no postal code."""
    synthetic_cols = ["patient_name", "ssn", "dob", "enrollment_date"]
    passthrough_cols = ["gender", "ethnicity", "insurance_type", "plan_name", "state"]
    patients = healthcare_tables(spark, data_dir)[PATIENTS.name]
    return with_synthetic_identity(patients).select(
        "patient_id", *synthetic_cols, *passthrough_cols
    )


def claim_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic attributes for every submitted claim id."""
    claim_ids = (
        healthcare_tables(spark, data_dir)[SUBMISSIONS.name]
        .select("claim_id")
        .distinct()
    )
    return with_synthetic_attributes(claim_ids)
