"""Inpatient stay reports: daily census and readmissions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, datediff, trunc

from starmetrics.functions.numbers import ratio
from starmetrics.healthcare.star import CLAIMS, FACILITIES, healthcare_tables
from starmetrics.operators.lookups import lookup
from starmetrics.operators.spans import daily_headcount
from starmetrics.scratch import materialize


def get_inpatient_stays(claims: DataFrame) -> DataFrame:
    """Return inpatient claim lines with a non-null patient and claim date, adding ``discharge_date``."""
    stays = claims.where("length_of_stay_days > 0").dropna(
        subset=["patient_id", "claim_date"]
    )
    return stays.withColumn(
        "discharge_date", date_add("claim_date", "length_of_stay_days")
    )


def daily_inpatient_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inpatient counts and bed occupancy per facility and day. Stays exclude the discharge date."""
    tables = healthcare_tables(spark, data_dir)
    beds = tables[FACILITIES.name].select("facility_id", "bed_count")
    stays = lookup(get_inpatient_stays(tables[CLAIMS.name]), beds, ["facility_id"])
    census = daily_headcount(
        stays, beds.columns, "patient_id", "claim_date", "discharge_date"
    )
    return census.select(
        "facility_id",
        col("day").alias("census_date"),
        col("headcount").alias("inpatients"),
        "bed_count",
        ratio(col("headcount"), col("bed_count")).alias("occupancy"),
    )


def find_readmissions(stays: DataFrame, within_days: int) -> DataFrame:
    """Find admissions 0 to ``within_days`` days after the latest discharge among the patient's prior stays.

    Stays are first aggregated by patient and day, so even a heavily skewed patient id contributes
    only one row per day to the window.
    """
    admissions = stays.groupBy("patient_id", "claim_date").agg(
        F.max("discharge_date").alias("discharge_date")
    )
    prior_window = (
        Window.partitionBy("patient_id")
        .orderBy("claim_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    days_since_discharge = datediff(
        "claim_date", F.max("discharge_date").over(prior_window)
    )
    flagged_admissions = admissions.withColumn(
        "is_return", days_since_discharge.between(0, within_days)
    )
    return flagged_admissions.where("is_return").drop("discharge_date")


def readmission_flag_audit(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Reconcile the readmission flag against readmissions derived from inpatient stays, by month.

    All metrics count distinct claims, and ``flagged`` is the model's readmission count; undated claims have
    a null month. A claim counts as ``returned`` if one of its stays starts at most ``within_days`` after the
    patient's previous discharge. Flagged claims with no stay are the most likely to be mislabelled.
    """
    claims = healthcare_tables(spark, data_dir)[CLAIMS.name].withColumn(
        "has_stay", F.expr("length_of_stay_days > 0")
    )
    readmissions = materialize(
        find_readmissions(get_inpatient_stays(claims), within_days)
    )
    claim_lines = lookup(
        claims.where("has_stay OR is_readmission"),
        readmissions,
        ["patient_id", "claim_date"],
        "left",
    )
    flag_conditions = {
        "stayed": "has_stay",
        "flagged": "is_readmission",
        "returned": "has_stay AND is_return",
    }
    per_claim = claim_lines.groupBy(
        trunc("claim_date", "month").alias("month"), "claim_id"
    ).agg(
        *[
            F.expr(f"count_if({condition}) > 0").alias(name)
            for name, condition in flag_conditions.items()
        ]
    )
    metrics = {
        "claims_with_stay": "stayed",
        "flagged": "flagged",
        "flagged_without_stay": "flagged AND NOT stayed",
        "returned": "returned",
        "flagged_and_returned": "flagged AND returned",
    }
    return per_claim.groupBy("month").agg(
        *[count_if(F.expr(expr)).alias(name) for name, expr in metrics.items()]
    )
