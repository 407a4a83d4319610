"""Patient record linkage: identify records that belong to the same person."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sha2,
    translate,
    unhex,
    when,
)

from starmetrics.functions.text import ascii_lower
from starmetrics.healthcare.star import (
    ADMINISTRATORS,
    CLAIMS,
    PATIENTS,
    healthcare_tables,
)
from starmetrics.operators.components import (
    connected_components,
    build_edges_from_shared_keys,
)
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

# Nine digits, excluding the all-zeros placeholder that clerks enter for an unknown SSN.
_VALID_SSN_PATTERN = r"\A(?!0{9})[0-9]{9}\z"


def link_records(patients: DataFrame) -> DataFrame:
    """Map each ``patient_id`` to a ``person_id``, the smallest ID among its linked records.

    Records are linked if they share an SSN, or both a name and a date of birth. Links are
    transitive. The input must be unmasked.
    """
    ssn_digits = translate("ssn", "-", "")
    name = col("patient_name")
    # Dates contain dashes and normalised SSNs do not, so the two key types cannot collide.
    match_keys = array(
        when(ssn_digits.rlike(_VALID_SSN_PATTERN), ssn_digits),
        when(name != "", concat(col("dob").cast("string"), ascii_lower(name))),
    )
    keys_df = patients.select("patient_id", explode(match_keys).alias("identity"))
    # Shared keys are written to the working directory, so hash them with a secret per-run salt.
    salt = lit(secrets.token_hex(16))
    keys_df = keys_df.withColumn("identity", unhex(sha2(concat(salt, "identity"), 256)))
    components = connected_components(
        build_edges_from_shared_keys(keys_df, "patient_id", "identity")
    )
    linked_df = patients.join(
        components.withColumnRenamed("id", "patient_id"), "patient_id", "left"
    )
    return linked_df.select(
        "patient_id", coalesce("component", "patient_id").alias("person_id")
    )


def linked_patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient record with its ``person_id`` and that person's record count and total billed amount.

    The job reads unmasked PII but does not include it in the output.
    """
    tables = healthcare_tables(spark, data_dir, ADMINISTRATORS)
    linked_df = materialize(link_records(tables[PATIENTS.name]))
    patient_totals = (
        tables[CLAIMS.name]
        .groupBy("patient_id")
        .agg(F.sum("billed_amount").alias("billed"))
    )
    person_totals = (
        linked_df.join(patient_totals, "patient_id", "left")
        .groupBy("person_id")
        .agg(
            count("*").alias("person_records"),
            F.sum("billed").cast("decimal(28, 2)").alias("person_billed"),
        )
    )
    return lookup(linked_df, person_totals, ["person_id"]).select(
        "patient_id", *person_totals.columns
    )
