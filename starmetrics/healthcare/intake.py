"""Streaming claim ingestion: validate submissions and maintain the latest version of each claim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starmetrics.functions.keys import first_match
from starmetrics.healthcare.star import (
    CLAIM_HEADER,
    PROCEDURES,
    SUBMISSIONS,
    healthcare_tables,
)
from starmetrics.operators.lookups import lookup
from starmetrics.sources.merging import MergedTable
from starmetrics.sources.warehouse import Warehouse
from starmetrics.streaming.sightings import first_sightings
from starmetrics.streaming.sinks import (
    TriggerConfig,
    append_to,
    merge_into,
    await_streams,
)

LATEST_CLAIMS = "latest_claims"
QUARANTINE_TABLE = "quarantined_submissions"

_VERSION_COLUMNS = [
    *(name for name in CLAIM_HEADER if name != "claim_id"),
    "base_billed",
]
# Merge expressions per claim: take the latest row's values and sum the version counts.
_LATEST_VALUE_EXPRS = {
    name: f"max_by({name}, received_at)" for name in _VERSION_COLUMNS
}
_LATEST_VALUE_EXPRS |= {"received_at": "max(received_at)", "versions": "sum(versions)"}


def with_rejection_reason(
    submissions: DataFrame, procedures: DataFrame, need_charge: bool = True
) -> DataFrame:
    """Add a ``reason`` column explaining why a submission cannot be priced, or null if it is valid."""
    known_procedures = procedures.select("procedure_id", lit(True).alias("_known"))
    checks = [
        (col("procedure_id").isNull(), "missing procedure"),
        (col("_known").isNull(), "unknown procedure"),
    ]
    if need_charge:
        checks.append((col("base_billed").isNull(), "missing charge"))
    joined_df = lookup(submissions, known_procedures, ["procedure_id"], "left")
    return joined_df.select(
        *submissions.columns, first_match(checks, None).alias("reason")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per claim by ``received_at``, with ``versions`` summed across the claim's rows."""
    return versions.groupBy("claim_id").agg(
        *[F.expr(expr).alias(name) for name, expr in _LATEST_VALUE_EXPRS.items()]
    )


def claim_intake_stream(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each claim's latest valid version and quarantine invalid submissions with a rejection reason.

    Redelivered versions are deduplicated across batches and counted once. Returns the claims table
    when the stream terminates.
    """
    target = target or Warehouse.scratch(spark)
    tables = healthcare_tables(spark, data_dir)
    checked_df = with_rejection_reason(
        tables.stream(SUBMISSIONS.name, trigger.max_files), tables[PROCEDURES.name]
    )
    valid_df = checked_df.where("reason IS NULL").select(
        "claim_id", *_VERSION_COLUMNS, "received_at"
    )
    new_versions = first_sightings(valid_df).withColumn(
        "versions", lit(1).cast("bigint")
    )

    claims_table = MergedTable(
        target, LATEST_CLAIMS, new_versions.schema, ["claim_id"], _LATEST_VALUE_EXPRS
    )
    await_streams(
        merge_into(new_versions, claims_table, latest_versions, trigger),
        append_to(
            checked_df.where("reason IS NOT NULL"), target, QUARANTINE_TABLE, trigger
        ),
    )
    return claims_table.read()
