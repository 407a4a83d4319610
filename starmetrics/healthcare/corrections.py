"""Upsert new and corrected submissions into the booked claims table."""

from pyspark.sql import DataFrame, SparkSession

from starmetrics.healthcare.billing import with_billed_amount, join_procedures
from starmetrics.healthcare.intake import with_rejection_reason
from starmetrics.healthcare.star import (
    CLAIM_HEADER,
    CLAIMS,
    PROCEDURES,
    SUBMISSIONS,
    healthcare_tables,
)
from starmetrics.operators.ranking import top_n_per_group
from starmetrics.sources.deliveries import deliveries
from starmetrics.sources.merging import MergedTable
from starmetrics.sources.warehouse import Warehouse

BOOKED_CLAIMS = "booked_claims"
QUARANTINE_TABLE = "set_aside_submissions"

_COLUMNS = [*CLAIM_HEADER, "billed_amount"]
# Merge expressions for claims with a submission. Booked lines have a null ``received_at``, so max_by ignores them.
_LATEST_VALUE_EXPRS = {
    name: f"max_by({name}, received_at)" for name in _COLUMNS if name != "claim_id"
}
_LATEST_VALUE_EXPRS |= {
    "origin": "if(bool_and(origin = 'inserted'), 'inserted', 'updated')",
    "received_at": "max(received_at)",
}


def open_booked_claims(claims: DataFrame, target: Warehouse) -> MergedTable:
    """Open the booked claims table, seeding it from ``claims`` on first use.

    Each row records its ``origin`` and the ``received_at`` of its source submission, if any.
    """
    seed_df = claims.selectExpr(
        *_COLUMNS, "'kept' AS origin", "CAST(NULL AS TIMESTAMP_NTZ) AS received_at"
    )
    table = MergedTable(
        target, BOOKED_CLAIMS, seed_df.schema, ["claim_id"], _LATEST_VALUE_EXPRS
    )
    table.merge("booked", seed_df)
    return table


def merge_submissions(
    table: MergedTable, batch_id: str, submissions: DataFrame, procedures: DataFrame
) -> None:
    """Upsert each claim's latest submission with a known procedure, replacing any existing claim lines.

    Only the deduplicated batch is written, and stored claims are not read. Reads resolve to each claim's
    latest submission, so the merge is idempotent and independent of batch order.
    """
    priced_df = with_billed_amount(join_procedures(submissions, procedures)).select(
        *_COLUMNS, "received_at"
    )
    latest_df = top_n_per_group(priced_df, ["claim_id"], {"received_at": "desc"}, 1)
    table.merge(
        batch_id, latest_df.selectExpr(*_COLUMNS, "'inserted' AS origin", "received_at")
    )


def claims_corrections_merge(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """Merge submissions received since the last run into the booked claims table and return its contents.

    Submissions with a missing or unknown procedure are quarantined with a rejection reason.
    """
    target = target or Warehouse.scratch(spark)
    tables = healthcare_tables(spark, data_dir)
    submissions = tables[SUBMISSIONS.name]
    procedures = tables[PROCEDURES.name]
    checked_df = with_rejection_reason(submissions, procedures, need_charge=False)
    target.store(QUARANTINE_TABLE, checked_df.where("reason IS NOT NULL"))

    table = open_booked_claims(tables[CLAIMS.name], target)
    for batch in deliveries(tables, SUBMISSIONS.name, table.state):
        merge_submissions(table, batch.name, batch.rows, procedures)
    return table.read().drop("received_at")
