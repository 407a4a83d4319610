"""Streaming aggregation of claims measures from posted claim lines."""

from pyspark.sql import DataFrame, SparkSession

from starmetrics.healthcare.star import CLAIMS, LEDGER_MODEL, healthcare_tables
from starmetrics.plans.summaries import Summary
from starmetrics.sources.warehouse import Warehouse
from starmetrics.streaming.live import LiveSummary
from starmetrics.streaming.sinks import TriggerConfig

LIVE_CLAIMS = Summary(
    "live_monthly_claims",
    LEDGER_MODEL,
    ("total_billed", "total_paid", "claim_count", "unique_patients", "denial_rate"),
    by=("claim_month", "facility_id"),
)


def claims_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update monthly measures per facility, with exact distinct counts, and return the final result."""
    streams = {
        CLAIMS.name: healthcare_tables(spark, data_dir).stream(
            CLAIMS.name, trigger.max_files
        )
    }
    return LiveSummary(LIVE_CLAIMS, streams, target or Warehouse.scratch(spark)).run(
        trigger
    )
