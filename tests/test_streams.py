"""Tests that streams converge to the batch result regardless of arrival order, micro-batch boundaries or restarts."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from starmetrics.healthcare.intake import (
    LATEST_CLAIMS,
    QUARANTINE_TABLE,
    claim_intake_stream,
)
from starmetrics.healthcare.star import SUBMISSIONS
from starmetrics.healthcare.streams import claims_metrics_stream
from starmetrics.retail.star import ORDERS, TICKETS, retail_tables
from starmetrics.streaming.sinks import TriggerConfig
from tests.helpers import add_file, assert_rows, list_data_files, write_tables

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def test_invalid_submissions_are_quarantined_once_with_reason(spark, tmp_path, target):
    def make_submission(hour, procedure_id, charge):
        return {
            "claim_id": 1,
            "received_at": datetime(2024, 1, 1, hour),
            "procedure_id": procedure_id,
            "base_billed": charge,
        }

    data_dir, amount = tmp_path / "data", Decimal(1)
    write_tables(data_dir, dim_procedures=[{"procedure_id": 5}])
    add_file(
        data_dir,
        SUBMISSIONS,
        [make_submission(1, 5, amount), make_submission(2, 6, amount)],
    )
    claim_intake_stream(spark, str(data_dir), target)
    assert_rows(target[QUARANTINE_TABLE].select("reason"), [("unknown procedure",)])

    add_file(
        data_dir,
        SUBMISSIONS,
        [
            make_submission(3, None, amount),
            make_submission(4, 5, None),
            make_submission(0, 5, Decimal(2)),
        ],
    )
    claims_df = claim_intake_stream(spark, str(data_dir), target)
    assert_rows(claims_df.select("base_billed", "versions"), [(amount, 2)])
    reasons_df = target[QUARANTINE_TABLE].select("reason")
    assert_rows(
        reasons_df,
        [("unknown procedure",), ("missing procedure",), ("missing charge",)],
    )


def test_stream_writes_small_batch_as_single_file(spark, awkward_dir, target):
    claim_intake_stream(spark, awkward_dir, target)
    assert len(list_data_files(target, f"{LATEST_CLAIMS}_batches")) == 1
