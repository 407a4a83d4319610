"""Tests for healthcare job behavior beyond the returned rows, such as side effects and idempotency."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starmetrics.audits.publishing import masked_patient_anonymity
from starmetrics.healthcare import corrections
from starmetrics.healthcare.billing import adjudicate, with_billed_amount
from starmetrics.healthcare.build import (
    build_healthcare_star,
    healthcare_layer_deploy,
    healthcare_star_build,
)
from starmetrics.healthcare.corrections import (
    BOOKED_CLAIMS,
    QUARANTINE_TABLE,
    claims_corrections_merge,
)
from starmetrics.healthcare.linkage import link_records
from starmetrics.healthcare.publishing import (
    claims_detail_view,
    claims_summary_view,
    patient_masking,
)
from starmetrics.healthcare.stand_ins import with_synthetic_attributes
from starmetrics.healthcare.star import claims_view, healthcare_tables
from starmetrics.healthcare.stays import readmission_flag_audit
from starmetrics.jobs import expected_sql
from starmetrics.sources.warehouse import BuildError
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    frame,
    simulate_restart,
    inject_crash,
    write_tables,
)


def test_billing_and_adjudication_match_expected_amounts(spark):
    submission_schema = "claim_id int, claim_status string, base_billed decimal(12,2)"
    schema = f"{submission_schema}, procedure_category string, is_surgical boolean"
    adjudicated_df = adjudicate(
        with_billed_amount(
            frame(
                spark, schema, [(1, "Paid", Decimal("135.50"), "Consultation", False)]
            )
        )
    )
    assert list(map(str, adjudicated_df.first()[-4:])) == [
        "235.50",
        "181.34",
        "177.71",
        "37.68",
    ]


def test_synthetic_claims_match_expected_distribution(spark):
    claims_df = with_synthetic_attributes(spark.range(1, 500_001).toDF("claim_id"))
    counts_in_thousands = {
        status: count / 1000
        for status, count in claims_df.groupBy("claim_status").count().collect()
    }
    assert counts_in_thousands == {
        "Paid": 350,
        "Denied": 60,
        "Pending": 50,
        "Under Review": 25,
        "Appealed": 15,
    }
    assert claims_df.where("is_readmission").count() == 25_000


def test_rebuild_writes_dimensions_before_fact_and_is_idempotent(
    spark, awkward_dir, target
):
    healthcare_star_build(spark, awkward_dir, target)
    results = build_healthcare_star(
        healthcare_tables(spark, awkward_dir), simulate_restart(target)
    )
    assert [result.status for result in results] == ["stored"] * 6
    assert results[-1].table == "fact_claims"
    assert target["dim_dates"].count() == 1461
    assert_matches_sql(target["dim_patients"], awkward_dir, "FROM dim_patients")
    assert {path.parent.name for path in list_data_files(target, "fact_claims")} > {
        "period=0",
        "period=20241",
    }
    assert_matches_sql(
        target["fact_claims"].drop("period"),
        awkward_dir,
        expected_sql(healthcare_star_build),
    )


def test_deploy_publishes_masked_views_and_is_idempotent(spark, awkward_dir, target):
    healthcare_layer_deploy(spark, awkward_dir, target)
    healthcare_layer_deploy(spark, awkward_dir, target)
    masked_sql = f"SELECT * EXCLUDE caller FROM ({expected_sql(patient_masking)}) WHERE caller = 'analyst'"
    assert_matches_sql(target["vw_patients"], awkward_dir, masked_sql)
    assert target["vw_patients"].where("month(dob) > 1").isEmpty()
    assert not target["dim_patients"].where("month(dob) > 1").isEmpty()
    unposted_claims_sql = (
        f"SELECT *, NULL AS posted_at FROM ({expected_sql(healthcare_star_build)})"
    )
    for view, job in ("vw_claims_detail", claims_detail_view), (
        "vw_claims_summary",
        claims_summary_view,
    ):
        view_sql = (
            f"WITH fact_claims AS ({unposted_claims_sql}) FROM ({expected_sql(job)})"
        )
        assert_matches_sql(target[view], awkward_dir, view_sql)


def test_corrupt_dimension_fails_build_and_skips_fact(spark, tmp_path, target):
    data_dir = write_tables(tmp_path / "data")
    # Add a deliberately corrupt Parquet file.
    (tmp_path / "data" / "dim_providers.parquet" / "broken.parquet").write_text(
        "not parquet"
    )
    with pytest.raises(
        BuildError,
        match="dim_patients: stored, dim_providers: failed, .* fact_claims: skipped",
    ):
        healthcare_star_build(spark, data_dir, target)


def test_merge_is_idempotent_after_crash_or_success(spark, awkward_dir, target):
    merged_sql = expected_sql(claims_corrections_merge)
    with inject_crash(corrections, "merge_submissions", after=True), pytest.raises(
        SimulatedCrash
    ):
        claims_corrections_merge(spark, awkward_dir, target)
    assert_matches_sql(
        claims_corrections_merge(spark, awkward_dir, simulate_restart(target)),
        awkward_dir,
        merged_sql,
    )

    files_before = list_data_files(target, f"{BOOKED_CLAIMS}_batches")
    assert_matches_sql(
        claims_corrections_merge(spark, awkward_dir, target), awkward_dir, merged_sql
    )
    assert list_data_files(target, f"{BOOKED_CLAIMS}_batches") == files_before
    quarantine_sql = """
        SELECT *, if(procedure_id IS NULL, 'missing procedure', 'unknown procedure') AS reason
        FROM raw_claims ANTI JOIN dim_procedures USING (procedure_id)
    """
    assert_matches_sql(target[QUARANTINE_TABLE], awkward_dir, quarantine_sql)


@pytest.mark.parametrize("newest_first", [False, True])
def test_merge_result_is_independent_of_batch_order(
    spark, awkward_dir, tmp_path, target, newest_first
):
    tables = generate_edge_case_rows()
    for is_new in newest_first, not newest_first:
        batch = [
            row
            for row in tables["raw_claims"]
            if (row["received_at"] >= datetime(2025, 7, 1)) == is_new
        ]
        data_dir = write_tables(
            tmp_path / str(is_new), **tables | {"raw_claims": batch}
        )
        merged_df = claims_corrections_merge(spark, data_dir, target)
    assert_matches_sql(merged_df, awkward_dir, expected_sql(claims_corrections_merge))


def test_record_linkage_is_transitive_and_ignores_placeholders(spark):
    dob = date(1980, 2, 29)
    # Synthetic patients; the last value in each row is the expected person ID.
    patients = [
        (4, "Ode Pim", "900-11-2222", None, 1),
        (3, "Ula Ren", "900112222", dob, 1),
        (2, "ULA REN", "900-33-4444", dob, 1),
        (1, None, "900-33-4444", None, 1),
        (5, "Ula  Ren", "000-00-0000", dob, 5),
        (6, "Éva Ul", "000-00-0000", dob, 6),
        (7, "éva Ul", "12", dob, 7),
        (8, "", "12", dob, 8),
        (9, "", None, dob, 9),
        (10, "Ode Pim", None, None, 10),
    ]
    patients_df = frame(
        spark,
        "patient_id bigint, patient_name string, ssn string, dob date, person bigint",
        patients,
    )
    assert_rows(link_records(patients_df), patients_df.select("patient_id", "person"))


def test_readmission_flag_audit_matches_expected_counts(spark, tmp_path):
    claim_lines = [
        (1, date(2024, 1, 1), 4, False),
        # Thirty days after the discharge on January 5; the flag is on another line of the claim.
        (2, date(2024, 2, 4), 1, False),
        (2, date(2024, 2, 5), 0, True),
        (3, date(2024, 2, 4), 0, True),
        (4, date(2024, 2, 20), 2, None),
        # Thirty-one days after the discharge on February 22.
        (5, date(2024, 3, 24), 1, True),
        (6, None, None, True),
    ]
    columns = "claim_id", "claim_date", "length_of_stay_days", "is_readmission"
    data_dir = write_tables(
        tmp_path,
        fact_claims=[dict(zip(columns, line), patient_id=1) for line in claim_lines],
    )
    expected = [(1, 0, 0, 0, 0), (2, 2, 1, 2, 1), (1, 1, 0, 0, 0), (0, 1, 1, 0, 0)]
    months = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1), None]
    assert_rows(
        readmission_flag_audit(spark, data_dir),
        [(month, *row) for month, row in zip(months, expected)],
    )


def test_readmission_flag_audit_matches_model_measures(spark, sample_dir):
    expected_df = claims_view(spark, sample_dir).query(
        ["inpatient_claims", "readmission_count"], ["claim_month"]
    )
    assert_rows(
        readmission_flag_audit(spark, sample_dir).select(
            "month", "claims_with_stay", "flagged"
        ),
        expected_df,
    )


def test_anonymity_audit_matches_expected_counts(spark, tmp_path):
    # Synthetic patients. After masking, the first two differ only by ZIP code.
    columns = "patient_name", "ssn", "dob", "zip_code"
    patients = [
        ("Ode Pim", "900-11-2222", date(1980, 2, 29), "1"),
        ("Ola Pim", "900-55-2222", date(1980, 7, 1), "2"),
        ("Ula Pim", "900-11-2222", date(1981, 1, 1), "2"),
    ]
    data_dir = write_tables(
        tmp_path, dim_patients=[dict(zip(columns, patient)) for patient in patients]
    )
    unique_counts = {
        "name": 1,
        "birth_gender_state": 1,
        "birth_gender_zip": 3,
        "birth_number": 1,
    }
    assert_rows(
        masked_patient_anonymity(spark, data_dir, crowd=2),
        [(kind, 3, n, n) for kind, n in unique_counts.items()],
    )
    assert_rows(
        masked_patient_anonymity(spark, data_dir, ["admins"]),
        [(kind, 3, 3, 3) for kind in unique_counts],
    )
