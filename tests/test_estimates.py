"""Tests that compare sketch estimates with exact values and model predictions with held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starmetrics.audits.publishing import claims_summary_grain_profile
from starmetrics.finance.completion import final_billed_estimate
from starmetrics.finance.forecast import monthly_billed_forecast
from starmetrics.healthcare.denials import expected_denial_rates
from starmetrics.healthcare.publishing import claims_summary_view
from starmetrics.healthcare.reports import approx_billed_percentiles
from starmetrics.healthcare.rollups import (
    PATIENT_SKETCHES,
    approx_unique_patients_rollup,
)
from starmetrics.jobs import expected_sql
from starmetrics.operators.forecasting import seasonal_forecast
from starmetrics.operators.rates import with_expected_rate
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import assert_rows, frame, run_sql, write_tables

CLAIMS = """
    fact_claims
    LEFT JOIN dim_procedures USING (procedure_id)
    LEFT JOIN dim_facilities USING (facility_id)
    LEFT JOIN dim_patients USING (patient_id)
"""


@pytest.fixture(scope="module")
def large_dir(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_patient_counts_are_within_tolerance_at_every_rollup_level(
    spark, folder
):
    _, exact = run_sql(
        folder,
        f"""
        SELECT ['year_region', 'year', 'region', 'total'][grouping(year, region) + 1], year, region,
            count(*), count(DISTINCT patient_id)
        FROM (SELECT year(claim_date) AS year, region, patient_id FROM {CLAIMS}) GROUP BY CUBE (year, region)
        """,
    )
    estimates = approx_unique_patients_rollup(spark, folder).collect()
    assert_rows([row[:4] for row in estimates], [row[:4] for row in exact])
    patient_counts = {row[:4]: row[4] for row in exact}
    assert all(
        row.approx_patients == pytest.approx(patient_counts[row[:4]], rel=0.05)
        for row in estimates
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    columns = "id AS patient_id", "1L AS facility_id", "DATE '2024-01-01' AS claim_date"
    claims = spark.range(2_000_000).selectExpr(*columns)
    tables = {
        "fact_claims": claims,
        "dim_facilities": frame(spark, "facility_id bigint, region string", []),
    }
    (row,) = PATIENT_SKETCHES.with_parts(tables).collect()
    header_bytes, register_bytes = 40, 2**14
    assert len(row.approx_patients__sketch) == header_bytes + register_bytes
    assert row.approx_patients == pytest.approx(2_000_000, rel=0.03)


def test_grain_profile_approximates_exact_row_counts(spark, folder):
    columns, summary = run_sql(folder, expected_sql(claims_summary_view))
    ((claim_count,),) = run_sql(folder, "SELECT count(*) FROM fact_claims")[1]
    profile = claims_summary_grain_profile(spark, folder).collect()
    assert [row.dimension for row in profile] == columns[:18]
    for position, row in enumerate(profile):
        reduced_keys = {
            summary_row[:position] + summary_row[position + 1 : 18]
            for summary_row in summary
        }
        assert row.fact_rows == claim_count
        assert (row.summary_rows, row.rows_without) == pytest.approx(
            (len(summary), len(reduced_keys)), rel=0.03
        )


def test_final_billed_estimate_is_more_accurate_than_posted_amount(spark, large_dir):
    query = "SELECT date_trunc('month', claim_date)::DATE, sum(billed_amount)::DOUBLE FROM fact_claims GROUP BY 1"
    final_billed = dict(run_sql(large_dir, query)[1])
    recent_months = (
        final_billed_estimate(spark, large_dir, as_of=date(2024, 9, 29))
        .where("age_days < 365")
        .collect()
    )
    estimate_error = sum(
        abs(row.estimated_billed - final_billed[row.claim_month])
        for row in recent_months
    )
    posted_error = sum(
        abs(float(row.posted_billed) - final_billed[row.claim_month])
        for row in recent_months
    )
    assert len(recent_months) == 12
    assert estimate_error < 0.5 * posted_error


def test_open_month_estimate_includes_all_postings(spark, tmp_path):
    old_date = date(2023, 1, 3)
    new_date = date(2024, 3, 2)
    postings = [
        (old_date, datetime(2023, 1, 10), 25),
        (old_date, datetime(2023, 1, 11), 75),
        (new_date, datetime(2024, 3, 10), 40),
    ]
    claims = [
        {"claim_date": day, "posted_at": ts, "billed_amount": Decimal(amount)}
        for day, ts, amount in postings
    ]
    estimates = final_billed_estimate(spark, write_tables(tmp_path, fact_claims=claims))
    assert_rows(
        estimates,
        [
            (date(2023, 1, 1), 434, 100, 1.0, 100.0),
            (date(2024, 3, 1), 9, 40, 0.25, 160.0),
        ],
    )


def test_approx_percentiles_preserve_decimal_precision(spark, tmp_path):
    amount = Decimal("1234567890123456.78")
    estimates = approx_billed_percentiles(
        spark, write_tables(tmp_path, fact_claims=[{"billed_amount": amount}])
    )
    assert_rows(estimates, [(None, None, 1, amount, amount, amount)])


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = f"""
        SELECT year(claim_date), procedure_category, count(*), list(billed_amount ORDER BY billed_amount)
        FROM {CLAIMS} WHERE billed_amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {row[:3]: row[3] for row in run_sql(folder, query)[1]}
    estimates = approx_billed_percentiles(spark, folder).collect()
    assert_rows([row[:3] for row in estimates], amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row[:3]]
        for quantile, estimate in (0.5, row.p50), (0.9, row.p90), (0.99, row.p99):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * len(amounts)
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * len(amounts)


def test_forecast_output_includes_exact_actuals_and_baselines(spark, folder):
    _, expected = run_sql(
        folder,
        f"""
        SELECT procedure_category, month,
            coalesce(sum(billed_amount) FILTER (date_trunc('month', claim_date) = month), 0),
            coalesce(sum(billed_amount) FILTER (year(claim_date) BETWEEN 2022 AND 2024), 0) / 36
        FROM (SELECT *, make_date(2025, unnest(range(1, 13)), 1) AS month FROM {CLAIMS})
        GROUP BY ALL HAVING min(claim_date) < DATE '2025-01-01'
        """,
    )
    rows = monthly_billed_forecast(spark, folder).collect()
    assert_rows([row[:4] for row in rows], expected)
    assert all(math.isfinite(row.forecast_billed) for row in rows)


def test_forecast_outperforms_baseline_on_held_out_year(spark, large_dir):
    rows = monthly_billed_forecast(spark, large_dir).collect()
    forecast_error = sum(
        abs(row.forecast_billed - float(row.actual_billed)) for row in rows
    )
    baseline_error = sum(
        abs(row.baseline_billed - float(row.actual_billed)) for row in rows
    )
    assert forecast_error < 0.7 * baseline_error


def test_forecast_uses_older_history_and_adjusts_for_partial_first_month(
    spark, tmp_path
):
    days = [date(2019, 3, 22) + timedelta(offset) for offset in range(376)]
    data_dir = write_tables(
        tmp_path,
        fact_claims=[{"claim_date": day, "billed_amount": Decimal(10)} for day in days],
    )
    forecast = dict(
        monthly_billed_forecast(spark, data_dir)
        .select("month", "forecast_billed")
        .collect()
    )
    assert (forecast[date(2025, 3, 1)], forecast[date(2025, 4, 1)]) == (310, 300)


@pytest.mark.parametrize("freaks", [[], ["flat"], ["rising", "flat", None]])
def test_forecast_recovers_seasonality_and_per_series_trend_despite_outliers(
    spark, freaks
):
    def true_amount(series, step):
        trend = {"rising": 1000 + 10 * step, "flat": 500.0, None: 20.0}[series]
        return (
            trend
            * (1 + 0.2 * math.cos(step * math.pi / 6))
            * (20 if step == 17 and series in freaks else 1)
        )

    rows = [
        (name, step, true_amount(name, step), 100)
        for name in ("rising", "flat", None)
        for step in range(36)
    ]
    history = frame(spark, "series string, step int, amount double, rows int", rows)
    forecast = seasonal_forecast(history, ["series"], length=36, horizon=12).collect()
    assert len(forecast) == 36
    assert all(
        row.forecast == pytest.approx(true_amount(row.series, row.step), rel=0.05)
        for row in forecast
    )


def test_scored_groups_have_exact_counts_and_valid_probabilities(spark, folder):
    query = f"""
        SELECT facility_id, insurance_type, procedure_category, count(*), count(*) FILTER (claim_status = 'Denied')
        FROM {CLAIMS} WHERE claim_date >= DATE '2025-01-01' GROUP BY ALL
    """
    rows = expected_denial_rates(spark, folder).collect()
    assert_rows([row[:5] for row in rows], run_sql(folder, query)[1])
    assert all(0 < row.expected_rate < 1 for row in rows)


def test_expected_denial_rates_outperform_base_rate_on_held_out_rows(spark, large_dir):
    query = "SELECT count_if(claim_status = 'Denied') / count(*) FROM fact_claims WHERE year(claim_date) < 2025"
    ((base_rate,),) = run_sql(large_dir, query)[1]
    rows = expected_denial_rates(spark, large_dir).collect()

    def squared_error(row, rate):
        return (
            row.denied_rows * (1 - rate) ** 2
            + (row.scored_rows - row.denied_rows) * rate**2
        )

    model_error = sum(squared_error(row, row.expected_rate) for row in rows)
    assert model_error < 0.95 * sum(squared_error(row, base_rate) for row in rows)


def test_rate_for_unseen_combination_uses_known_feature_effects(spark):
    counts = [
        ("a", "x", 10_000, 1000),
        ("a", "y", 10_000, 2500),
        ("b", "x", 10_000, 2500),
        ("b", "y", 10_000, 5000),
    ]
    df = frame(
        spark, "one string, two string, n int, hits int", [*counts, ("b", None, 0, 0)]
    )
    result = with_expected_rate(df, ["one", "two"], "n", "hits")
    rates = {row[:2]: row.expected_rate for row in result.collect()}
    assert all(
        rates[key1, key2] == pytest.approx(hits / n, abs=0.015)
        for key1, key2, n, hits in counts
    )
    assert rates["b", None] == pytest.approx(0.375, abs=0.005)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (monthly_billed_forecast, "actual_billed"),
        (expected_denial_rates, "denied_rows"),
    ],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, awkward_dir, tmp_path, job, outcome
):
    tables = generate_edge_case_rows()
    for claim in tables["fact_claims"]:
        if claim["claim_date"] and claim["claim_date"] >= date(2025, 1, 1):
            claim.update(claim_status="Denied", billed_amount=Decimal(7))
    modified_dir = write_tables(tmp_path, **tables)
    assert_rows(
        job(spark, modified_dir).drop(outcome), job(spark, awkward_dir).drop(outcome)
    )
