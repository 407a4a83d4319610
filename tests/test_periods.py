"""Tests for period reports against direct date-range queries, and for the finance mart built on them."""

from datetime import date, timedelta

import pytest

from starmetrics import RequestError
from starmetrics.finance import mart, reports
from starmetrics.healthcare.star import claims_view
from starmetrics.jobs import expected_sql
from starmetrics.plans import periods
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    simulate_restart,
)

MEASURES = ["total_billed", "claim_rows", "unique_patients", "denial_rate"]
PERIOD_REPORTS = (
    reports.mtd_metrics,
    reports.projection_metrics,
    reports.variance_metrics,
    reports.trend_metrics,
)


@pytest.fixture(scope="module")
def claims(spark, awkward_dir):
    return claims_view(spark, awkward_dir)


def read_published_report(target, report):
    return target[f"vw_{report.__name__}"].drop("has_actual", "has_budget")


def query_date_range(claims, start_date, end_date):
    return claims.where(
        f"claim_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    ).query(MEASURES)


@pytest.mark.parametrize(
    ("as_of", "span", "end"),
    [
        (date(2024, 3, 31), "prior_month", date(2024, 2, 29)),
        (date(2025, 2, 28), "prior_year", date(2024, 2, 28)),
        (date(2025, 3, 30), "current", date(2025, 3, 30)),
    ],
)
def test_month_to_date_ends_on_as_of_day_clamped_to_month_end(claims, as_of, span, end):
    row = (
        periods.month_to_date(claims, "claim_date", as_of, MEASURES)
        .where(f"span = '{span}'")
        .first()
    )
    assert (row.span_start, row.span_end) == (end.replace(day=1), end)
    assert_rows([row[3:]], query_date_range(claims, row.span_start, end))


def test_ungrouped_trailing_months_match_direct_queries_across_gaps(claims):
    rows = {
        row.month: row[1:]
        for row in periods.trailing_months(
            claims, "claim_date", MEASURES, months=2
        ).collect()
    }
    for month in 2, 3, 4, 5:
        date_range = date(2024, month - 1, 1), date(2024, month + 1, 1) - timedelta(1)
        assert_rows([rows[date(2024, month, 1)]], query_date_range(claims, *date_range))


def test_fiscal_year_to_date_resets_at_start_month(claims):
    totals_df = periods.fiscal_year_to_date(
        claims, "claim_date", MEASURES, start_month=3
    )
    rows = {(row.fiscal_year, row.month): row[2:] for row in totals_df.collect()}
    assert_rows(
        [rows["FY2024", date(2024, 2, 1)]],
        query_date_range(claims, "2023-03-01", "2024-02-29"),
    )
    assert_rows(
        [rows["FY2025", date(2024, 3, 1)]],
        query_date_range(claims, "2024-03-01", "2024-03-31"),
    )


def test_run_rate_and_trend_reject_non_additive_measures(claims):
    with pytest.raises(RequestError, match="does not add up"):
        periods.run_rate(
            claims, "claim_date", date(2024, 1, 1), {"patients": "unique_patients"}
        )
    with pytest.raises(RequestError, match="does not add up"):
        periods.monthly_trend(claims, "claim_date", "payment_rate")


def test_explicit_as_of_date_overwrites_stored_reporting_period(
    spark, awkward_dir, target
):
    mart.reporting_period(spark, awkward_dir, target)
    mart.reporting_period(spark, awkward_dir, target, as_of=date(2024, 2, 10))
    assert_rows(
        target[mart.PERIOD_TABLE],
        [(date(2024, 2, 10), date(2024, 2, 1), date(2024, 2, 29), 10, 29)],
    )


def test_mart_views_use_as_of_date_from_latest_refresh(spark, sample_dir, target):
    as_of, month = date(2024, 6, 15), date(2024, 6, 1)
    outlook_df = mart.finance_mart_refresh(spark, sample_dir, target, as_of)
    mtd_billed = outlook_df.groupBy().sum("mtd_billed").first()[0]
    checks_by_view = {
        "vw_mtd_metrics": (
            "max(span_end)",
            "sum(total_billed) FILTER (WHERE span = 'current')",
            as_of,
        ),
        "vw_projection_metrics": ("max(as_of_date)", "sum(mtd_billed)", as_of),
        "vw_variance_metrics": (
            "max(month) FILTER (WHERE actual IS NOT NULL)",
            f"sum(actual) FILTER (WHERE month = '{month}')",
            month,
        ),
        "vw_trend_metrics": (
            "max(month)",
            f"sum(total_billed) FILTER (WHERE month = '{month}')",
            month,
        ),
    }
    for view, (max_date_expr, mtd_billed_expr, expected_date) in checks_by_view.items():
        assert_rows(
            target[view].selectExpr(max_date_expr, mtd_billed_expr),
            [(expected_date, mtd_billed)],
        )

    mart.finance_mart_refresh(spark, sample_dir, simulate_restart(target))
    for report in PERIOD_REPORTS:
        assert_matches_sql(
            read_published_report(target, report), sample_dir, expected_sql(report)
        )
    assert target[mart.PERIOD_TABLE].count() == 1
    assert target[mart.CATALOG_TABLE].where("definition <> ''").count() == 20


def test_mart_views_reflect_new_as_of_date_without_republishing(
    spark, awkward_dir, target
):
    as_of = date(2024, 2, 29)
    mart.publish_mart(spark, awkward_dir, target)
    mart.reporting_period(spark, awkward_dir, target, as_of)
    for report in PERIOD_REPORTS:
        expected_df = report(spark, awkward_dir, as_of)
        assert read_published_report(target, report).dtypes == expected_df.dtypes
        assert_rows(read_published_report(target, report), expected_df)
    assert "GreaterThanOrEqual(claim_date," in physical_plan(
        target["vw_projection_metrics"]
    )
