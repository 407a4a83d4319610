"""Tests for user-defined requests and metric models, submitted through files and the CLI."""

import json

import pytest
import yaml

from starmetrics import session
from starmetrics.adhoc.requests import STANDING_REQUESTS, metric_model_requests
from starmetrics.cli import main
from starmetrics.jobs import JOBS
from tests.helpers import assert_matches_sql, assert_rows, run_sql


@pytest.fixture
def command(spark, configure, capsys):
    """Provide a function that runs the CLI in the current Spark session and returns its stdout."""
    configure(session.DEFAULTS)

    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def get_request_results(rows, request_name, measure):
    matching_rows = [
        row for row in rows if (row.request, row.measure) == (request_name, measure)
    ]
    return [
        (
            *json.loads(row.dimensions).values(),
            row.value and float(row.value),
            row.position,
        )
        for row in matching_rows
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_all_standing_requests_succeed(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = metric_model_requests(spark, data_dir, str(STANDING_REQUESTS)).collect()
    expected_queries = {
        (
            "orders_by_status",
            "order_count",
        ): "SELECT order_status, count(*), NULL FROM fact_sales GROUP BY 1",
        (
            "support_totals",
            "avg_csat",
        ): "SELECT avg(csat_score), NULL FROM fact_support_tickets_raw",
        ("recent_margin_by_segment", "total_revenue"): """
            SELECT segment, if(month(order_date) < 7, 'H1', 'H2'), sum(revenue)::DOUBLE,
                rank() OVER (ORDER BY sum(revenue) DESC)
            FROM fact_sales JOIN dim_customers USING (customer_id)
            SEMI JOIN dim_products USING (product_id) SEMI JOIN dim_sales_reps USING (rep_id)
            WHERE year(order_date) = 2025 GROUP BY 1, 2
        """,
        ("budget_by_region", "Amount per Site"): """
            SELECT year(budget_month), region, sum(budget_amount) / nullif(count(DISTINCT facility_id), 0), NULL
            FROM fact_financial_budget LEFT JOIN dim_facilities USING (facility_id) GROUP BY 1, 2
        """,
    }
    assert not any(row.refusal for row in rows)
    for (name, measure), query in expected_queries.items():
        assert_rows(
            get_request_results(rows, name, measure), run_sql(data_dir, query)[1]
        )


def test_invalid_requests_are_rejected_without_blocking_valid_requests(
    spark, sample_dir, tmp_path
):
    (tmp_path / "unfit.yaml").write_text(
        "source: fact_sales\nmeasures: [{name: m, sum: no_such_column}]"
    )
    (tmp_path / "sourceless.yaml").write_text(
        "source: no_such_table\nmeasures: [{name: m, count: 1}]"
    )
    (tmp_path / "failing.yaml").write_text(
        "source: fact_sales\nmeasures: [{name: m, sum: int(order_status)}]"
    )
    (tmp_path / "prying.yaml").write_text(
        "source: fact_sales\ndimensions: [{name: d, expr: (SELECT max(ssn) FROM t)}]"
    )
    invalid_requests = {
        "names no field": {"model": "sales", "measures": ["turnover"]},
        "is a measure": {"model": "sales", "by": ["total_revenue"]},
        "not a valid expression": {
            "model": "claims",
            "measures": ["claims"],
            "where": "ssn LIKE '9%'",
        },
        "must be a list": {"model": "sales", "measures": "order_count"},
        "must hold text": {
            "model": "sales",
            "by": ["rep_id"],
            "order_by": {"rep_id": ["desc"]},
        },
        "plain values": {
            "model": "sales",
            "by": ["rep_id"],
            "slice": {"rep_id": {"above": 3}},
        },
        "CAST_INVALID_INPUT": {"model": "failing.yaml", "measures": ["m"]},
        "'last'": {
            "model": "claims",
            "measures": ["claims"],
            "slice": {"claim_year": "last"},
        },
        "own tables": {"model": "prying.yaml", "by": ["d"]},
        "no subquery": {
            "model": "sales",
            "by": ["rep_id"],
            "where": "EXISTS (FROM parquet.`/anywhere`)",
        },
        "has no key 'limit'": {"model": "sales", "limit": 3},
        "must be a mapping": "sales",
        "neither a file": {"model": "nowhere"},
        "no_such_column": {"model": "unfit.yaml", "measures": ["m"]},
        "no_such_table": {"model": "sourceless.yaml", "measures": ["m"]},
    }
    valid_request = {"name": "sound", "model": "support", "measures": ["ticket_count"]}
    (tmp_path / "requests.yaml").write_text(
        yaml.safe_dump([*invalid_requests.values(), valid_request])
    )

    rows = {
        row.request: row
        for row in metric_model_requests(
            spark, sample_dir, tmp_path / "requests.yaml"
        ).collect()
    }
    assert int(rows["sound"].value) > 0
    for request_id, reason in enumerate(invalid_requests, start=1):
        assert (
            reason in rows[str(request_id)].refusal
            and "_column_0" not in rows[str(request_id)].refusal
        )


@pytest.fixture(scope="module")
def stored_answers(spark, sample_dir):
    return metric_model_requests(spark, sample_dir).collect()


def test_each_invalid_stored_request_is_rejected_once_with_reason(stored_answers):
    ids_by_reason = {
        "not a valid expression": [301],
        "CAST_INVALID_INPUT": [302, 318],
        "name of a table": [303, 334],
        "does not fit its tables": [306, 327],
        "is a measure": [307, 316],
        "names no field": [309, 312, 315, 326],
        "more than once": [310],
        "several rows for a key": [311],
        "no model": [319],
        "is a dimension": [322],
        "in a circle": [328],
        "could mean": [332],
    }
    errors = [(int(row.request), row.refusal) for row in stored_answers if row.refusal]
    assert {
        reason: sorted(key for key, msg in errors if reason in msg)
        for reason in ids_by_reason
    } == ids_by_reason
    assert len(errors) == sum(map(len, ids_by_reason.values()))


@pytest.mark.parametrize(
    ("request_id", "measure", "query"),
    [
        (304, "last_order", "SELECT max(order_date) FROM fact_sales"),
        (304, "surplus", "SELECT sum(revenue) - sum(cost) FROM fact_sales"),
        (
            321,
            "planned",
            "SELECT year(budget_month), procedure_category, sum(budget_amount) FROM fact_financial_budget",
        ),
        (324, "members", "SELECT if(dob IS NULL, NULL, 1), count(*) FROM dim_patients"),
        (333, "members", "SELECT month(dob), count(*) FROM dim_patients"),
        (325, "order_rows", "SELECT 0"),
        (
            320,
            "list_worth",
            """
            SELECT strftime(order_date, '%Y-%m-01'), industry, sum(quantity * list_price)
            FROM fact_sales LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id)
            WHERE year(order_date) = 2025 AND upper(trim(order_status)) IN ('COMPLETED', 'PENDING')
            """,
        ),
    ],
)
def test_stored_requests_return_exact_results_for_each_caller(
    stored_answers, sample_dir, request_id, measure, query
):
    matching_rows = [
        row
        for row in stored_answers
        if (row.request, row.measure) == (str(request_id), measure)
    ]
    sql_rows = run_sql(sample_dir, f"{query} GROUP BY ALL")[1]
    expected = [
        (*keys, None if value is None else str(value)) for *keys, value in sql_rows
    ]
    assert_rows(
        [(*json.loads(row.dimensions).values(), row.value) for row in matching_rows],
        expected,
    )


def test_custom_model_applies_patient_column_masks(command, sample_dir, tmp_path):
    model_path = tmp_path / "people.yaml"
    model_path.write_text(
        "source: dim_patients\ndimensions: [{name: start, expr: 'left(ssn, 3)'}]"
    )
    query_args = ["query", model_path, "--data", sample_dir, "--by", "start"]
    assert "***" in command(*query_args) and "9" not in command(*query_args)
    assert "***" not in command(*query_args, "--group", "admins")


def test_cli_writes_full_query_result(spark, command, sample_dir, tmp_path):
    options = [
        "--measures",
        "charges",
        "--by",
        "status",
        "--where",
        "claim_year = 2024",
        "--order-by",
        "charges:desc",
    ]
    command(
        "query", "claims", "--data", sample_dir, *options, "--output", tmp_path / "out"
    )
    query = """
        SELECT claim_status, sum(billed_amount) AS total_billed
        FROM fact_claims WHERE year(claim_date) = 2024 GROUP BY 1
    """
    assert_matches_sql(spark.read.parquet(str(tmp_path / "out")), sample_dir, query)


def test_cli_writes_job_output_to_target(spark, command, sample_dir, tmp_path):
    options = [
        "--target",
        tmp_path / "mart",
        "--namespace",
        "from_cli",
        "--as-of",
        "2024-02-10",
    ]
    assert "2024-02-29" in command(
        "run", "reporting_period", "--data", sample_dir, *options
    )
    assert spark.table("from_cli.reporting_period").first().days_elapsed == 10


def test_cli_lists_jobs_and_describes_models(command, sample_dir):
    assert [line.split()[0] for line in command("list").splitlines()] == list(JOBS)
    assert "decimal(38,8)" in command("describe", "sales", "--data", sample_dir)


def test_cli_rejects_unsupported_job_option(command, sample_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        command("run", "monthly_revenue", "--data", sample_dir, "--year", "2024")
    assert "does not take --year" in capsys.readouterr().err
