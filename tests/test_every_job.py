"""Tests that all jobs match their expected SQL and produce scalable physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starmetrics.jobs import JOBS, expected_sql
from starmetrics.operators.lookups import BROADCAST_LIMIT_SETTING
from tests.helpers import CLUSTER_LIKE_CONF, assert_matches_sql, physical_plan

JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if expected_sql(job)]

# With these settings, the largest sample's customer, patient and provider tables exceed the broadcast limit.
LOW_BROADCAST_LIMIT_CONF = CLUSTER_LIKE_CONF | {BROADCAST_LIMIT_SETTING: "14000"}

CROSS_JOIN_OR_UDF_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)
# A single-partition shuffle is safe only after partial aggregation has reduced each task's output to one row.
SINGLE_PARTITION_PATTERN = re.compile(
    r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
)
# Only a fact table copy needs both columns of a pair, so any other scan that reads them is missing column pruning.
FULL_FACT_SCAN_PATTERN = re.compile(
    r"ReadSchema: .*(primary_diagnosis_code.*posted_at|discount_pct.*loaded_at)"
)
FACT_COPY_JOB = "retail_layer_migration"


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_expected_sql_on_sample_edge_case_and_empty_tables(
    spark, sample_dir, awkward_dir, empty_dir, name
):
    def check_job(data_dir):
        assert_matches_sql(
            JOBS[name](spark, data_dir), data_dir, expected_sql(JOBS[name])
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_job, [sample_dir, awkward_dir, empty_dir]))


@pytest.mark.parametrize("name", JOBS)
def test_job_is_correct_distributed_and_column_pruned_with_cluster_conf(
    spark, awkward_dir, configure, written_plans, name
):
    configure(CLUSTER_LIKE_CONF)
    result = JOBS[name](spark, awkward_dir)
    for plan in *written_plans, physical_plan(result):
        assert not CROSS_JOIN_OR_UDF_PATTERN.search(plan)
        assert not SINGLE_PARTITION_PATTERN.search(plan)
        assert (
            not FULL_FACT_SCAN_PATTERN.search(plan)
            or name == FACT_COPY_JOB
            and "Exchange" not in plan
        )
    if name in JOBS_WITH_EXPECTED_SQL:
        assert_matches_sql(result, awkward_dir, expected_sql(JOBS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "claims_summary_view",
        "age_groups_by_caller",
        "payer_denial_rates",
        "fiscal_ytd_metrics",
        "claims_demographic_cube",
    ],
)
def test_sums_and_distinct_counts_share_hot_and_cold_key_joins(
    spark, sample_data, configure, written_plans, name
):
    configure(LOW_BROADCAST_LIMIT_CONF)
    plans = [
        physical_plan(JOBS[name](spark, str(sample_data / "sf0.1"))),
        *written_plans,
    ]
    assert len(re.findall(r"FileScan .*fact_claims", "\n".join(plans))) == 2


@pytest.mark.parametrize(
    ("name", "day", "first", "last"),
    [
        ("sliced_sales_metrics", "order_date", "2025-01-01", "2025-12-31"),
        ("rep_revenue_ranking", "order_date", "2024-01-01", "2024-12-31"),
        ("claims_drill_through", "claim_date", "2024-10-01", "2025-09-30"),
    ],
)
def test_year_filter_is_pushed_down_as_date_range(
    spark, sample_dir, written_plans, name, day, first, last
):
    plans = "\n".join([physical_plan(JOBS[name](spark, sample_dir)), *written_plans])
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\({day},{first}\).*", plans)
    assert re.search(rf"PushedFilters: .*LessThanOrEqual\({day},{last}\)", plans)


@pytest.mark.parametrize(
    "name", ["sales_grand_totals", "category_revenue_margin", "monthly_revenue"]
)
def test_orders_are_preaggregated_before_customer_sort_merge_join(
    spark, sample_data, configure, name
):
    configure(LOW_BROADCAST_LIMIT_CONF | {BROADCAST_LIMIT_SETTING: "8000"})
    plan = physical_plan(JOBS[name](spark, str(sample_data / "sf0.1")))
    assert re.search(
        r"SortMergeJoin \S+ \[customer_id.*partial_sum\(revenue.*fact_sales",
        plan,
        re.DOTALL,
    )


def test_ticket_descriptions_are_shuffled_at_most_twice(
    spark, sample_dir, configure, written_plans
):
    configure(CLUSTER_LIKE_CONF)
    tickets = JOBS["ticket_list_newest_first"](spark, sample_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(
        tickets._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*issue_description", plan)) == 2
    assert not any(
        "issue_description" in written_plan for written_plan in written_plans
    )
