"""Tests that memory-intensive steps scale task count, not task size, with the input, without changing results."""

import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from starmetrics.jobs import JOBS, expected_sql
from starmetrics.operators.aggregates import Aggregate, aggregate
from starmetrics.operators.sizing import (
    TASK_MEMORY_SETTING,
    spread,
    estimate_tasks,
    estimate_tasks_for_wide_rows,
)
from starmetrics.operators.subtotals import cube_levels, subtotals
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    assert_rows,
    physical_plan,
    write_tables,
)

KEYS = ["a", "b", "c"]
CUBE = list(cube_levels(KEYS).values())
AGGREGATES = [
    Aggregate("total", "sum", "id"),
    Aggregate("orders", "count_distinct", "id DIV 2"),
    Aggregate("guests", "count_distinct", "guest"),
    Aggregate("early_guests", "count_distinct", "guest", where="id < 900"),
]


def visits(spark, num_rows):
    """Build a skewed DataFrame where a third of the rows have guest 7, with some null guests and grouping keys."""
    guest_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 <> 0 THEN id % 499 END AS guest"
    )
    return spark.range(0, num_rows, 1, 16).selectExpr(
        "id", guest_expr, "nullif(id % 2, 0) AS a", "id % 5 AS b", "id % 4 AS c"
    )


@pytest.fixture
def little_memory(spark, configure):
    configure(
        {TASK_MEMORY_SETTING: str(100_000 // spark.sparkContext.defaultParallelism)}
    )


def test_cube_sort_task_count_scales_linearly_with_row_count(spark):
    def count_sort_tasks(num_rows):
        plan = physical_plan(subtotals(visits(spark, num_rows), CUBE, AGGREGATES))
        return int(
            re.search(r"Exchange hashpartitioning\(_id\S+ _slot\S+ (\d+)\)", plan)[1]
        )

    assert count_sort_tasks(10**8) == pytest.approx(
        10 * count_sort_tasks(10**7), rel=0.01
    )


def test_cube_with_low_task_memory_matches_native_spark(spark, little_memory):
    visits_df = visits(spark, 1000)
    expected_df = visits_df.cube(*KEYS).agg(*[expr(agg.sql()) for agg in AGGREGATES])
    result_df = subtotals(visits_df, CUBE, AGGREGATES).select(*expected_df.columns)
    assert physical_plan(result_df).count("REPARTITION_BY_NUM") == 2
    assert_rows(result_df, expected_df)


def test_merge_by_id_task_count_scales_linearly_with_row_count(spark, configure):
    def count_merge_tasks(num_rows):
        plan = physical_plan(aggregate(visits(spark, num_rows), KEYS, AGGREGATES))
        pre_expand_shuffle = re.search(
            r"Expand .*?Exchange hashpartitioning\(.*?(\d+)\), REPARTITION",
            plan,
            re.DOTALL,
        )
        return int(pre_expand_shuffle[1])

    configure({TASK_MEMORY_SETTING: str(16 * 2**20)})
    assert count_merge_tasks(10**8) == pytest.approx(
        10 * count_merge_tasks(10**7), rel=0.01
    )


@pytest.mark.parametrize("keys", [KEYS, []])
@pytest.mark.parametrize(
    "parts", [AGGREGATES, [*AGGREGATES, Aggregate("middle", "sql", "median(id)")]]
)
def test_distinct_counts_with_low_task_memory_match_native_spark(
    spark, little_memory, keys, parts
):
    visits_df = visits(spark, 1000)
    result_df = aggregate(visits_df, keys, parts)
    assert "REPARTITION_BY_NUM" in physical_plan(result_df)
    assert_rows(
        result_df, visits_df.groupBy(*keys).agg(*[expr(agg.sql()) for agg in parts])
    )


def test_spread_distributes_hot_key_across_partitions(spark, little_memory):
    partition_sizes = (
        spread(visits(spark, 9000), ["guest"], 1)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_sizes) > 16
        and sum(row["count"] for row in partition_sizes) == 9000
    )
    assert max(row["count"] for row in partition_sizes) < 1000


def test_small_unknown_size_and_streaming_inputs_are_not_repartitioned(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.emptyRDD(), "value bigint"
    )
    for df in (
        spark.range(1000).toDF("value"),
        unknown_size_df,
        spark.readStream.format("rate").load(),
    ):
        assert estimate_tasks(df, 100) is None
        assert spread(df, ["value"], 100) is df


@pytest.mark.parametrize(
    ("needed", "taken"), [(200, 200), (201, 200), (800, 200), (801, 801)]
)
def test_wide_rows_use_bypass_merge_shuffle_while_tasks_are_small_enough(
    spark, needed, taken
):
    df = spark.range(needed * 2**20)
    assert (estimate_tasks(df, 1), estimate_tasks_for_wide_rows(df, 1)) == (
        needed,
        taken,
    )


def test_large_summary_shuffles_keys_once_before_explode(
    spark, sample_dir, every_input_is_large
):
    job = JOBS["claims_summary_view"]
    summary_df = job(spark, sample_dir)
    post_explode_plan, pre_explode_plan = physical_plan(summary_df).split(
        "Generate explode"
    )
    assert "Exchange" not in post_explode_plan
    assert pre_explode_plan.count("Exchange hashpartitioning(_keys") == 1
    assert_matches_sql(summary_df, sample_dir, expected_sql(job))


@pytest.mark.parametrize(
    ("in_hot_group", "by_group", "by_id"), [(0, 1, 0), (300, 1, 1), (900, 0, 1)]
)
def test_summary_shuffles_hot_group_by_id(
    spark, tmp_path, configure, every_input_is_large, in_hot_group, by_group, by_id
):
    configure(CLUSTER_LIKE_CONF)
    claims = [
        {"claim_id": n // 3, "patient_id": n % 3 or None, "billed_amount": Decimal(n)}
        for n in range(1000)
    ]
    for n in range(in_hot_group, len(claims)):
        claims[n] |= {"claim_date": date(1900 + n // 5, 1, 1), "claim_status": "Denied"}
    data_dir = write_tables(tmp_path, fact_claims=claims)
    job = JOBS["claims_summary_view"]
    summary_df = job(spark, data_dir)
    plan = physical_plan(summary_df)
    assert plan.count("REPARTITION_BY_NUM") == by_group
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(_keys\S+ _groupingexpression", plan)
        )
        == by_id
    )
    assert_matches_sql(summary_df, data_dir, expected_sql(job))


@pytest.mark.parametrize(
    "name",
    [
        "claims_summary_view",
        "finance_mart_reanchor",
        "claims_demographic_cube",
        "age_groups_by_caller",
    ],
)
def test_job_with_low_task_memory_matches_expected_sql(
    spark, awkward_dir, every_input_is_large, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, expected_sql(JOBS[name])
    )
