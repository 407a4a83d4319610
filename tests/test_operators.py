"""Tests for distributed operators against brute-force results, on inputs with hot keys, ties and nulls."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, median, spark_partition_id

from starmetrics.operators.components import (
    connected_components,
    build_edges_from_shared_keys,
)
from starmetrics.operators.layouts import align_on_keys
from starmetrics.operators.lookups import (
    BROADCAST_LIMIT_SETTING,
    assign_round_robin,
    hot_keys_sql,
    is_broadcastable,
    lookup,
)
from starmetrics.operators.medians import exact_median
from starmetrics.operators.ranking import top_n_per_group, with_global_rank
from starmetrics.operators.spans import daily_headcount
from tests.helpers import CLUSTER_LIKE_CONF, assert_rows, executed_plan, frame

FEW_EXAMPLES = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture
def skewed(spark):
    """Return 30,000 skewed rows (a third with key 7, about a tenth null) and a lookup table missing some keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 7 <> 0 THEN id % 5000 END AS k"
    lookup_df = spark.range(4000).selectExpr("nullif(id, 0) AS k", "id * 2 AS v")
    return spark.range(30_000).selectExpr("id", key_expr), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_skew_join_matches_plain_join(skewed, configure, how, match_nulls):
    df, lookup_df = skewed
    configure(CLUSTER_LIKE_CONF)
    result_df = lookup(df, lookup_df, ["k"], how, match_nulls=match_nulls)
    condition = expr("k <=> theirs" if match_nulls else "k = theirs")
    assert_rows(
        result_df,
        df.join(lookup_df.withColumnRenamed("k", "theirs"), condition, how).select(
            *result_df.columns
        ),
    )


def test_lookup_spreads_hot_key_across_partitions(skewed, configure):
    df, lookup_df = skewed
    configure(CLUSTER_LIKE_CONF | {"spark.sql.adaptive.enabled": "false"})
    partition_counts_df = (
        lookup(df.repartition(8), lookup_df, ["k"], "left")
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 3000


def test_more_shuffle_partitions_lower_hot_key_threshold(spark, configure):
    df = spark.range(100_000).selectExpr("if(id % 200 = 0, 0, id) AS id")
    configure(CLUSTER_LIKE_CONF)
    assert hot_keys_sql(df, spark.range(9), ["id"]) is None
    configure({"spark.sql.shuffle.partitions": "1000"})
    assert df.where(hot_keys_sql(df, spark.range(9), ["id"])).count() == 500


def test_exact_median_matches_builtin_for_ties_negatives_and_close_values(skewed):
    value_expr = "CASE id % 4 WHEN 0 THEN k WHEN 1 THEN 1e9 + k WHEN 2 THEN 900 - k ELSE 1e6 * (id % 8 - 5) END AS v"
    df = skewed[0].selectExpr("nullif(id % 4, 0) AS g", value_expr).where("id > 0")
    assert_rows(exact_median(df, ["g"], "v"), df.groupBy("g").agg(median("v")))


def test_lookup_broadcasts_only_within_size_limit(spark, configure):
    df = spark.range(30_000)
    lookup_df = spark.range(1000)
    configure(CLUSTER_LIKE_CONF | {BROADCAST_LIMIT_SETTING: "8000"})
    assert "BroadcastHashJoin" in executed_plan(lookup(df, lookup_df, ["id"]))
    configure({BROADCAST_LIMIT_SETTING: "7999"})
    assert "Broadcast" not in executed_plan(lookup(df, lookup_df, ["id"]))


@pytest.mark.parametrize(
    ("threshold", "small"), [("8k", True), ("7k", False), ("-1", False)]
)
def test_broadcast_limit_defaults_to_session_threshold(
    spark, configure, threshold, small
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert is_broadcastable(spark.range(1000)) == small


def test_skew_join_matches_keys_of_different_types(skewed, configure):
    df, lookup_df = skewed
    configure(CLUSTER_LIKE_CONF)
    int_lookup_df = lookup_df.withColumn("k", col("k").cast("int"))
    assert lookup(df, int_lookup_df, ["k"]).count() == df.join(lookup_df, "k").count()


def test_assigns_rows_round_robin_within_group(spark):
    df = frame(
        spark,
        "n bigint, team string",
        [(0, "a"), (1, "a"), (5, "a"), (-1, "a"), (8, "b"), (1, "c")],
    )
    members_df = frame(
        spark,
        "team string, who int",
        [("a", 30), ("a", 10), ("a", 20), ("b", 5), (None, 6)],
    )
    assigned_df = assign_round_robin(df, members_df, "team", "who", "n").select(
        "n", "who"
    )
    assert_rows(assigned_df, [(0, 10), (1, 20), (5, 30), (-1, 30), (8, 5), (1, None)])


@pytest.mark.parametrize(
    "order", [{"k": "desc"}, {"k": "asc"}, {"half": "desc", "k": "asc"}]
)
def test_global_rank_matches_window_rank_without_single_partition(
    skewed, configure, order
):
    df = skewed[0].withColumn("half", col("id") % 2)
    configure(CLUSTER_LIKE_CONF)
    order_by_sql = ", ".join(
        f"{name} {direction} NULLS LAST" for name, direction in order.items()
    )
    result_df = with_global_rank(df, order).select("id", "position")
    assert "SinglePartition" not in executed_plan(result_df)
    assert_rows(
        result_df, df.selectExpr("id", f"rank() OVER (ORDER BY {order_by_sql})")
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed[0].where("k = 7"), ["k"], {"id": "desc"}, 2)
    assert "row_number(), 2, Partial" in executed_plan(top_df)
    assert_rows(top_df, [(29997, 7, 1), (29994, 7, 2)])


def test_align_on_keys_matches_null_keys_and_keeps_unmatched_rows(spark):
    left_df = frame(spark, "k string, a int", [("x", 1), (None, 2)])
    right_df = frame(spark, "k string, b int", [("y", 3), (None, 4)])
    assert_rows(
        align_on_keys([left_df, right_df], ["k"]),
        [("x", 1, None), ("y", None, 3), (None, 2, 4)],
    )
    with pytest.raises(ValueError):
        align_on_keys([left_df, left_df], ["k"])


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", None]),
            st.sampled_from([1, 2, None]),
            st.integers(0, 20),
            st.integers(-1, 9),
        ),
        min_size=15,
    )
)
def test_daily_headcount_matches_brute_force(spark, stays):
    days = [date(2024, 2, 20) + timedelta(offset) for offset in range(-1, 31)]
    people_by_ward_day = defaultdict(set)
    for ward, person, start, length in stays:
        for offset in range(start, start + length) if person else ():
            people_by_ward_day[ward, days[offset + 1]].add(person)
    rows = [
        (ward, person, days[start + 1], days[start + length + 1])
        for ward, person, start, length in stays
    ]
    intervals_df = frame(spark, "ward string, person int, start date, stop date", rows)
    expected = [
        (*ward_day, len(people)) for ward_day, people in people_by_ward_day.items()
    ]
    assert_rows(
        daily_headcount(intervals_df, ["ward"], "person", "start", "stop"), expected
    )


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=20, max_size=40
    )
)
def test_connected_components_match_naive_union_find(spark, edges):
    component_by_id = {id_: {id_} for edge in edges for id_ in edge}
    for a, b in edges:
        merged = component_by_id[a] | component_by_id[b]
        component_by_id.update(dict.fromkeys(merged, merged))
    expected = [
        (id_, min(component))
        for id_, component in component_by_id.items()
        if id_ != min(component)
    ]
    assert_rows(connected_components(frame(spark, "a int, b int", edges)), expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_single_component(spark, shuffled):
    ids = random.Random(3).sample(range(1000), 1000) if shuffled else range(1000)
    components_df = connected_components(frame(spark, "a int, b int", pairwise(ids)))
    assert_rows(components_df, [(id_, 0) for id_ in range(1, 1000)])


def test_records_sharing_a_key_each_get_one_edge_to_min_id(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert_rows(
        build_edges_from_shared_keys(df, "id", "key"),
        [(id_, 0) for id_ in range(3, 9000, 3)],
    )
