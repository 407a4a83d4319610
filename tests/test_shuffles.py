"""Tests that shuffles are minimized and carry surrogate keys instead of labels, without changing results.

All names and claims are synthetic test data.
"""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from starmetrics.healthcare.publishing import CLAIMS_SUMMARY, claims_summary_view
from starmetrics.healthcare.reports import provider_scorecard
from starmetrics.healthcare.star import FACILITIES, claims_view, healthcare_tables
from starmetrics.jobs import expected_sql
from starmetrics.operators import listings
from starmetrics.operators.aggregates import Aggregate
from starmetrics.operators.lookups import BROADCAST_LIMIT_SETTING
from starmetrics.operators.sizing import DEFAULT_TASK_MEMORY, TASK_MEMORY_SETTING
from starmetrics.operators.subtotals import cube_levels, subtotals
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    add_file,
    assert_matches_sql,
    assert_rows,
    physical_plan,
    write_tables,
)

# Facilities 1 and 2 share labels, 3 is partially labeled and 4 has no labels. Facility 5 has no dimension row.
FACILITY_ROWS = [
    {"facility_id": 1, "facility_name": "Ode", "region": "West"},
    {"facility_id": 2, "facility_name": "Ode", "region": "West"},
    {"facility_id": 3, "facility_name": "Ode"},
    {"facility_id": 4},
]

# Providers 1 and 2 share a name, 3 has no labels, 4 is duplicated, and IDs from 200 up have no dimension row.
PROVIDER_ROWS = [
    {"provider_id": 1, "provider_name": "Ode", "specialty": "Skin"},
    {"provider_id": 2, "provider_name": "Ode", "specialty": "Skin"},
    {"provider_id": 3},
    *({"provider_id": n, "provider_name": f"Pim {n}"} for n in (4, *range(4, 200))),
]

CUBE = list(cube_levels(["shop", "till"]).values())
AGGREGATES = [
    Aggregate("total", "sum", "id"),
    Aggregate("orders", "count_distinct", "id DIV 4"),
    Aggregate("guests", "count_distinct", "guest"),
    Aggregate("early_guests", "count_distinct", "guest", where="id < 900"),
]


def make_claim_lines(num_rows):
    """Build claim lines whose claim and patient IDs repeat across facilities, with nulls in every nullable column."""
    return [
        {
            "claim_id": n // 4,
            "patient_id": n % 7 or None,
            "facility_id": n % 6 or None,
            "claim_date": date(2020 + n // 60, 1 + n // 5 % 12, 1) if n % 5 else None,
            "claim_status": ("Denied", "Paid", None)[n // 3 % 3],
            "is_readmission": (True, False, None)[n // 2 % 3],
            "billed_amount": Decimal(n) if n % 11 else None,
        }
        for n in range(num_rows)
    ]


def make_provider_claim_lines(num_hot_rows=0):
    """Build duplicated claim lines whose claim and patient IDs are shared by same-name and unmatched providers."""
    lines = enumerate(make_claim_lines(1000))
    return [
        line | {"provider_id": 9 if n >= 1000 - num_hot_rows else n % 205 or None}
        for n, line in lines
    ] * 2


def make_purchases(spark, of_one_guest=0):
    """Build purchases whose IDs repeat within and across cube cells, with some null guests and grouping keys."""
    guest_expr = f"if(id < {of_one_guest}, 7, nullif(id % 500, 0)) AS guest"
    shop_expr = "nullif('shop ' || id DIV 2 % 3, 'shop 0') AS shop"
    return spark.range(2000).selectExpr(
        "id", guest_expr, shop_expr, "nullif(id DIV 2 % 5, 0) AS till"
    )


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def test_summary_shuffles_surrogate_keys_and_derived_values_instead_of_labels(
    spark, sample_dir, every_input_is_large
):
    summary_df = claims_summary_view(spark, sample_dir)
    keys = re.search(r"struct\((.*) AS _keys", physical_plan(summary_df))[1]
    assert "_number_facility" in keys and not re.search(
        "facility_name|quarter_label|procedure_category", keys
    )
    (claim_columns,) = [
        columns for columns in get_shuffle_columns(summary_df) if "claim_id" in columns
    ]
    assert not claim_columns & {"proc", "claim_status"}


def test_surrogate_key_summary_groups_by_labels_and_sees_lookup_updates(
    spark, tmp_path, target, every_input_is_large
):
    data_dir = write_tables(
        tmp_path / "data",
        fact_claims=make_claim_lines(900),
        dim_facilities=FACILITY_ROWS,
    )
    assert_matches_sql(
        claims_summary_view(spark, data_dir, target),
        data_dir,
        expected_sql(claims_summary_view),
    )
    add_file(Path(data_dir), FACILITIES, [{"facility_id": 5, "facility_name": "Ab"}])
    assert_matches_sql(
        target[CLAIMS_SUMMARY.name], data_dir, expected_sql(claims_summary_view)
    )


def test_summary_matches_join_semantics_for_duplicate_lookup_keys(spark, tmp_path):
    facilities = [
        *FACILITY_ROWS,
        FACILITY_ROWS[0],
        {"facility_id": 3, "facility_name": "Pim"},
    ]
    data_dir = write_tables(
        tmp_path, fact_claims=make_claim_lines(90), dim_facilities=facilities
    )
    assert_rows(
        claims_summary_view(spark, data_dir),
        CLAIMS_SUMMARY.frame(healthcare_tables(spark, data_dir)),
    )


@pytest.mark.parametrize("limit", ["0", "10000000"])
def test_summary_skips_surrogate_keys_for_shuffled_lookups(
    spark, sample_dir, configure, limit
):
    configure(CLUSTER_LIKE_CONF | {BROADCAST_LIMIT_SETTING: limit})
    assert "dense_rank" not in physical_plan(claims_summary_view(spark, sample_dir))


def test_large_cube_shuffles_ids_once_without_grouping_keys(
    spark, every_input_is_large
):
    id_shuffles = [
        columns
        for columns in get_shuffle_columns(
            subtotals(make_purchases(spark), CUBE, AGGREGATES)
        )
        if "_id" in columns
    ]
    assert id_shuffles == [{"_cell", "_slot", "_id"}]


@pytest.mark.parametrize(
    ("sets", "most_cells"), [(CUBE, 15), ([["shop"], ["till"]], 14)]
)
def test_large_subtotals_preaggregate_hot_id_and_broadcast_only_within_cell_limit(
    spark, every_input_is_large, monkeypatch, sets, most_cells
):
    monkeypatch.setattr(
        "starmetrics.operators.subtotals.MOST_NUMBERED_CELLS", most_cells
    )
    purchases_df = make_purchases(spark, of_one_guest=400)
    expected_df = purchases_df.groupingSets(sets, "shop", "till").agg(
        *[expr(agg.sql()) for agg in AGGREGATES]
    )
    result_df = subtotals(purchases_df, sets, AGGREGATES).select(*expected_df.columns)
    assert re.search(
        r"HashAggregate\(keys=.*_id#\S+ functions=\[\]", physical_plan(result_df)
    )
    assert ("BroadcastExchange" in physical_plan(result_df)) == (most_cells == 15)
    assert_rows(result_df, expected_df)


def test_large_cube_keeps_grand_total_when_all_rows_are_filtered_out(
    spark, every_input_is_large
):
    result_df = subtotals(make_purchases(spark).where("guest < 0"), CUBE, AGGREGATES)
    assert_rows(
        result_df.select("shop", "till", "total", "guests"), [(None, None, None, 0)]
    )


def test_large_scorecard_shuffles_claims_once_without_labels(
    spark, tmp_path, configure, every_input_is_large
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            BROADCAST_LIMIT_SETTING: "1000000",
        }
    )
    data_dir = write_tables(
        tmp_path, fact_claims=make_provider_claim_lines(), dim_providers=PROVIDER_ROWS
    )
    with patch.object(
        listings, "materialize", wraps=listings.materialize
    ) as materialize_spy:
        scorecard_df = provider_scorecard(spark, data_dir)
    step_dfs = [
        scorecard_df,
        *(call.args[0] for call in materialize_spy.call_args_list),
    ]
    (claim_columns,) = [
        columns
        for df in step_dfs
        if "fact_claims" in physical_plan(df)
        for columns in get_shuffle_columns(df)
    ]
    assert {name for name in claim_columns if "_passes" not in name} == {
        "_keys",
        "claim_id",
        "patient_id",
        "billed_amount",
    }
    assert_matches_sql(scorecard_df, data_dir, expected_sql(provider_scorecard))


def test_large_and_small_scorecard_plans_agree_with_hot_provider_and_duplicate_ids(
    spark, tmp_path, configure, every_input_is_large
):
    configure(CLUSTER_LIKE_CONF)
    # Duplicate provider IDs: 5 has the same label but differs in another column, and 6 has a different label.
    duplicates = [
        {"provider_id": 5, "provider_name": "Pim 5", "npi_number": "0"},
        PROVIDER_ROWS[0] | {"provider_id": 6},
    ]
    data_dir = write_tables(
        tmp_path,
        fact_claims=make_provider_claim_lines(200),
        dim_providers=PROVIDER_ROWS + duplicates,
    )
    large_plan_df = provider_scorecard(spark, data_dir)
    assert "LeftAnti" in physical_plan(large_plan_df)
    configure({TASK_MEMORY_SETTING: str(DEFAULT_TASK_MEMORY)})
    assert_rows(large_plan_df, provider_scorecard(spark, data_dir))


def test_large_scorecard_without_claims_is_empty(spark, tmp_path, every_input_is_large):
    assert provider_scorecard(
        spark, write_tables(tmp_path, dim_providers=PROVIDER_ROWS)
    ).isEmpty()


def test_lookup_is_joined_first_when_low_cardinality_or_used_in_filter(
    spark, tmp_path, every_input_is_large
):
    view = claims_view(
        spark,
        write_tables(
            tmp_path,
            fact_claims=make_provider_claim_lines(),
            dim_providers=PROVIDER_ROWS,
        ),
    )
    for query_view, dimension in (view, "specialty"), (
        view.where("specialty = 'Skin'"),
        "provider_name",
    ):
        assert "fact_claims" in physical_plan(
            query_view.query(["claim_count"], [dimension])
        )
