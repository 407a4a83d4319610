"""Tests for MetricView query results, scan pruning and validation, using a small test model."""

from datetime import date
from decimal import Decimal

import pytest

from starmetrics import (
    MetricView,
    ModelError,
    RequestError,
    Summary,
    define_model,
    extend_model,
)
from starmetrics.healthcare.star import CLAIMS_MODEL, claims_view
from starmetrics.operators.subtotals import cube_levels
from starmetrics.plans.presentation import describe, formatted_report, metric_catalog
from starmetrics.retail.star import SALES_MODEL, retail_tables
from tests.helpers import CLUSTER_LIKE_CONF, assert_rows, executed_plan, frame

VISITS = define_model(
    {
        "source": "visits",
        "joins": [
            {"name": "shop", "source": "shops", "using": ["shop_id"]},
            {"name": "land", "source": "lands", "on": "shop.land_code = land.code"},
        ],
        "dimensions": [
            {"name": "day"},
            {"name": "year", "expr": "year(day)"},
            {"name": "decade", "expr": "year - year % 10"},
            {"name": "kind", "expr": "upper(source.kind)"},
            {"name": "Shop Kind", "expr": "shop.kind", "synonyms": ["format"]},
            {"name": "country", "expr": "land.name"},
        ],
        "measures": [
            {
                "name": "spent",
                "sum": "amount",
                "format": {"type": "currency"},
                "comment": "Money spent.",
            },
            {"name": "visits", "count": 1},
            {"name": "Web Spent", "sum": "amount", "where": "source.kind = 'web'"},
            {
                "name": "kiosk_guests",
                "count_distinct": "guest",
                "where": "shop.kind = 'kiosk'",
            },
            {"name": "guests", "count_distinct": "guest"},
            {"name": "shops", "count_distinct": "shop_id"},
            {"name": "typical", "mean": "amount"},
            {"name": "latest", "max": "day"},
            {
                "name": "per_guest",
                "ratio": ["spent", "guests"],
                "format": {"type": "currency"},
            },
            {
                "name": "per_visit",
                "ratio": ["spent", "visits"],
                "type": "decimal(10, 3)",
            },
            {
                "name": "offline",
                "expr": "MEASURE(spent) - coalesce(MEASURE(`Web Spent`), 0)",
            },
            {"name": "middle", "expr": "median(amount)"},
        ],
    }
)


@pytest.fixture(scope="module")
def view(spark):
    visits = [
        (date(2019, 5, 1), 1, "ann", "web", Decimal("1.00")),
        (date(2020, 5, 1), 1, "ann", "till", Decimal("1.01")),
        (date(2020, 5, 1), 1, "ann", "till", Decimal("1.01")),
        (date(2020, 6, 1), 2, "ann", "web", Decimal("4.00")),
        (date(2021, 6, 1), 2, "bo", "Web", Decimal("-1.99")),
        (date(2021, 6, 1), 9, None, "till", Decimal("8.00")),
        (None, None, "cy", None, None),
    ]
    tables = {
        "visits": frame(
            spark,
            "day date, shop_id int, guest string, kind string, amount decimal(6,2)",
            visits,
        ),
        "shops": frame(
            spark,
            "shop_id int, kind string, land_code string",
            [(1, "kiosk", "n"), (2, "hall", "s")],
        ),
        "lands": frame(
            spark, "code string, name string", [("n", "North"), ("s", None)]
        ),
    }
    return MetricView(VISITS, tables)


def test_measures_are_evaluated_at_requested_grain(view):
    measures = ["spent", "guests", "per_guest", "Web Spent", "kiosk_guests"]
    assert_rows(
        view.query(measures), [(Decimal("13.03"), 3, 13.03 / 3, Decimal("5.00"), 1)]
    )
    assert_rows(
        view.query(measures, ["format"]),
        [
            ("kiosk", Decimal("3.02"), 1, 3.02, Decimal("1.00"), 1),
            ("hall", Decimal("2.01"), 2, 1.005, Decimal("4.00"), 0),
            (None, Decimal("8.00"), 1, 8.0, None, 0),
        ],
    )


def test_filters_resolve_to_dimensions_and_measures_to_source_columns(view):
    assert_rows(
        view.where("kind = 'WEB'").query(["spent", "offline"]),
        [(Decimal("3.01"), Decimal("-1.99"))],
    )


def test_supports_chained_joins_and_derived_dimensions(view):
    assert_rows(
        view.slice({"country": "North"}).query(["visits"], ["decade"]),
        [(2010, 1), (2020, 2)],
    )


def test_supports_role_playing_dimensions(view):
    joins = [
        {"name": "here", "source": "shops", "using": ["shop_id"]},
        {
            "name": "next_door",
            "source": "shops",
            "on": "source.shop_id + 1 = next_door.shop_id",
        },
    ]
    dimensions = [
        {"name": join["name"], "expr": f"{join['name']}.kind"} for join in joins
    ]
    model = define_model({"source": "visits", "joins": joins, "dimensions": dimensions})
    pairs_df = MetricView(model, view.tables).query([], ["here", "next_door"])
    assert_rows(pairs_df, [("kiosk", "hall"), ("hall", None), (None, None)])


def test_dimension_can_share_name_with_function_or_interval_unit(view):
    condition = (
        "year = year(day - INTERVAL 1 YEAR) + 1 AND extract(year FROM day) > 2020"
    )
    assert_rows(view.where(condition).query(["visits"]), [(2,)])


def test_slice_keeps_nulls_only_when_selection_is_empty(view):
    assert_rows(view.slice({"year": [], "kind": None}).query(["visits"]), [(7,)])
    assert_rows(
        view.slice({"year": [2019, 2020, None], "kind": "WEB"}).query(["visits"]),
        [(2,)],
    )


def test_filter_with_no_matches_returns_one_total_row(view):
    assert_rows(
        view.where("year = 1").query(["visits", "spent", "guests", "per_guest"]),
        [(0, None, 0, None)],
    )


def test_results_are_sorted_with_nulls_last(view):
    result_df = view.query(["spent"], ["year"], order_by={"Spent": "desc"})
    assert [row.year for row in result_df.collect()] == [2020, 2021, 2019, None]


def test_dimension_only_query_returns_distinct_values(view):
    assert_rows(view.query([], ["kind"]), [("WEB",), ("TILL",), (None,)])


def test_source_rows_returns_fact_rows_matching_slice(view):
    source_df = view.slice({"format": "kiosk", "year": 2020}).source_rows()
    assert_rows(source_df, [(date(2020, 5, 1), 1, "ann", "till", Decimal("1.01"))] * 2)


@pytest.mark.parametrize(
    "measures", [VISITS.measure_names[:-1], ["guests"], ["spent"], ["middle", "guests"]]
)
def test_subtotals_match_direct_queries(view, measures):
    keys = ["year", "kind", "Shop Kind"]
    levels = cube_levels(keys)
    cube_rows = view.subtotals(measures, levels).collect()
    for label, group_by in levels.items():
        rows = [row for row in cube_rows if row.level == label]
        assert all(
            row[key] is None for row in rows for key in keys if key not in group_by
        )
        assert_rows(
            [[row[name] for name in (*group_by, *measures)] for row in rows],
            view.query(measures, group_by),
        )


@pytest.mark.parametrize(
    ("measure", "nothing"), [("guests", 0), ("spent", None), ("middle", None)]
)
def test_subtotals_return_grand_total_for_empty_input(view, measure, nothing):
    result_df = view.where("FALSE").subtotals(
        [measure], {"year": ["year"], "total": []}
    )
    assert_rows(result_df, [("total", None, nothing)])


def test_subtotals_accept_grand_total_as_only_level(view):
    assert_rows(view.subtotals(["guests"], {"total": []}), [("total", 3)])


def test_summary_rollup_matches_fact_query_and_rejects_distinct_counts(view):
    summary = Summary(
        "daily",
        VISITS,
        ["spent", "visits", "typical", "latest", "guests"],
        by=["day", "year"],
    )
    summary_view = summary.view(summary.with_parts(view.tables))
    measures = ["spent", "visits", "typical", "latest", "per_visit"]
    assert (
        summary_view.query(measures, ["year"]).dtypes
        == view.query(measures, ["year"]).dtypes
    )
    assert_rows(summary_view.query(measures, ["year"]), view.query(measures, ["year"]))
    for measure in "guests", "per_guest":
        with pytest.raises(RequestError):
            summary_view.query([measure], ["year"])


def test_formatted_ratio_is_rounded_from_exact_value(view):
    report_df = formatted_report(
        view.slice({"format": "hall"}), ["per_guest", "visits"], []
    )
    assert report_df.first().asDict() == {"Per Guest": "$1.01", "Visits": "2"}


def test_schema_and_catalog_include_field_metadata(spark, view):
    schema = view.query(["spent"], ["format"]).schema
    assert schema["Shop Kind"].metadata == {
        "display_name": "Shop Kind",
        "synonyms": ["format"],
    }
    assert schema["spent"].metadata["format"]["type"] == "currency"
    catalog = {
        row.metric: tuple(row)[1:6] for row in metric_catalog(spark, VISITS).collect()
    }
    assert catalog["spent"] == (
        "Spent",
        "currency",
        "Money spent.",
        "sum(amount)",
        True,
    )
    assert catalog["guests"] == (
        "Guests",
        "number",
        "count(DISTINCT guest)",
        "count(DISTINCT guest)",
        False,
    )
    assert ("per_visit", "measure", "decimal(10,3)", "Per Visit", "") in map(
        tuple, describe(view).collect()
    )


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        (lambda view: view.query([]), "at least one"),
        (lambda view: view.query(["*"]), "names no field"),
        (lambda view: view.query(["SUM(spent)"]), "names no field"),
        (lambda view: view.query(["year"]), "is a dimension"),
        (lambda view: view.query(["visits"], ["spent"]), "is a measure"),
        (lambda view: view.query(["spent", "Spent"]), "more than once"),
        (
            lambda view: view.query(["spent"], order_by={"year": "asc"}),
            "cannot sort by",
        ),
        (lambda view: view.query(["spent"], order_by={"spent": "up"}), "neither"),
        (lambda view: view.where("spent > 1"), "is a measure"),
        (
            lambda view: view.where("guest = 'ann'").query(["spent"]),
            "not a valid expression",
        ),
        (lambda view: view.where("year >").query(["spent"]), "not a valid expression"),
        (lambda view: view.with_dimensions(year="1"), "already has"),
    ],
)
def test_rejects_invalid_requests(view, request_, message):
    with pytest.raises(RequestError, match=message):
        request_(view)


@pytest.mark.parametrize(
    "fields",
    [
        {"dimensions": [{"name": "missing"}]},
        {"dimensions": [{"name": "unqualified", "expr": "land_code"}]},
        {"dimensions": [{"name": "aggregated", "expr": "sum(amount)"}]},
        {"measures": [{"name": "not_aggregated", "expr": "amount"}]},
        {"measures": [{"name": "unfinished", "expr": "sum(amount"}]},
        {"measures": [{"name": "aggregated_twice", "expr": "sum(MEASURE(spent))"}]},
    ],
)
def test_validation_rejects_invalid_field_expressions(view, fields):
    with pytest.raises(ModelError):
        MetricView(extend_model(VISITS, **fields), view.tables).validate()


def test_valid_models_pass_validation(spark, view, sample_dir):
    view.validate()
    claims_view(spark, sample_dir).validate()


def test_sql_measures_match_declarative_measure_values_and_types(spark, sample_dir):
    expressions = {
        "order_count": "count(*)",
        "revenue_completed": "sum(if(order_status = 'Completed', revenue, NULL))",
        "avg_order_value": "try_divide(sum(revenue), count(*))",
        "profit_margin": "try_divide(sum(profit), sum(revenue))",
    }
    measures = [{"name": name, "expr": expr} for name, expr in expressions.items()]
    sql_model = define_model(
        {
            "source": "fact_sales",
            "dimensions": [{"name": "rep_id"}],
            "measures": measures,
        }
    )
    tables = retail_tables(spark, sample_dir)
    actual_df, expected_df = (
        MetricView(model, tables).query(list(expressions), ["rep_id"])
        for model in (sql_model, SALES_MODEL)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df)


def test_claims_dimensions_do_not_drop_or_duplicate_rows(spark, awkward_dir):
    claims = claims_view(spark, awkward_dir)
    detail_df = claims.query(
        ["claim_rows", "total_billed"], [dim.name for dim in CLAIMS_MODEL.dimensions]
    )
    assert_rows(
        detail_df.groupBy().sum("claim_rows", "total_billed"),
        claims.query(["claim_rows", "total_billed"]),
    )


def test_query_prunes_joins_and_columns_and_pushes_down_date_filter(spark, sample_dir):
    recent_claims = claims_view(spark, sample_dir).where(
        "claim_date >= DATE '2025-01-01'"
    )
    plan = executed_plan(recent_claims.query(["total_paid"], ["payer"]))
    assert plan.count("FileScan") == 2
    assert (
        "ReadSchema: struct<patient_id:bigint,claim_date:date,paid_amount:decimal(18,2)>"
        in plan
    )
    assert "ReadSchema: struct<patient_id:bigint,insurance_type:string>" in plan
    assert "GreaterThanOrEqual(claim_date,2025-01-01)" in plan


def test_pushdown_and_pruning_apply_to_both_skew_join_scans(
    spark, sample_dir, configure
):
    configure(CLUSTER_LIKE_CONF)
    recent_claims = claims_view(spark, sample_dir).where(
        "claim_date >= DATE '2025-01-01'"
    )
    plan = executed_plan(recent_claims.query(["total_paid"], ["payer"]))
    assert (
        plan.count(
            "ReadSchema: struct<patient_id:bigint,claim_date:date,paid_amount:decimal(18,2)>"
        )
        == 2
    )
    assert plan.count("GreaterThanOrEqual(claim_date,2025-01-01)") == 2


def test_filter_resolves_dimensions_by_display_name_or_synonym(spark, awkward_dir):
    claims = claims_view(spark, awkward_dir)
    by_alias = claims.where(
        "(Payer <> 'payer' OR `service line` = 'Lab') AND status IS NOT NULL"
    )
    by_name = claims.where(
        "(insurance_type <> 'payer' OR procedure_category = 'Lab') AND claim_status IS NOT NULL"
    )
    assert_rows(by_alias.query(["claim_rows"]), by_name.query(["claim_rows"]))


@pytest.mark.parametrize(
    "condition",
    [
        "claim_year IN (2022, 2024) AND claim_status = 'Paid'",
        "claim_year = 2024 AND claim_status = 'Paid' OR claim_year = 2025",
        "NOT (claim_year >= 2023 AND claim_year < 2025)",
        "fiscal_year IS NULL OR fiscal_year = 'FY2024'",
        "fiscal_year > 'FY2023' AND claim_month <= '2025-01-15'",
        "quarter_label = 'none AND such'",
    ],
)
def test_date_pruning_for_period_filters_preserves_results(
    spark, awkward_dir, condition
):
    claims = claims_view(spark, awkward_dir)
    group_by = [
        "claim_year",
        "fiscal_year",
        "claim_month",
        "quarter_label",
        "claim_status",
    ]
    assert_rows(
        claims.where(condition).query(["claim_rows"], group_by),
        claims.query(["claim_rows"], group_by).where(condition),
    )


def test_skew_join_supports_differently_named_keys(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    definition = {
        "source": "facts",
        "joins": [{"name": "who", "source": "people", "on": "who.id = buyer"}],
        "dimensions": [{"name": "same_size", "expr": "size = who.size"}],
        "measures": [{"name": "n", "count": 1}],
    }
    tables = {
        "facts": spark.range(9000).selectExpr(
            "if(id % 3 = 0, 2, id) AS buyer", "0 AS size"
        ),
        "people": spark.range(6000).selectExpr("id", "id % 2 AS size"),
    }
    result_df = MetricView(define_model(definition), tables).query(["n"], ["same_size"])
    assert_rows(result_df, [(True, 5000), (False, 2000), (None, 2000)])
    assert "BroadcastHashJoin" in executed_plan(
        result_df
    ) and "SortMergeJoin" in executed_plan(result_df)
