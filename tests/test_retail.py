"""Tests for retail job behavior beyond the returned rows, such as rebuilds, refreshes and sort order."""

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starmetrics import Tables
from starmetrics.jobs import expected_sql
from starmetrics.retail import dashboard, sales
from starmetrics.retail.bridges import category_revenue_bridge
from starmetrics.retail.build import build_retail_star, price_orders, retail_star_build
from starmetrics.retail.incremental import sales_summary_incremental_refresh
from starmetrics.retail.migration import retail_layer_migration
from starmetrics.retail.publishing import sales_summary_snapshot, sales_wrapper_view
from starmetrics.retail.stand_ins import with_placeholder_terms
from starmetrics.retail.star import ORDERS, retail_tables
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_rows,
    frame,
    simulate_restart,
    run_sql,
    write_tables,
)


def test_profit_is_computed_from_unrounded_revenue(spark):
    orders_df = frame(
        spark,
        "product_id int, quantity int, discount_pct decimal(2,2)",
        [(1, 1, Decimal("0.50"))],
    )
    prices = [(1, Decimal("0.05"), Decimal("0.10"))]
    priced_df = price_orders(
        orders_df,
        frame(
            spark, "product_id int, list_price decimal(7,2), cost decimal(7,2)", prices
        ),
    )
    assert_rows(
        priced_df.select("revenue", "cost", "profit"),
        [(Decimal("0.03"), Decimal("0.10"), Decimal("-0.08"))],
    )


def test_placeholder_order_cycle_has_expected_status_distribution(spark):
    orders_df = with_placeholder_terms(spark.range(1, 401).toDF("order_id"))
    status_counts = dict(orders_df.groupBy("order_status").count().collect())
    assert status_counts == {
        "Completed": 358,
        "Pending": 21,
        "Cancelled": 16,
        "Refunded": 5,
    }


def test_rebuild_overwrites_all_six_tables_and_returns_row_counts(
    spark, awkward_dir, sample_dir, target
):
    retail_star_build(spark, sample_dir, target)
    target, as_of = simulate_restart(target), date(2024, 2, 29)
    row_counts = build_retail_star(retail_tables(spark, awkward_dir), target, as_of)

    sources = {
        name: name
        for name in (
            "dim_customers",
            "dim_products",
            "dim_sales_reps",
            "fact_support_tickets_raw",
        )
    }
    sources["fact_sales"] = (
        f"({expected_sql(retail_star_build)}) WHERE order_date <= '{as_of}'"
    )
    expected = {
        name: len(run_sql(awkward_dir, f"FROM {source}")[1])
        for name, source in sources.items()
    }
    assert row_counts == expected | {"dim_dates": 1096}
    assert {name: target[name].count() for name in row_counts} == row_counts


def test_built_star_schema_is_queryable_but_cannot_be_rebuilt_in_place(
    spark, sample_dir, target
):
    order_count = (
        retail_star_build(spark, sample_dir, target)
        .where("year(order_date) >= 2023")
        .count()
    )
    assert (
        sales.sales_grand_totals(spark, str(target.location)).first().order_count
        == order_count
    )
    with pytest.raises(ValueError, match="both the input and the target"):
        retail_star_build(spark, str(target.location), target)


def test_snapshot_fully_overwrites_previous_snapshot(
    spark, awkward_dir, sample_dir, target
):
    sales_summary_snapshot(spark, sample_dir, target)
    snapshot_df = sales_summary_snapshot(spark, awkward_dir, target)
    assert_matches_sql(snapshot_df, awkward_dir, expected_sql(sales_summary_snapshot))


def test_incremental_refresh_reads_only_new_files_regardless_of_load_time(
    spark, tmp_path, target
):
    tables = generate_edge_case_rows()
    data_dir = tmp_path / "data"
    refresh = sales_summary_incremental_refresh
    orders = tables.pop(ORDERS.name)
    write_tables(data_dir, **tables)
    load_times = [
        datetime(2024, 1, 2),
        datetime(2026, 1, 1),
        datetime(2026, 1, 1),
        datetime(2024, 1, 1),
    ]
    for batch_index, loaded_at in enumerate(load_times):
        add_file(
            data_dir,
            ORDERS,
            [order | {"loaded_at": loaded_at} for order in orders[batch_index::4]],
        )
        with patch.object(
            Tables, "as_stored", autospec=True, side_effect=Tables.as_stored
        ) as read_spy:
            assert_matches_sql(
                refresh(spark, str(data_dir), target), data_dir, expected_sql(refresh)
            )
    assert [
        path[-11:]
        for call in read_spy.call_args_list
        for files in call.args[2:]
        for path in files
    ] == ["004.parquet"]


def test_incremental_refresh_rebuilds_when_processed_files_are_missing(
    spark, awkward_dir, sample_dir, target
):
    refresh = sales_summary_incremental_refresh
    refresh(spark, sample_dir, target)
    assert_matches_sql(
        refresh(spark, awkward_dir, target), awkward_dir, expected_sql(refresh)
    )


def test_revenue_bridge_treats_switch_between_same_name_products_as_assortment_change(
    spark, tmp_path
):
    product_sales = [
        (1, 2024, 1, 10),
        (2, 2025, 1, 25),
        (3, 2024, 2, 8),
        (3, 2025, 3, 15),
    ]
    data_dir = write_tables(
        tmp_path,
        dim_customers=[{"customer_id": 1}],
        dim_sales_reps=[{"rep_id": 1}],
        dim_products=[
            {"product_id": key, "product_name": "Planner", "category": "Tools"}
            for key in (1, 2, 3)
        ],
        fact_sales=[
            {
                "customer_id": 1,
                "rep_id": 1,
                "product_id": key,
                "order_date": date(year, 5, 5),
            }
            | {"quantity": quantity, "revenue": Decimal(revenue)}
            for key, year, quantity, revenue in product_sales
        ],
    )
    assert_rows(
        category_revenue_bridge(spark, data_dir).where("year = 2025"),
        [(2025, "Tools", 18, 4, 3, 15, 40)],
    )


def test_all_orders_load_in_one_batch_without_cutoffs(spark, awkward_dir):
    summary_df = sales_summary_incremental_refresh(spark, awkward_dir, cutoffs=[])
    first_load_df = summary_df.where("last_load = 1").drop("last_load")
    assert_matches_sql(first_load_df, awkward_dir, expected_sql(sales_summary_snapshot))


def test_refreshed_widgets_match_standalone_jobs(spark, awkward_dir, target):
    dashboard.dashboard_refresh(spark, awkward_dir, target)
    standalone_jobs = {
        "executive_cards": dashboard.executive_kpis,
        "rep_matrix": dashboard.rep_quarter_matrix,
        "region_profile": dashboard.region_profile,
        "customer_table": dashboard.customer_table,
        "support_cards": dashboard.support_kpis,
        "ticket_dataset": dashboard.ticket_list_newest_first,
    }
    for table, job in standalone_jobs.items():
        assert_matches_sql(target[table], awkward_dir, expected_sql(job))
    assert_rows(target["year_filter"], target["sales_dataset"].groupBy("year").count())
    assert_rows(
        target["ticket_table"],
        target["ticket_dataset"].select(*target["ticket_table"].columns),
    )


def test_selected_year_filters_sales_widgets_but_not_year_filter(
    spark, sample_dir, target
):
    widgets_df = dashboard.dashboard_refresh(spark, sample_dir, target, {"year": 2024})
    months_df = widgets_df.where("widget = 'revenue_by_month'").select("label")
    assert_rows(months_df, [(f"2024-{month:02}",) for month in range(1, 13)])
    assert target["year_filter"].where("matching_rows > 0").count() == 3


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (sales.monthly_revenue, ["month"]),
        (sales.rep_revenue_ranking, ["position"]),
        (dashboard.ticket_list_newest_first, ["position"]),
        (dashboard.rep_quarter_matrix, ["rep_name", "quarter_label"]),
    ],
)
def test_sorted_reports_return_rows_in_order(spark, sample_dir, job, columns):
    sort_keys = [
        [(row[name] is None, row[name]) for name in columns]
        for row in job(spark, sample_dir).collect()
    ]
    assert sort_keys == sorted(sort_keys)
