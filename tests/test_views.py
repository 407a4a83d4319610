"""Tests for published views: SQL access, data freshness, schema stability and per-caller masking."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmetrics.healthcare import star as healthcare
from starmetrics.healthcare.publishing import CLAIMS_SUMMARY, claims_detail_view
from starmetrics.retail import star as retail
from starmetrics.retail.publishing import (
    SALES_WRAPPER,
    sales_enriched_view,
    support_detail_view,
)
from starmetrics.sources.views import publish_view
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    add_file,
    assert_rows,
    executed_plan,
    write_tables,
)

ORDER = {
    **dict.fromkeys(["order_id", "customer_id", "product_id", "rep_id"], 1),
    **{"order_date": date(2024, 1, 1), "quantity": 2, "revenue": Decimal("9.50")},
}


@pytest.fixture
def shop(spark, tmp_path):
    lookups = {
        table.name: [{next(iter(table.columns)): 1}] for table in retail.TABLES[:3]
    }
    tickets = [{"ticket_id": 1, "customer_id": 1, "csat_score": 8}]
    write_tables(
        tmp_path / "shop",
        fact_sales=[ORDER],
        fact_support_tickets_raw=tickets,
        **lookups,
    )
    return tmp_path / "shop"


@pytest.fixture
def clinic(spark, tmp_path):
    lookups = {name: [{key: 1}] for name, key in healthcare.LOOKUP_KEYS.items()}
    # This patient is synthetic test data.
    lookups["dim_patients"] = [{"patient_id": 1, "patient_name": "Ode Pim"}]
    claim = dict.fromkeys(["claim_id", *healthcare.LOOKUP_KEYS.values()], 1)
    return write_tables(tmp_path / "clinic", fact_claims=[claim], **lookups)


def widen(folder, table, **column_types):
    for path in (folder / f"{table.name}.parquet").iterdir():
        arrow_table = pq.read_table(path)
        widened_schema = pa.schema(
            field.with_type(column_types.get(field.name, field.type))
            for field in arrow_table.schema
        )
        pq.write_table(arrow_table.cast(widened_schema), path)


@pytest.mark.parametrize("kept", [False, True])
def test_view_sees_new_rows_and_preserves_schema_after_type_widening(
    spark, shop, target, kept
):
    original_dtypes = sales_enriched_view(
        spark, str(shop), target if kept else None
    ).dtypes
    view_name = target.qualified("vw_sales_enriched") if kept else "vw_sales_enriched"
    add_file(shop, retail.ORDERS, [ORDER])
    widen(shop, retail.ORDERS, quantity=pa.int64(), revenue=pa.decimal128(30, 4))

    assert spark.table(view_name).dtypes == original_dtypes
    assert_rows(
        spark.sql(f"SELECT quantity, revenue FROM {view_name}"),
        [(2, Decimal("9.50"))] * 2,
    )


def test_view_published_over_widened_column_uses_declared_type(spark, shop):
    widen(shop, retail.TICKETS, csat_score=pa.int64())
    scores_df = support_detail_view(spark, str(shop)).select("csat_score")
    assert (scores_df.dtypes, scores_df.first()[0]) == ([("csat_score", "int")], 8)


def test_view_reads_files_with_mixed_original_and_widened_schemas(spark, shop):
    original_dtypes = sales_enriched_view(spark, str(shop)).dtypes
    widened_table = replace(
        retail.ORDERS,
        columns=retail.ORDERS.columns
        | {"quantity": "bigint", "revenue": "decimal(26,2)"},
    )
    add_file(shop, widened_table, [ORDER])
    for view_df in spark.table("vw_sales_enriched"), sales_enriched_view(
        spark, str(shop)
    ):
        assert view_df.dtypes == original_dtypes
        assert_rows(view_df.select("quantity", "revenue"), [(2, Decimal("9.50"))] * 2)


def test_sql_queries_use_hot_key_split_and_stay_correct_when_keys_change(
    spark, shop, configure
):
    configure(CLUSTER_LIKE_CONF)
    sales_enriched_view(spark, str(shop))
    add_file(shop, retail.CUSTOMERS, [{"customer_id": 2, "customer_name": "later"}])
    add_file(shop, retail.ORDERS, [ORDER | {"customer_id": 2}] * 3)
    order_counts_df = spark.sql(
        "SELECT customer_name, count(*) FROM vw_sales_enriched GROUP BY 1"
    )
    assert_rows(order_counts_df, [(None, 1), ("later", 3)])
    assert "BroadcastHashJoin [customer_id" in executed_plan(order_counts_df)


def test_republishing_replaces_view(spark, shop, empty_dir):
    sales_enriched_view(spark, str(shop))
    sales_enriched_view(spark, empty_dir)
    assert spark.sql("SELECT * FROM vw_sales_enriched").isEmpty()


def test_column_masks_apply_to_view_output_and_filters(spark, clinic):
    query = "SELECT patient_name FROM vw_claims_detail WHERE patient_name LIKE 'Ode%'"
    assert claims_detail_view(spark, clinic).first().patient_name == "O**** Pim"
    assert spark.sql(query).isEmpty()
    claims_detail_view(spark, clinic, groups=["admins"])
    assert_rows(spark.sql(query), [("Ode Pim",)])


def test_catalog_copy_of_patients_table_is_masked(spark, clinic, target):
    tables = healthcare.healthcare_tables(spark, clinic)
    target.store("dim_patients", tables.as_stored("dim_patients"))
    target.store("undeclared", spark.range(2))
    table_name = target.qualified("DIM_PATIENTS")
    for patients_df in tables[table_name], spark.sql(
        f"SELECT * FROM {tables.sql(table_name)}"
    ):
        assert patients_df.first().patient_name == "O**** Pim"
    assert tables[target.qualified("undeclared")].count() == 2


def test_unmasked_values_cannot_be_published_in_persistent_view(spark, clinic, target):
    with pytest.raises(PermissionError):
        claims_detail_view(spark, clinic, target, groups=["admins"])
    claims_detail_view(spark, clinic, target)
    assert target["vw_claims_detail"].first().patient_name == "O**** Pim"


@pytest.mark.parametrize(
    ("open_star", "relation"),
    [
        (retail.retail_tables, retail.SALES_ENRICHED),
        (retail.retail_tables, retail.SUPPORT_DETAIL),
        (retail.retail_tables, SALES_WRAPPER),
        (healthcare.healthcare_tables, healthcare.CLAIMS_DETAIL),
        (healthcare.healthcare_tables, CLAIMS_SUMMARY),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_persistent_view_matches_dataframe(
    spark, awkward_dir, target, open_star, relation
):
    tables = open_star(spark, awkward_dir)
    publish_view(tables, relation, target)
    expected_df = relation.frame(tables)
    assert target[relation.name].dtypes == expected_df.dtypes
    assert_rows(target[relation.name], expected_df)
