"""Post-load audits: row counts, referential integrity and reconciliation of models that share a fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from starmetrics.functions.keys import first_match
from starmetrics.healthcare import star as healthcare
from starmetrics.operators.integrity import (
    ForeignKey,
    audit_foreign_keys,
    count_table_rows,
)
from starmetrics.operators.lookups import lookup
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.view import MetricView
from starmetrics.retail import star as retail
from starmetrics.sources.tables import Tables

LINKS = [
    ForeignKey(view.fact, key, lookup_table)
    for view in (retail.SALES_ENRICHED, retail.SUPPORT_DETAIL, healthcare.CLAIMS_DETAIL)
    for lookup_table, key in view.lookups.items()
]

# Lookups that can exclude an order from the enriched view; the first without a match is reported as the reason.
_MISSING_LOOKUPS = {
    "no_product": retail.PRODUCTS,
    "no_rep": retail.REPS,
    "no_customer": retail.CUSTOMERS,
}


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in every table of both star schemas."""
    return count_table_rows(_load_stored_tables(spark, data_dir))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that a lookup join would drop or duplicate, per foreign key."""
    return audit_foreign_keys(_load_stored_tables(spark, data_dir), LINKS)


def sales_model_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sales fact table with the enriched view by year and outcome (kept, or the exclusion reason)."""
    tables = retail.retail_tables(spark, data_dir)
    orders = facts = tables[retail.ORDERS.name]
    for name, key in retail.SALES_ENRICHED.lookups.items():
        orders = lookup(
            orders,
            tables[name].selectExpr(key, f"true AS in_{name}"),
            [key],
            "left",
            facts=facts,
        )
    outcomes = [
        (isnull(f"in_{table.name}"), outcome)
        for outcome, table in _MISSING_LOOKUPS.items()
    ]
    outcomes.append((expr(retail.SALES_ENRICHED.where), "kept"))
    orders = orders.withColumn("outcome", first_match(outcomes, "no_calendar_day"))

    dimensions = [{"name": "year", "expr": "year(order_date)"}, {"name": "outcome"}]
    view = MetricView(
        extend_model(retail.SALES_MODEL, dimensions), {retail.ORDERS.name: orders}
    )
    return view.query(
        ["order_count", "total_revenue", "total_profit"], by=["year", "outcome"]
    )


def _load_stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    table_definitions = (*retail.TABLES, *healthcare.TABLES)
    tables = Tables(spark, data_dir, table_definitions)
    return {table.name: tables.as_stored(table.name) for table in table_definitions}
