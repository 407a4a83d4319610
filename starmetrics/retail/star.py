"""Table, calendar, detail view and metric model definitions for the retail star schema."""

from dataclasses import replace
from datetime import date
from importlib.resources import files

from pyspark.sql import SparkSession

from starmetrics.plans.definitions import extend_model, load_model
from starmetrics.sources.calendars import Calendar
from starmetrics.sources.tables import Table, Tables
from starmetrics.sources.views import DetailView

CUSTOMERS = Table(
    "dim_customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "segment": "string",
        "industry": "string",
        "region": "string",
        "state": "string",
        "city": "string",
        "signup_date": "string",
    },
)
PRODUCTS = Table(
    "dim_products",
    {
        "product_id": "bigint",
        "product_name": "string",
        "product_type": "string",
        "category": "string",
        "list_price": "decimal(7,2)",
        "cost": "decimal(7,2)",
    },
)
REPS = Table(
    "dim_sales_reps",
    {
        "rep_id": "bigint",
        "rep_name": "string",
        "territory": "string",
        "title": "string",
        "hire_date": "string",
        "annual_quota": "decimal(8,2)",
    },
)
ORDERS = Table(
    "fact_sales",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "rep_id": "bigint",
        "order_date": "date",
        "quantity": "int",
        "unit_price": "decimal(7,2)",
        "discount_pct": "decimal(2,2)",
        "revenue": "decimal(22,2)",
        "cost": "decimal(19,2)",
        "profit": "decimal(23,2)",
        "order_status": "string",
        "loaded_at": "timestamp_ntz",
    },
)
TICKETS = Table(
    "fact_support_tickets_raw",
    {
        "ticket_id": "bigint",
        "customer_id": "bigint",
        "created_at": "string",
        "resolved_at": "string",
        "priority": "string",
        "status": "string",
        "issue_description": "string",
        "resolution_hours": "decimal(4,2)",
        "csat_score": "int",
    },
)

CALENDAR = Calendar(
    "retail_calendar",
    first_day=date(2023, 1, 1),
    last_day=date(2025, 12, 31),
    attributes=(
        *Calendar.BASIC,
        "quarter_label",
        "month_year",
        "is_weekend",
        "first_of_month",
        "last_of_month",
    ),
)

SALES_ENRICHED = DetailView(
    "vw_sales_enriched",
    fact=ORDERS.name,
    lookups={
        CUSTOMERS.name: "customer_id",
        PRODUCTS.name: "product_id",
        REPS.name: "rep_id",
    },
    where=CALENDAR.covers_sql("order_date"),
    columns=(
        "order_id",
        "order_date",
        "order_status",
        "quantity",
        "revenue",
        "fact_sales.cost",
        "profit",
        "product_name",
        "category AS product_category",
        "product_type",
        "list_price",
        "rep_name",
        "territory",
        "title AS rep_title",
        "customer_name",
        "segment AS customer_segment",
        "region",
        "city",
        "state",
        *CALENDAR.columns_sql(
            "order_date", ["month_name", "quarter", "year", "day_of_week"]
        ),
    ),
)
# Customer and product names are not unique, so some reports also need their IDs.
KEYED_SALES = replace(
    SALES_ENRICHED.widened("customer_id", "product_id"), name="keyed_sales"
)
SUPPORT_DETAIL = DetailView(
    "vw_support_detail",
    fact=TICKETS.name,
    lookups={CUSTOMERS.name: "customer_id"},
    columns=(
        *(
            name
            for name in TICKETS.columns
            if name not in ("customer_id", "resolved_at")
        ),
        "customer_name",
    ),
)

TABLES = (CUSTOMERS, PRODUCTS, REPS, ORDERS, TICKETS)
RELATIONS = (*TABLES, CALENDAR, SALES_ENRICHED, KEYED_SALES, SUPPORT_DETAIL)

_MODELS = files(__package__) / "models"
SALES_MODEL = load_model(_MODELS / "sales.yaml")
SALES_FULL_MODEL = load_model(_MODELS / "sales_full.yaml")
KEYED_MODEL = extend_model(
    replace(SALES_FULL_MODEL, source=KEYED_SALES.name),
    [{"name": "customer_id"}, {"name": "product_id"}],
)
SUPPORT_MODEL = load_model(_MODELS / "support.yaml")
BACKLOG_MODEL = load_model(_MODELS / "backlog.yaml")


def retail_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir, RELATIONS)
