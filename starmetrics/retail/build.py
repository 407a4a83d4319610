"""Build the retail star schema, assigning each order to a rep and pricing it from the product table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starmetrics.functions.numbers import round_to_cents
from starmetrics.operators.integrity import count_table_rows
from starmetrics.operators.lookups import assign_round_robin, lookup
from starmetrics.retail.star import (
    CALENDAR,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    REPS,
    TICKETS,
    retail_tables,
)
from starmetrics.sources.tables import Tables
from starmetrics.sources.warehouse import PERIOD, Warehouse, with_quarter_partition

log = logging.getLogger(__name__)

# Regions with a dedicated sales territory. All other regions map to the default territory.
DEDICATED_TERRITORIES = ("West", "East")
DEFAULT_TERRITORY = "Central"


def assign_sales_reps(
    orders_df: DataFrame, customers_df: DataFrame, reps_df: DataFrame
) -> DataFrame:
    """Assign ``rep_id`` round-robin within the customer's territory, ordered by order ID.

    Orders with no matching customer are dropped.
    """
    region = col("region")
    territory = when(region.isin(*DEDICATED_TERRITORIES), region).otherwise(
        DEFAULT_TERRITORY
    )
    territories_df = customers_df.select("customer_id", territory.alias("territory"))
    joined_df = lookup(orders_df.drop("rep_id"), territories_df, ["customer_id"])
    return assign_round_robin(
        joined_df, reps_df, team="territory", member="rep_id", turn="order_id"
    ).drop("territory")


def price_orders(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute unit price, revenue, cost and profit from the price list, dropping orders with no matching product.

    Profit is computed from unrounded revenue, and each amount is rounded only once.
    """
    prices_df = products_df.select(
        "product_id", "list_price", col("cost").alias("unit_cost")
    )
    revenue = col("quantity") * col("list_price") * (1 - col("discount_pct"))
    cost = col("quantity") * col("unit_cost")
    amounts = {
        "unit_price": col("list_price"),
        "revenue": round_to_cents(revenue, 22),
        "cost": round_to_cents(cost, 19),
        "profit": round_to_cents(revenue - cost, 23),
    }
    return (
        lookup(orders_df, prices_df, ["product_id"])
        .withColumns(amounts)
        .drop("list_price", "unit_cost")
    )


def build_retail_star(tables: Tables, target: Warehouse, as_of: date) -> dict[str, int]:
    """Write the six star schema tables, with orders dated through ``as_of``, and return their row counts."""
    target.require_apart_from(tables.folder)
    orders_df = tables[ORDERS.name].where(col("order_date") <= as_of).drop("loaded_at")
    assigned_df = assign_sales_reps(
        orders_df, tables[CUSTOMERS.name], tables[REPS.name]
    )
    star_tables = {
        table.name: tables.as_stored(table.name)
        for table in (CUSTOMERS, PRODUCTS, REPS, TICKETS)
    }
    star_tables["dim_dates"] = tables[CALENDAR.name]
    priced_df = price_orders(assigned_df, tables[PRODUCTS.name]).select(
        *orders_df.columns
    )
    star_tables[ORDERS.name] = with_quarter_partition(priced_df, "order_date")
    target.build(star_tables)

    row_counts = dict(
        count_table_rows({name: target[name] for name in star_tables}).collect()
    )
    for name, count in row_counts.items():
        log.info("%s.%s has %d rows", target.namespace, name, count)
    return row_counts


def retail_star_build(
    spark: SparkSession,
    data_dir: str,
    target: Warehouse | None = None,
    as_of: date = CALENDAR.last_day,
) -> DataFrame:
    """Build the retail star schema in ``target``, overwriting any previous build, and return the sales fact table."""
    target = target or Warehouse.scratch(spark)
    build_retail_star(retail_tables(spark, data_dir), target, as_of)
    return target[ORDERS.name].drop(PERIOD)
