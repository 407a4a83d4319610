"""Placeholder order attributes for test copies of the sales fact table, derived only from the order ID."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmetrics.functions.keys import choose_by_divisor
from starmetrics.retail.star import ORDERS, retail_tables

# Values keyed by divisor. The first divisor that evenly divides the order ID takes precedence.
QUANTITIES = {7: 5, 5: 3, 3: 2}
DISCOUNTS = {
    10: Decimal("0.20"),
    7: Decimal("0.15"),
    4: Decimal("0.10"),
    3: Decimal("0.05"),
}
STATUSES = {25: "Cancelled", 15: "Pending", 40: "Refunded"}


def with_placeholder_terms(orders_df: DataFrame) -> DataFrame:
    """Set a placeholder quantity, discount and status on each order."""
    order_id = col("order_id")
    return orders_df.withColumns(
        {
            "quantity": choose_by_divisor(order_id, QUANTITIES, 1),
            "discount_pct": choose_by_divisor(order_id, DISCOUNTS, 0).cast(
                ORDERS.columns["discount_pct"]
            ),
            "order_status": choose_by_divisor(order_id, STATUSES, "Completed"),
        }
    )


def order_rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a placeholder quantity, discount and status for each distinct order ID."""
    return with_placeholder_terms(
        retail_tables(spark, data_dir)[ORDERS.name].select("order_id").distinct()
    )
