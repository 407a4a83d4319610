"""Revenue bridge analysis: decompose revenue changes into their drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from starmetrics.functions.numbers import round_to_cents
from starmetrics.operators.layouts import align_on_keys
from starmetrics.plans.view import MetricView
from starmetrics.retail.star import CALENDAR, KEYED_MODEL, retail_tables
from starmetrics.scratch import materialize


def category_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price and range effects.

    For products with positive units in both years, the volume effect is the change in units at the prior year's
    average price, and the price effect is the remainder. Changes for all other products (launched, discontinued
    or with net returns) count as the range effect. The three effects sum exactly to the revenue change.
    """
    keys = ["year", "product_category", "product_id"]
    view = MetricView(KEYED_MODEL, retail_tables(spark, data_dir))
    yearly_df = materialize(view.query(["total_revenue", "total_quantity"], keys))
    current_df = yearly_df.toDF(*keys, "revenue", "units")
    prior_df = yearly_df.withColumn("year", col("year") + 1).toDF(
        *keys, "prior_revenue", "prior_units"
    )
    aligned_df = align_on_keys([current_df, prior_df], keys)

    prior_revenue = zeroifnull("prior_revenue")
    current_revenue = zeroifnull("revenue")
    sold_in_both_years = (col("units") > 0) & (col("prior_units") > 0)
    volume_effect = F.round(
        prior_revenue * (col("units") - col("prior_units")) / col("prior_units"), 2
    )
    amounts = {
        "prior_revenue": prior_revenue,
        "volume_effect": when(sold_in_both_years, volume_effect).otherwise(0),
        "price_effect": when(
            sold_in_both_years, current_revenue - prior_revenue - volume_effect
        ).otherwise(0),
        "range_effect": when(sold_in_both_years, 0).otherwise(
            current_revenue - prior_revenue
        ),
        "total_revenue": current_revenue,
    }
    return (
        aligned_df.where(
            col("year").between(CALENDAR.first_day.year + 1, CALENDAR.last_day.year)
        )
        .groupBy("year", "product_category")
        .agg(
            *[
                round_to_cents(F.sum(amount), 32).alias(name)
                for name, amount in amounts.items()
            ]
        )
    )
