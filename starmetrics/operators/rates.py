"""Expected rates from a few categorical factors, fitted on aggregated counts so the fact table is read only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmetrics.functions.sql import quoted

# Smoothing pseudo-count: each rate includes this many extra rows at the overall rate.
PRIOR_ROWS = 50


def with_expected_rate(
    cells_df: DataFrame, factors: Sequence[str], rows: str, events: str
) -> DataFrame:
    """Add each cell's ``expected_rate`` of events, using an additive log-odds model of the factors.

    ``cells_df`` has one row per combination of factors and is read twice. Factors are fitted sequentially,
    each on the residuals of the previous ones. The effect of a value with few rows shrinks towards zero,
    so cells without training rows also get a rate.
    """
    overall_rate = cells_df.agg((F.sum(events) + 0.5) / (F.sum(rows) + 1)).scalar()
    cells_df = cells_df.withColumn("_overall", overall_rate).withColumn(
        "expected_rate", col("_overall")
    )
    prior_events = col("_overall") * PRIOR_ROWS
    expected_rate = col("expected_rate")
    for factor in factors:
        factor_window = Window.partitionBy(quoted(factor))
        weight = F.sum(rows).over(factor_window) + PRIOR_ROWS
        observed_rate = (F.sum(events).over(factor_window) + prior_events) / weight
        fitted_rate = (
            F.sum(expected_rate * col(rows)).over(factor_window) + prior_events
        ) / weight
        odds = _odds(expected_rate) * _odds(observed_rate) / _odds(fitted_rate)
        cells_df = cells_df.withColumn("_odds", odds).withColumn(
            "expected_rate", expr("_odds / (1 + _odds)")
        )
    return cells_df.drop("_overall", "_odds")


def _odds(rate: Column) -> Column:
    return rate / (1 - rate)
