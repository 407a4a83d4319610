"""Trend and seasonality forecasts for many monthly time series.

A single series with a few large amounts is too noisy to estimate seasonality. Trend and seasonality are
therefore fitted on an index pooled across all series. Each series contributes only its level and, when
statistically significant, its drift from that index. Medians make these estimates robust to outlier months.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import median
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    sign,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from starmetrics.functions.sql import literal, quoted

SEASON_LENGTH = 12
# Per-series drift is applied only if a sign test on the year-over-year changes gives a z-score above this.
DRIFT_SIGNIFICANCE_THRESHOLD = 2


@dataclass(frozen=True)
class SeasonalTrend:
    """A linear monthly trend with a multiplicative seasonal factor for each month of the year."""

    level: float
    slope: float
    factors: Mapping[int, float]

    @classmethod
    def fit(cls, series: Mapping[int, float]) -> Self:
        yoy_changes = [
            value - series[step - SEASON_LENGTH]
            for step, value in series.items()
            if step - SEASON_LENGTH in series
        ]
        slope = median(yoy_changes) / SEASON_LENGTH if yoy_changes else 0.0
        level = median(
            [value - slope * step for step, value in series.items()] or [0.0]
        )
        ratios_by_month = defaultdict(list)
        for step, value in series.items():
            if level + slope * step > 0:
                ratios_by_month[step % SEASON_LENGTH].append(
                    value / (level + slope * step)
                )
        return cls(
            level,
            slope,
            {month: median(ratios) for month, ratios in ratios_by_month.items()},
        )

    def at(self, step: int) -> float:
        return max(self.level + self.slope * step, 0.0) * self.factors.get(
            step % SEASON_LENGTH, 1.0
        )


def seasonal_forecast(
    history_df: DataFrame, keys: Sequence[str], length: int, horizon: int
) -> DataFrame:
    """Return a ``forecast`` per series and ``step`` for the ``horizon`` months after the history.

    ``history_df`` has the keys, a month ``step`` from 0 to ``length`` - 1, an ``amount``, and the source row
    count in ``rows``. It is read twice. Only the pooled index (one value per month) is collected to the driver.
    """
    group_cols = list(map(quoted, keys))
    history_df = history_df.withColumn(
        "amount", zeroifnull(col("amount").cast("double"))
    )
    pooled_index = _compute_pooled_index(history_df, group_cols)
    model = SeasonalTrend.fit(pooled_index)

    future_index_sql = ", ".join(
        f"{step}, {literal(model.at(step))}" for step in range(length, length + horizon)
    )
    fitted_df = _fit_to_index(
        history_df, group_cols, [pooled_index.get(step, 0.0) for step in range(length)]
    )
    future_df = fitted_df.selectExpr(
        "*", f"explode(map({future_index_sql})) AS (step, _index)"
    )
    return future_df.selectExpr(
        *group_cols, "step", "(_level + _drift * (step - _middle)) * _index AS forecast"
    )


def _compute_pooled_index(
    history_df: DataFrame, group_cols: Sequence[str]
) -> dict[int, float]:
    """Sum amounts by month, normalized by each series' mean amount per row so series are weighted by row count."""
    series_window = Window.partitionBy(*group_cols)
    mean_row_amount = F.sum(F.abs("amount")).over(series_window) / F.sum("rows").over(
        series_window
    )
    normalized_df = history_df.withColumn(
        "_units", zeroifnull(try_divide("amount", mean_row_amount))
    )
    return dict(normalized_df.groupBy("step").sum("_units").collect())


def _fit_to_index(
    history_df: DataFrame, group_cols: Sequence[str], pooled_index: Sequence[float]
) -> DataFrame:
    """Estimate each series' ``_level`` relative to the index at step ``_middle``, and its ``_drift`` per step."""
    relative_df = history_df.selectExpr(
        *group_cols,
        "step",
        f"try_divide(amount, {literal(pooled_index)}[step]) AS relative",
    )
    same_month_window = Window.partitionBy(
        *group_cols, col("step") % SEASON_LENGTH
    ).orderBy("step")
    value_delta, step_delta = (
        col(name) - lag(name).over(same_month_window) for name in ("relative", "step")
    )

    is_significant = F.abs(F.sum(sign("slope"))) > DRIFT_SIGNIFICANCE_THRESHOLD * sqrt(
        count("slope")
    )
    # Assume that a series with missing months will keep missing them at the same rate.
    presence_rate = count("relative") / max(
        sum(value != 0 for value in pooled_index), 1
    )
    return (
        relative_df.withColumn("slope", value_delta / step_delta)
        .groupBy(*group_cols)
        .agg(
            zeroifnull(presence_rate * F.median("relative")).alias("_level"),
            zeroifnull(presence_rate * when(is_significant, F.median("slope"))).alias(
                "_drift"
            ),
            F.median("step").alias("_middle"),
        )
    )
