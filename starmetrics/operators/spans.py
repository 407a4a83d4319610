"""Exact distinct counts over time, for IDs that are active during intervals of days or months.

Exploding each interval into one row per time step would multiply the fact rows by the interval length.
Instead, each interval emits +1 at its start and -1 at its end, and a running sum gives the count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, explode, greatest, lead, sequence

from starmetrics.functions.sql import quoted

# Output columns of ``headcount_changes``.
STEP, CHANGE = "_step", "_change"


def headcount_changes(
    intervals_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the ``CHANGE`` in the number of distinct active IDs per key and ``STEP``.

    Intervals include ``start_col`` and exclude ``end_col``. They are deduplicated to the longest per ID and
    start before sorting, so a hot ID contributes at most one row per time step.
    """
    group_cols = list(map(quoted, keys))
    deduplicated_df = (
        intervals_df.where(col(id_col).isNotNull() & (col(start_col) < col(end_col)))
        .groupBy(*group_cols, id_col, start_col)
        .agg(F.max(end_col).alias(end_col))
    )
    preceding_window = (
        Window.partitionBy(id_col, *group_cols)
        .orderBy(start_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_df = deduplicated_df.withColumn(
        start_col, greatest(start_col, F.max(end_col).over(preceding_window))
    )
    return (
        non_overlapping_df.where(col(start_col) < col(end_col))
        .selectExpr(
            *group_cols,
            f"stack(2, {start_col}, 1, {end_col}, -1) AS ({STEP}, {CHANGE})",
        )
        .groupBy(*group_cols, STEP)
        .agg(F.sum(CHANGE).alias(CHANGE))
    )


def daily_headcount(
    intervals_df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return the ``headcount`` of distinct active IDs per key and ``day``, omitting days with none."""
    group_cols = list(map(quoted, keys))
    step_window = Window.partitionBy(*group_cols).orderBy(STEP)
    running_counts_df = headcount_changes(
        intervals_df, keys, id_col, start_col, end_col
    ).withColumns(
        {
            "headcount": F.sum(CHANGE).over(step_window),
            "_last_day": date_sub(lead(STEP).over(step_window), 1),
        }
    )
    days = explode(sequence(STEP, "_last_day")).alias("day")
    return running_counts_df.where("headcount > 0").select(
        *group_cols, days, "headcount"
    )
