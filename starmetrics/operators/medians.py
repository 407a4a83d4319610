"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log1p, signum

from starmetrics.functions.sql import quoted
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

# A bin's relative width is about 1 / _BIN_RESOLUTION, so all 38-digit numbers fit in a million bins.
_BIN_RESOLUTION = 4096


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "median"
) -> DataFrame:
    """Return the exact median, as a double, for each group with non-null values.

    Spark's built-in ``median`` collects all of a group's distinct values in one task. Instead, the first pass
    builds a histogram with logarithmic bins, and the second ranks only the distinct values in the median bins.
    """
    group_cols = list(map(quoted, keys))
    double_value = col(quoted(value_col)).cast("double")
    bin_index = floor(
        signum(double_value) * log1p(F.abs(double_value)) * _BIN_RESOLUTION
    )
    binned_df = df.select(
        *group_cols, col(quoted(value_col)).alias("_value"), bin_index.alias("_bin")
    ).where("_value IS NOT NULL")
    # The median of n sorted values is the mean of those at zero-based positions (n - 1) div 2 and n div 2.
    contains_median = "_before <= _total DIV 2 AND _before + _rows > (_total - 1) DIV 2"

    group_window = Window.partitionBy(*group_cols)
    histogram_df = binned_df.groupBy(*group_cols, "_bin").agg(count("*").alias("_rows"))
    rows_before = F.sum("_rows").over(group_window.orderBy("_bin")) - col("_rows")
    position_cols = {
        "_total": F.sum("_rows").over(group_window),
        "_before": rows_before,
    }
    median_bins_df = materialize(
        histogram_df.withColumns(position_cols).where(contains_median).drop("_rows")
    )

    candidates_df = lookup(binned_df, median_bins_df, [*keys, "_bin"], match_nulls=True)
    value_counts_df = candidates_df.groupBy(*map(quoted, candidates_df.columns)).agg(
        count("*").alias("_rows")
    )
    offset_in_bin = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_bin").orderBy("_value")
    ) - col("_rows")
    middle_values_df = value_counts_df.withColumn(
        "_before", col("_before") + offset_in_bin
    ).where(contains_median)
    return middle_values_df.groupBy(*group_cols).agg(
        avg(col("_value").cast("double")).alias(output_col)
    )
