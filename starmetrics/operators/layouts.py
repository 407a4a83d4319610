"""Reshaping of aggregated results: pivot tables and actual-versus-target comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmetrics.functions.sql import literal, quoted
from starmetrics.operators.aggregates import Aggregate, aggregate, merge_partials


def cross_tab(
    cells_df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    headings: Mapping[object, str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pivot one row per key and ``pivot_col`` value into columns named ``<value_col>_<heading>``.

    ``headings`` maps the pivot values to include to their names, so the schema is known without
    scanning the data. Missing cells are null.
    """
    pivot_aggs = [
        Aggregate(
            f"{value_col}_{heading}",
            "max",
            quoted(value_col),
            f"{quoted(pivot_col)} <=> {literal(pivot_value)}",
        )
        for pivot_value, heading in headings.items()
        for value_col in value_cols
    ]
    return aggregate(cells_df, keys, pivot_aggs)


def align_on_keys(result_dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine numeric results that each have one row per key, with full outer join semantics.

    Null keys match each other. Each fact table is already aggregated, so there is no fan-out.
    """
    value_cols = [name for df in result_dfs for name in df.columns if name not in keys]
    if len(set(value_cols)) < len(value_cols):
        raise ValueError(
            f"the results need different names for their values, not {value_cols}"
        )
    return merge_partials(
        result_dfs, keys, [Aggregate(name, "sum", quoted(name)) for name in value_cols]
    )


def with_variance(
    df: DataFrame, actual_col: str, target_col: str, output_col: str = "variance"
) -> DataFrame:
    """Add a column with ``actual_col`` minus ``target_col``, treating nulls as zero."""
    return df.withColumn(
        output_col,
        expr(f"nvl({quoted(actual_col)}, 0BD) - nvl({quoted(target_col)}, 0BD)"),
    )
