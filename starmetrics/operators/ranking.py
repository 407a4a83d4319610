"""Sorting, ranking and top-N without moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    row_number,
    spark_partition_id,
)

from starmetrics.functions.sql import literal, quoted
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

# Column names in order of priority, each mapped to "asc" or "desc". Nulls always sort last.
SortOrder = Mapping[str, str]

DIRECTIONS = {"asc": asc_nulls_last, "desc": desc_nulls_last}


def sort_columns(order: SortOrder) -> list[Column]:
    return [DIRECTIONS[direction](quoted(name)) for name, direction in order.items()]


def with_global_rank(
    df: DataFrame, order: SortOrder, output_col: str = "position"
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort strictly earlier, so ties share a rank.

    Equivalent to ``rank()`` without a single-partition window. Sort values are counted, range-partitioned
    and ranked within each partition; one total per partition is collected to compute the offsets. ``df``
    is read a second time to join the ranks back.
    """
    value_counts_df = df.groupBy(*map(quoted, order)).agg(count("*").alias("_ties"))
    # Range boundaries are sampled, so materialize the partitions before anything depends on them.
    partitioned_df = materialize(
        value_counts_df.repartitionByRange(*sort_columns(order)).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").sum("_ties").collect())
    start_ranks = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )

    running_window = Window.partitionBy("_range").orderBy(*sort_columns(order))
    rank = (
        expr(f"{literal(start_ranks)}[_range]")
        + F.sum("_ties").over(running_window)
        - col("_ties")
    )
    ranks_df = partitioned_df.select(*map(quoted, order), rank.alias(output_col))
    return lookup(df, ranks_df, list(order), match_nulls=True)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(*sort_columns(order))
    return df.withColumn(output_col, row_number().over(window)).where(
        col(output_col) <= n
    )
