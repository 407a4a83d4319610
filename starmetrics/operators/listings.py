"""Aggregation by nearly unique lookup labels, such as names, without joining every fact row to the lookup."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmetrics.functions.sql import quoted
from starmetrics.operators.aggregates import Aggregate, aggregate, aggregate_by_group
from starmetrics.operators.lookups import lookup
from starmetrics.scratch import materialize

# Facts with duplicate labels are aggregated twice. At this distinct ratio, at most 20% of lookup rows share a label.
MIN_DISTINCT_RATIO = 0.9


def is_nearly_unique(lookup_df: DataFrame, labels: Iterable[str]) -> bool:
    """Return whether the label expressions are nearly unique per row. This is an estimate for query planning."""
    distinct_count, row_count = lookup_df.selectExpr(
        f"approx_count_distinct(struct({', '.join(labels)}), 0.03)", "count(*)"
    ).first()
    return distinct_count > MIN_DISTINCT_RATIO * row_count


def aggregate_before_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    using: Sequence[str],
    labels: Mapping[str, str],
    aggregates: Sequence[Aggregate],
    num_tasks: int,
) -> DataFrame:
    """Return the equivalent of a left join to ``lookup_df`` followed by ``aggregate`` on its ``labels`` expressions.

    Rows are pre-aggregated by join key, and only those totals are joined. Distinct counts are not additive, so
    groups spanning several join keys (duplicate labels or unmatched keys) are re-aggregated from the source rows.
    """
    key_exprs = {
        f"_join_key_{index}": F.expr(quoted(name)) for index, name in enumerate(using)
    }
    rows = rows.withColumns(key_exprs)
    lookup_df = lookup_df.withColumns(key_exprs)
    join_keys = list(key_exprs)
    group_keys = list(labels)

    # Materialize each step, because it is either reused or its size determines the next join strategy.
    totals_df = materialize(
        aggregate_by_group(rows, join_keys, aggregates, num_tasks)
    ).alias("_totals")
    label_exprs = [f"({expr}) AS {quoted(key)}" for key, expr in labels.items()]
    labelled_df = materialize(
        lookup(totals_df, lookup_df, join_keys, "left").selectExpr(
            "_totals.*", *label_exprs
        )
    )
    group_sizes_df = aggregate(
        labelled_df, group_keys, [Aggregate("_members", "count", "1")]
    )
    multi_key_groups_df = materialize(
        group_sizes_df.where("_members > 1").drop("_members")
    )

    key_mapping_df = lookup(
        labelled_df, multi_key_groups_df, group_keys, "semi", match_nulls=True
    ).select(*join_keys, *map(quoted, group_keys))
    multi_key_rows_df = materialize(
        lookup(rows, materialize(key_mapping_df), join_keys, match_nulls=True)
    )
    single_key_totals_df = lookup(
        labelled_df, multi_key_groups_df, group_keys, "anti", match_nulls=True
    ).drop(*join_keys)
    return aggregate(multi_key_rows_df, group_keys, aggregates).unionByName(
        single_key_totals_df
    )
