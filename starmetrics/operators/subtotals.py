"""Grouping sets that avoid replicating the fact rows for each set.

Spark's native grouping sets expand every row once per set, and again per distinct count: a cube of
four keys with two distinct counts aggregates 48 times its input. This module pre-aggregates the facts
into cells at the finest grain, and expands only those cells.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id
from pyspark.sql.types import AtomicType

from starmetrics.functions.sql import literal, quoted
from starmetrics.operators.aggregates import (
    ID,
    SLOT,
    Aggregate,
    aggregate,
    merge_partials,
    materialize_if_shuffled,
    repartition_for_distinct_counts,
    stack_ids,
    union_all,
    unstack_counts,
)
from starmetrics.operators.lookups import find_hot_keys, is_broadcastable, lookup
from starmetrics.operators.sizing import estimate_tasks
from starmetrics.scratch import materialize

SET_INDEX = "_set"

# Maximum rows in a broadcast cell code table. Labels compress too well for stored size alone to be a safe limit.
MOST_NUMBERED_CELLS = 100_000

_CELL = "_cell"

KeySet = Sequence[str]


def cube_levels(keys: Sequence[str]) -> dict[int, KeySet]:
    """Return every subset of the keys, indexed by its grouping ID, which has a bit set for each omitted key."""
    subsets = [
        subset
        for size in range(len(keys), -1, -1)
        for subset in combinations(keys, size)
    ]
    return {_grouping_id(keys, subset): subset for subset in subsets}


def subtotals(
    df: DataFrame, grouping_sets: Sequence[KeySet], aggregates: Sequence[Aggregate]
) -> DataFrame:
    """Compute the aggregates for each grouping set, exactly matching a direct query at that grain.

    ``SET_INDEX`` is the index of a row's grouping set, and keys outside that set are null. The empty
    set produces one grand total row even when the input is empty.
    """
    if len({frozenset(key_set) for key_set in grouping_sets}) != len(grouping_sets):
        raise ValueError("each set of keys can be asked for only once")
    keys = _get_grouping_keys(grouping_sets)
    mergeable_aggs = [agg for agg in aggregates if agg.mergeable]
    distinct_aggs = [agg for agg in aggregates if agg.distinct]
    if len(mergeable_aggs) + len(distinct_aggs) < len(aggregates):
        return _aggregate_native_grouping_sets(df, grouping_sets, aggregates)

    df = materialize_if_shuffled(df) if distinct_aggs else df
    cells_df = aggregate(df, keys, mergeable_aggs)
    partials = []
    if distinct_aggs:
        # All rollup chains are sorted in the same task, and each sort holds its own copy of the keys, slots and IDs.
        # Budget one extra copy for duplicate IDs and another for the cell codes.
        num_copies = len(_build_rollup_chains(grouping_sets)) + 2
        if num_tasks := estimate_tasks(
            df, len(distinct_aggs) * num_copies * (len(keys) + 2)
        ):
            cells_df, cell_codes_df = _encode_cell_keys(cells_df, keys)
            ids_df = _shuffle_by_id(df, keys, distinct_aggs, cell_codes_df, num_tasks)
        else:
            ids_df = stack_ids(
                repartition_for_distinct_counts(df, keys, distinct_aggs),
                keys,
                distinct_aggs,
            ).distinct()
        attributed_df = _expand_grouping_sets(
            _attribute_ids_to_cells(ids_df, grouping_sets), grouping_sets
        )
        partials.append(
            unstack_counts(
                attributed_df,
                [SET_INDEX, *keys],
                distinct_aggs,
                f"_credits[{SET_INDEX}]",
            )
        )
    for index, key_set in enumerate(grouping_sets):
        if not key_set:
            partials.append(df.sparkSession.sql(f"SELECT {index} AS {SET_INDEX}"))
    partials = [_expand_grouping_sets(cells_df, grouping_sets), *partials]
    return merge_partials(
        partials, [SET_INDEX, *keys], [agg.as_count() for agg in aggregates]
    )


def _encode_cell_keys(
    cells_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cells, plus a table mapping their keys to integer codes if that is more compact and broadcastable."""
    if len(keys) < 2 or not all(
        isinstance(field.dataType, AtomicType) for field in cells_df.schema
    ):
        return cells_df, None
    # Materialize so that the generated codes are stable across reads.
    cells_df = materialize(cells_df.withColumn(_CELL, monotonically_increasing_id()))
    cell_codes_df = cells_df.select(*map(quoted, keys), _CELL)
    return cells_df.drop(_CELL), (
        cell_codes_df
        if is_broadcastable(cell_codes_df)
        and cell_codes_df.count() <= MOST_NUMBERED_CELLS
        else None
    )


def _shuffle_by_id(
    df: DataFrame,
    keys: Sequence[str],
    distinct_aggs: Sequence[Aggregate],
    cell_codes_df: DataFrame | None,
    num_tasks: int,
) -> DataFrame:
    """Stack the IDs and repartition by ID, shuffling cell codes instead of the full keys when available.

    Hot IDs are first deduplicated to one row per cell, so none sends a task more rows than there are cells.
    """
    hot_id_filter, _ = find_hot_keys(
        stack_ids(df, [], distinct_aggs), [ID, SLOT], num_tasks
    )
    if cell_codes_df is not None:
        df = lookup(df, cell_codes_df, keys, "left", match_nulls=True)
        keys = [_CELL]
    ids_df = stack_ids(df, keys, distinct_aggs)
    if hot_id_filter:
        hot_ids_df = repartition_for_distinct_counts(
            ids_df.where(hot_id_filter),
            [*keys, SLOT],
            [replace(agg, value=ID) for agg in distinct_aggs],
        )
        ids_df = ids_df.where(f"NOT {hot_id_filter}").union(hot_ids_df.distinct())
    ids_df = ids_df.repartition(num_tasks, ID, SLOT)
    return (
        ids_df
        if cell_codes_df is None
        else lookup(ids_df, cell_codes_df, [_CELL], "left").drop(_CELL)
    )


def _attribute_ids_to_cells(
    ids_df: DataFrame, grouping_sets: Sequence[KeySet]
) -> DataFrame:
    """Make distinct counts additive by attributing each ID to exactly one cell per group.

    An ID's cells are sorted by key, and the ID is attributed to the first cell of each group. The result
    has, per cell and slot, the attributed ID count for each grouping set. The first sort uses all keys,
    so that duplicate IDs within a cell can be dropped before the remaining sorts.
    """
    flag_cols = {
        tuple(key_set): f"_credited_{index}"
        for index, key_set in enumerate(grouping_sets)
    }
    flagged_df = ids_df
    chains = _build_rollup_chains(grouping_sets)
    for chain in chains:
        is_first = chain is chains[0]
        sort_cols = list(
            map(
                quoted,
                _get_grouping_keys([*chain, *grouping_sets] if is_first else chain),
            )
        )
        window_sql = f"PARTITION BY {ID}, {SLOT} ORDER BY {', '.join(sort_cols) or ID}"
        lag_cols = {
            key: f"_previous_{index}" for index, key in enumerate([ID, *sort_cols])
        }
        key_changed_sql = {
            key: f"{name} IS DISTINCT FROM {key}" for key, name in lag_cols.items()
        }
        flag_exprs = []
        for key_set in chain:
            new_group_conditions = [
                key_changed_sql[key] for key in (ID, *map(quoted, key_set))
            ]
            flag_exprs.append(
                f"{' OR '.join(new_group_conditions)} AS {flag_cols[tuple(key_set)]}"
            )
        lag_exprs = [
            f"lag({key}) OVER ({window_sql}) AS {name}"
            for key, name in lag_cols.items()
        ]
        dedup_filter = " OR ".join(key_changed_sql.values()) if is_first else "TRUE"
        flagged_df = (
            flagged_df.selectExpr("*", *lag_exprs)
            .where(dedup_filter)
            .selectExpr(*map(quoted, flagged_df.columns), *flag_exprs)
        )

    counts_sql = ", ".join(f"count_if({flag_col})" for flag_col in flag_cols.values())
    return flagged_df.groupBy(
        *map(quoted, _get_grouping_keys(grouping_sets)), SLOT
    ).agg(expr(f"array({counts_sql}) AS _credits"))


def _build_rollup_chains(grouping_sets: Sequence[KeySet]) -> list[list[KeySet]]:
    """Arrange grouping sets in chains where each is a superset of the previous one; a chain needs only one sort."""
    chains: list[list[KeySet]] = []
    for key_set in sorted(grouping_sets, key=len):
        for chain in chains:
            if set(chain[-1]) < set(key_set):
                chain.append(key_set)
                break
        else:
            chains.append([key_set])
    return chains


def _expand_grouping_sets(
    cells_df: DataFrame, grouping_sets: Sequence[KeySet]
) -> DataFrame:
    expanded_df = cells_df.selectExpr(
        "*", f"explode(sequence(0, {len(grouping_sets) - 1})) AS {SET_INDEX}"
    )
    masked_keys = {}
    for key in _get_grouping_keys(grouping_sets):
        in_set = literal([key in key_set for key_set in grouping_sets])
        masked_keys[key] = expr(f"if({in_set}[{SET_INDEX}], {quoted(key)}, NULL)")
    return expanded_df.withColumns(masked_keys)


def _aggregate_native_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[KeySet], aggregates: Sequence[Aggregate]
) -> DataFrame:
    """Use Spark's native grouping sets for SQL aggregates that need all of a group's rows, such as a median."""
    keys = _get_grouping_keys(grouping_sets)
    result_dfs = []
    if keys:
        map_entries = ", ".join(
            f"{_grouping_id(keys, key_set)}L, {index}"
            for index, key_set in enumerate(grouping_sets)
        )
        agg_exprs = [
            f"map({map_entries})[grouping_id()] AS {SET_INDEX}",
            *[agg.sql() for agg in aggregates],
        ]
        non_empty_sets = [
            list(map(quoted, key_set)) for key_set in grouping_sets if key_set
        ]
        result_dfs.append(
            df.groupingSets(non_empty_sets, *map(quoted, keys)).agg(
                *map(expr, agg_exprs)
            )
        )
    for index, key_set in enumerate(grouping_sets):
        if not key_set:
            result_dfs.append(
                aggregate(df, [], aggregates).withColumn(SET_INDEX, lit(index))
            )
    return union_all(result_dfs)


def _get_grouping_keys(grouping_sets: Sequence[KeySet]) -> list[str]:
    return list(dict.fromkeys(key for key_set in grouping_sets for key in key_set))


def _grouping_id(keys: Sequence[str], key_set: KeySet) -> int:
    return sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in key_set)
