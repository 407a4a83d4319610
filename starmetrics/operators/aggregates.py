"""Aggregate definitions, and operators that compute them and merge their partial results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmetrics.functions.sql import quoted
from starmetrics.operators.lookups import find_hot_keys
from starmetrics.operators.sizing import spread, estimate_tasks
from starmetrics.scratch import materialize

# 2**14 one-byte registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

# Maps each function to its SQL template and the function that merges its partial results, if any.
_FUNCTIONS = {
    "sum": ("sum({value}){clause}", "sum"),
    "min": ("min({value}){clause}", "min"),
    "max": ("max({value}){clause}", "max"),
    "count": ("count({value}){clause}", "sum_of_counts"),
    "sum_of_counts": ("coalesce(sum({value}){clause}, 0)", "sum_of_counts"),
    "sketch": (
        f"hll_sketch_agg({{value}}, {SKETCH_PRECISION}){{clause}}",
        "union_of_sketches",
    ),
    "union_of_sketches": ("hll_union_agg({value}){clause}", "union_of_sketches"),
    "count_distinct": ("count(DISTINCT {value}){clause}", None),
    "sql": ("{value}", None),
}

# Output columns of ``stack_ids``.
SLOT, ID = "_slot", "_id"


@dataclass(frozen=True)
class Aggregate:
    """An aggregate that applies ``function`` to the SQL expression ``value`` for the rows matching ``where``.

    When ``function`` is ``sql``, ``value`` is a complete aggregate expression and is treated as opaque.
    """

    name: str
    function: str
    value: str
    where: str | None = None
    result_type: str | None = None

    def __post_init__(self) -> None:
        if self.function not in _FUNCTIONS:
            raise ValueError(f"unknown aggregate function {self.function!r}")
        if self.function == "sql" and self.where:
            raise ValueError(
                "a SQL aggregate takes its condition as FILTER (WHERE ...)"
            )

    @property
    def additive(self) -> bool:
        """Whether partial results over disjoint rows sum to the overall result."""
        return self.function in ("sum", "count", "sum_of_counts")

    @property
    def mergeable(self) -> bool:
        """Whether the overall result can be computed from partial results over disjoint rows."""
        return _FUNCTIONS[self.function][1] is not None

    @property
    def distinct(self) -> bool:
        return self.function == "count_distinct"

    @property
    def input_sql(self) -> str:
        """The per-row input expression, which is null for rows that do not match ``where``."""
        return (
            f"CASE WHEN {self.where} THEN {self.value} END"
            if self.where
            else f"({self.value})"
        )

    def sql(self, over: str = "") -> str:
        """Return the aliased select expression, as a group aggregate or over the window ``over``."""
        return f"{self.call(over)} AS {quoted(self.name)}"

    def call(self, over: str = "") -> str:
        template = _FUNCTIONS[self.function][0]
        if over:
            call = template.format(value=self.input_sql, clause=f" OVER ({over})")
        else:
            # With FILTER, all distinct counts of one column share a single copy of the rows.
            clause = f" FILTER (WHERE {self.where})" if self.where else ""
            call = template.format(value=self.value, clause=clause)
        return f"CAST({call} AS {self.result_type})" if self.result_type else call

    def merger(self, result_type: str | None = None) -> Aggregate:
        """Return the aggregate that merges partial results from the column named after this aggregate."""
        if not self.mergeable:
            raise ValueError(f"{self.name!r} cannot be computed from partial results")
        return Aggregate(
            self.name,
            _FUNCTIONS[self.function][1],
            quoted(self.name),
            result_type=result_type,
        )

    def over_own_column(self) -> Aggregate:
        """Return a copy that reads its precomputed ``input_sql`` from the column named after this aggregate."""
        return replace(self, value=quoted(self.name), where=None)

    def as_count(self) -> Aggregate:
        """Convert a distinct count to a plain count, for use once each id is attributed to only one row."""
        return replace(self, function="count") if self.distinct else self


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Aggregate]
) -> DataFrame:
    """Group by ``keys`` and return one row per group, with a column for each aggregate."""
    if not aggregates:
        return df.selectExpr(*map(quoted, keys)).distinct()
    distinct_counts = [agg for agg in aggregates if agg.distinct]
    other_aggs = [agg for agg in aggregates if not agg.distinct]
    if (
        distinct_counts
        and other_aggs
        and all(agg.mergeable for agg in other_aggs)
        and not has_shuffled_join(df)
    ):
        # In a single aggregation, every distinct id would carry the buffers of all the sums through the
        # shuffle. Computed separately, the sums are combined map-side, which outweighs the cost of a second scan.
        partials = [
            aggregate(df, keys, other_aggs),
            aggregate(df, keys, distinct_counts),
        ]
        return merge_partials(partials, keys, [agg.as_count() for agg in aggregates])
    if distinct_counts:
        df = repartition_for_distinct_counts(df, keys, aggregates)
    return df.groupBy(*map(quoted, keys)).agg(*[expr(agg.sql()) for agg in aggregates])


def estimate_group_tasks(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Aggregate]
) -> int | None:
    """Estimate the task count for ``aggregate_by_group``. Return None if the input is small or unsuitable."""
    ids = {agg.value for agg in aggregates if agg.distinct}
    if not ids or not all(agg.distinct or agg.additive for agg in aggregates):
        return None
    # Hot groups are identified by fingerprint, which can differ for equal maps and for strings equal under a collation.
    if any(
        "map<" in data_type or "collate" in data_type
        for _, data_type in df.select(*map(quoted, keys)).dtypes
    ):
        return None
    # A task holds four hash tables at once: a partial and a final one, per id and per group.
    return estimate_tasks(df, 4 * (1 + len(ids)) * (len(keys) + len(aggregates)))


def aggregate_by_group(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Aggregate], tasks: int
) -> DataFrame:
    """Like ``aggregate``, for high-cardinality keys: shuffle once by group, and shuffle only hot groups by id."""
    hot_predicate, _ = find_hot_keys(df, keys, tasks)
    types = dict(df.selectExpr(*[agg.sql() for agg in aggregates]).dtypes)
    query = stacked_aggregate_sql("SELECT * FROM _rows", keys, aggregates, types, tasks)
    template = "WITH _rows AS (SELECT * FROM {rows}) " + query.replace(
        "{", "{{"
    ).replace("}", "}}")
    by_group = df.sparkSession.sql(
        template, rows=df.where(f"NOT {hot_predicate}") if hot_predicate else df
    )
    return (
        by_group.unionByName(aggregate(df.where(hot_predicate), keys, aggregates))
        if hot_predicate
        else by_group
    )


def stacked_aggregate_sql(
    source_sql: str,
    keys: Sequence[str],
    aggregates: Sequence[Aggregate],
    types: Mapping[str, str],
    tasks: int | None = None,
) -> str:
    """Build a single-pass query over ``source_sql`` for distinct counts and mergeable aggregates of the given ``types``.

    Each row is copied once per distinct-count expression. The first copy also feeds the other aggregates, saving
    the extra copy in Spark's own plan. Keys are packed into one struct, and filters are precomputed as flags.

    The copies are shuffled by id and then by group, which handles groups of any size. If ``tasks`` is given,
    the rows are instead shuffled once, by group, before they are copied; the input should then have no hot groups.
    """
    ids = list(dict.fromkeys(agg.value for agg in aggregates if agg.distinct))
    flags = {
        agg.where: f"_passes_{position}"
        for position, agg in enumerate(aggregates)
        if agg.where
    }
    aggregates = [replace(agg, where=flags.get(agg.where)) for agg in aggregates]
    per_id, per_group = [], []
    for agg in aggregates:
        name = quoted(agg.name)
        if agg.distinct:
            per_id.append(
                f"bool_or({SLOT} = {ids.index(agg.value)} AND {agg.input_sql} IS NOT NULL) AS {name}"
            )
            per_group.append(f"count_if({name}) AS {name}")
        else:
            per_id.append(
                replace(agg, where=f"{SLOT} = 0 AND ({agg.where or 'TRUE'})").sql()
            )
            per_group.append(agg.merger(types[agg.name]).sql())
    slots = ", ".join(map(str, range(len(ids))))
    hint = f"/*+ REPARTITION({tasks}, _keys) */ " if tasks else ""
    flag_columns = "".join(
        f"({condition}) AS {flag}, " for condition, flag in flags.items()
    )
    return f"""
        SELECT {", ".join([*(f"_keys.{quoted(key)}" for key in keys), *per_group])}
        FROM (
            SELECT _keys, {", ".join(per_id)}
            FROM (SELECT {hint}*, {flag_columns}struct({", ".join(map(quoted, keys))}) AS _keys FROM ({source_sql}))
            LATERAL VIEW explode(array({slots})) AS {SLOT}
            GROUP BY _keys, {", ".join(f"if({SLOT} = {slot}, {id_}, NULL)" for slot, id_ in enumerate(ids))}
        )
        GROUP BY _keys
    """


def repartition_for_distinct_counts(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Aggregate]
) -> DataFrame:
    """Repartition so that each task can hold an entry per id, since map-side aggregation barely reduces the ids."""
    ids = list(dict.fromkeys(f"({agg.value})" for agg in aggregates if agg.distinct))
    return spread(
        df, [*map(quoted, keys), *ids], len(ids) * (len(keys) + len(aggregates) + 1)
    )


def has_shuffled_join(df: DataFrame) -> bool:
    """Return whether the plan contains a shuffled join, so that recomputing ``df`` would repeat a shuffle."""
    if df.isStreaming:
        return False
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return "SortMergeJoin" in plan or "ShuffledHashJoin" in plan


def materialize_if_shuffled(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse across multiple passes if its plan contains a shuffled join."""
    return materialize(df) if has_shuffled_join(df) else df


def get_merge_aggregates(
    partials: DataFrame, aggregates: Iterable[Aggregate]
) -> list[Aggregate]:
    """Return the aggregates that merge the matching columns of ``partials`` and preserve their types."""
    types = dict(partials.dtypes)
    return [agg.merger(types.get(agg.name)) for agg in aggregates]


def merge_partials(
    partials: Sequence[DataFrame], keys: Sequence[str], aggregates: Iterable[Aggregate]
) -> DataFrame:
    """Merge partial results into one row per key. A DataFrame that lacks a column contributes nothing to it."""
    df = union_all(partials)
    return aggregate(df, keys, get_merge_aggregates(df, aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_ids(
    df: DataFrame, keys: Sequence[str], counts: Sequence[Aggregate]
) -> DataFrame:
    """Unpivot the ids of several distinct counts into one column so that they share a single shuffle.

    Each output row has the keys, a non-null ``ID``, and the index of its count in ``SLOT``.
    """
    ids = [count.input_sql for count in counts]
    if len({data_type for _, data_type in df.selectExpr(*ids).dtypes}) > 1:
        ids = [f"CAST({id_} AS STRING)" for id_ in ids]
    stacked = df.selectExpr(
        *map(quoted, keys), f"posexplode(array({', '.join(ids)})) AS ({SLOT}, {ID})"
    )
    return stacked.where(f"{ID} IS NOT NULL")


def unstack_counts(
    stacked: DataFrame, keys: Sequence[str], counts: Sequence[Aggregate], count_sql: str
) -> DataFrame:
    """Reverse ``stack_ids``: put each row's ``count_sql`` value in the count column given by its ``SLOT``."""
    columns = [
        f"CAST(if({SLOT} = {slot}, {count_sql}, 0) AS BIGINT) AS {quoted(count.name)}"
        for slot, count in enumerate(counts)
    ]
    return stacked.selectExpr(*map(quoted, keys), *columns)
