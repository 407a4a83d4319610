"""Measures aggregated at a fixed grain: exposed as a view for reporting tools, or stored to serve rollups."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import DataFrame

from starmetrics.functions.sql import (
    find_referenced_columns,
    extract_identifiers,
    quoted,
    replace_identifiers,
)
from starmetrics.operators.aggregates import (
    Aggregate,
    get_merge_aggregates,
    stacked_aggregate_sql,
)
from starmetrics.operators.labels import EncodedLookup, decode_labels_sql
from starmetrics.operators.lookups import find_hot_keys, is_broadcastable, prune_columns
from starmetrics.operators.sizing import estimate_tasks_for_wide_rows
from starmetrics.plans.model import SOURCE_ALIAS, Model, get_base_aggregates
from starmetrics.plans.view import MetricView
from starmetrics.sources.tables import Frames, Tables
from starmetrics.sources.views import Lookup, star_join_sql


@dataclass(frozen=True)
class Summary:
    """A named selection of a model's measures, grouped by a subset of its dimensions."""

    name: str
    model: Model
    measures: Sequence[str]
    by: Sequence[str]

    @property
    def keys(self) -> list[str]:
        return [self.model.dimension(term).name for term in self.by]

    @property
    def columns(self) -> list[str]:
        return [
            *self.keys,
            *(measure.name for measure in self.model.measures_named(self.measures)),
        ]

    @property
    def parts(self) -> list[Aggregate]:
        return get_base_aggregates(self.model.measures_named(self.measures))

    def frame(self, tables: Frames) -> DataFrame:
        """Return the summary as a DataFrame of dimension and measure columns."""
        return MetricView(self.model, tables).query(self.measures, self.by)

    def sql(self, tables: Tables, where: str = "TRUE") -> str:
        """Return the view SQL equivalent to ``frame``. ``where`` is a predicate on the source table's columns."""
        keys = [f"_key_{index}" for index in range(len(self.by))]
        columns = [
            f"({self.model.dimension(term).expr}) AS {key}"
            for term, key in zip(self.by, keys)
        ]
        # Expose source columns to the aggregates under their original names, and each aliased table as a struct.
        input_exprs = [agg.input_sql for agg in self.parts]
        source_cols = find_referenced_columns(
            tables[self.model.source].columns, input_exprs
        )
        columns += [f"{SOURCE_ALIAS}.{quoted(name)}" for name in source_cols]
        aliases = {SOURCE_ALIAS: self.model.source} | {
            join.name: join.source for join in self.model.joins
        }
        for alias, table in aliases.items():
            if alias.lower() in extract_identifiers(input_exprs) - set(
                map(str.lower, source_cols)
            ):
                fields = [
                    f"{quoted(alias)}.{quoted(name)}"
                    for name in find_referenced_columns(
                        tables[table].columns, input_exprs
                    )
                ]
                columns.append(f"struct({', '.join(fields)}) AS {quoted(alias)}")

        non_distinct_aggs = [agg for agg in self.parts if not agg.distinct]
        is_stacked = (
            keys
            and 0 < len(non_distinct_aggs) < len(self.parts)
            and all(agg.mergeable for agg in non_distinct_aggs)
        )
        encoded_lookups = (
            self._numbered_lookups(tables, keys, columns) if is_stacked else []
        )
        columns += [quoted(lookup.number) for lookup in encoded_lookups]
        encoded_names = {lookup.alias: lookup.name for lookup in encoded_lookups}
        joins = self.model.joins_behind(columns)
        lookups = [
            Lookup(*astuple(join), encoded_names.get(join.name, "")) for join in joins
        ]
        joined_sql = star_join_sql(
            tables,
            self.model.source,
            SOURCE_ALIAS,
            "LEFT",
            lookups,
            columns or ["1"],
            where,
        )

        if is_stacked:
            data_types = dict(
                MetricView(self.model, tables)
                .without_rows()
                .aggregate(non_distinct_aggs, [])
                .dtypes
            )
            grouped_sql = decode_labels_sql(
                self._stacked_sql(
                    tables, joined_sql, keys, data_types, encoded_lookups
                ),
                encoded_lookups,
            )
        else:
            grouped_sql = f"SELECT {', '.join([*keys, *(agg.sql() for agg in self.parts)])} FROM ({joined_sql}) GROUP BY ALL"
        key_exprs = [f"{key} AS {quoted(name)}" for key, name in zip(keys, self.keys)]
        measure_exprs = [
            f"{measure.formula} AS {quoted(measure.name)}"
            for measure in self.model.measures_named(self.measures)
        ]
        return f"SELECT {', '.join([*key_exprs, *measure_exprs])} FROM ({grouped_sql})"

    def with_parts(self, tables: Frames) -> DataFrame:
        """Compute the summary for storage: the measures plus their underlying sums, counts and sketches."""
        return self.from_parts(
            MetricView(self.model, tables).aggregate(self.parts, self.by)
        )

    def from_parts(self, aggregated_df: DataFrame) -> DataFrame:
        """Build the summary for storage from base aggregates already computed at its grain."""
        measure_cols = [
            measure.column() for measure in self.model.measures_named(self.measures)
        ]
        extra_agg_cols = [
            quoted(agg.name) for agg in self.parts if agg.name not in self.columns
        ]
        return aggregated_df.select(
            *map(quoted, self.keys), *measure_cols, *extra_agg_cols
        )

    def merging_sql(self) -> dict[str, str]:
        """Map each stored measure and base aggregate to the SQL that merges its values across disjoint sets of facts.

        Distinct counts are summed, so each ID must have been counted in only one of the rows.
        """
        merge_exprs = {agg.name: agg.as_count().merger().call() for agg in self.parts}
        return merge_exprs | {
            measure.name: replace_identifiers(measure.formula, merge_exprs)
            for measure in self.model.measures_named(self.measures)
        }

    def view(self, stored_df: DataFrame) -> MetricView:
        """Return a view that serves queries at this grain or a coarser one using only the stored rows.

        The view has every measure of the model that can be rebuilt from the stored aggregates. Exact distinct
        counts cannot be rolled up, so requesting one raises an error instead of overcounting.
        """
        mergeable = [
            agg for agg in self.parts if agg.mergeable and agg.name in stored_df.columns
        ]
        merge_aggs = dict(zip(mergeable, get_merge_aggregates(stored_df, mergeable)))
        measures = [
            replace(measure, parts=tuple(merge_aggs[agg] for agg in measure.parts))
            for measure in self.model.measures
            if all(agg in merge_aggs for agg in measure.parts)
        ]
        dimensions = [
            replace(self.model.dimension(key), expr=quoted(key)) for key in self.keys
        ]
        model = Model(
            self.name, self.name, dimensions=tuple(dimensions), measures=tuple(measures)
        )
        return MetricView(model, {self.name: stored_df})

    def _numbered_lookups(
        self, tables: Tables, keys: Sequence[str], select_exprs: Sequence[str]
    ) -> list[EncodedLookup]:
        """Find small lookups to encode: those with several columns used as keys. Encoding just one saves little."""
        exprs = {
            key: self.model.dimension(name).expr.lower()
            for key, name in zip(keys, self.keys)
        }
        join_conditions = [
            condition
            for join in self.model.joins
            for condition in (join.on, *join.using)
        ]
        encoded_lookups = []
        for join in self.model.joins_behind(exprs.values()):
            lookup_df = prune_columns(
                tables[join.source], [*select_exprs, *join_conditions]
            )
            encodable_cols = [
                name
                for name, data_type in lookup_df.dtypes
                if data_type in ("string", "boolean")
            ]
            columns_by_expr = {
                f"{join.name}.{name}".lower(): name for name in encodable_cols
            }
            labels = {
                key: columns_by_expr[expr]
                for key, expr in exprs.items()
                if expr in columns_by_expr
            }
            if len(labels) > 1 and is_broadcastable(lookup_df, unhinted=True):
                encoded_lookups.append(
                    EncodedLookup(join.name, tables.sql(join.source), labels)
                )
        return encoded_lookups

    def _stacked_sql(
        self,
        tables: Tables,
        joined_sql: str,
        keys: Sequence[str],
        data_types: Mapping[str, str],
        encoded_lookups: Sequence[EncodedLookup],
    ) -> str:
        """Build the aggregation SQL. A large source is shuffled once by group key; only skewed groups shuffle by ID.

        Each group falls in exactly one branch regardless of its size, so the SQL stays correct if the skew changes.
        """
        expansion_factor = 1 + len({agg.value for agg in self.parts if agg.distinct})
        num_tasks = estimate_tasks_for_wide_rows(
            tables[self.model.source], expansion_factor * (len(keys) + len(self.parts))
        )
        hot_predicate, hot_fraction = (
            self._hot_groups(tables, keys) if num_tasks else (None, 0.0)
        )
        encoded_keys = {key for lookup in encoded_lookups for key in lookup.labels}
        keys = [
            *(lookup.number for lookup in encoded_lookups),
            *(key for key in keys if key not in encoded_keys),
        ]
        # A second branch repeats the joins, which is only worthwhile if it handles most of the rows.
        if not num_tasks or hot_fraction > 0.5:
            return stacked_aggregate_sql(joined_sql, keys, self.parts, data_types)
        if not hot_predicate:
            return stacked_aggregate_sql(
                joined_sql, keys, self.parts, data_types, num_tasks
            )
        by_group_sql = stacked_aggregate_sql(
            f"SELECT * FROM ({joined_sql}) WHERE NOT {hot_predicate}",
            keys,
            self.parts,
            data_types,
            num_tasks,
        )
        by_id_sql = stacked_aggregate_sql(
            f"SELECT * FROM ({joined_sql}) WHERE {hot_predicate}",
            keys,
            self.parts,
            data_types,
        )
        return f"{by_group_sql}\nUNION ALL\n{by_id_sql}"

    def _hot_groups(
        self, tables: Tables, keys: Sequence[str]
    ) -> tuple[str | None, float]:
        """Return a predicate that matches every skewed group, and the fraction of rows that it matches.

        Only keys that need no shuffle join are checked: a group can be skewed only if this subset of its keys is.
        """
        exprs = {name: self.model.dimension(name).expr for name in self.keys}
        required_exprs = [
            *exprs.values(),
            *(
                condition
                for join in self.model.joins
                for condition in (join.on, *join.using)
            ),
        ]
        joins = self.model.joins_behind(exprs.values())
        shuffle_joins = {
            join
            for join in joins
            if not is_broadcastable(prune_columns(tables[join.source], required_exprs))
        }
        shuffle_free_keys = [
            name
            for name, expr in exprs.items()
            if shuffle_joins.isdisjoint(self.model.joins_behind([expr]))
        ]
        key_aliases = dict(zip(self.keys, keys))
        facts_df = (
            MetricView(self.model, tables)
            .facts(shuffle_free_keys)
            .toDF(*[key_aliases[name] for name in shuffle_free_keys])
        )
        # Skip maps and collated strings, as equal values may hash differently.
        hashable_keys = [
            key
            for key, data_type in facts_df.dtypes
            if "map<" not in data_type and "collate" not in data_type
        ]
        return (
            find_hot_keys(facts_df, hashable_keys) if hashable_keys else ("TRUE", 1.0)
        )
