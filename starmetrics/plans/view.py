"""Query a model's measures at any requested grain."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from starmetrics.functions.sql import (
    split_conjuncts,
    literal,
    find_referenced_columns,
    extract_identifiers,
    quoted,
    may_read_outside_row,
    replace_identifiers,
)
from starmetrics.operators.aggregates import (
    Aggregate,
    aggregate,
    stack_ids,
    estimate_group_tasks,
)
from starmetrics.operators.listings import aggregate_before_lookup, is_nearly_unique
from starmetrics.operators.lookups import is_broadcastable, lookup, prune_columns
from starmetrics.operators.ranking import DIRECTIONS, SortOrder, sort_columns
from starmetrics.operators.slicers import (
    Selections,
    selection_filter_sql,
    period_range_sql,
)
from starmetrics.operators.subtotals import SET_INDEX, subtotals
from starmetrics.plans.definitions import extend_model
from starmetrics.plans.model import (
    SOURCE_ALIAS,
    Dimension,
    Field,
    Join,
    Model,
    ModelError,
    RequestError,
    get_base_aggregates,
)
from starmetrics.sources.tables import Frames


@dataclass(frozen=True)
class MetricView:
    """A model bound to its tables.

    ``where``, ``slice``, ``with_dimensions`` and ``with_measures`` return a new view; the query methods
    return DataFrames. Fields can be referenced by name, display name or synonym. A query joins only the lookup
    tables it references. On large tables it may eagerly detect skewed keys and materialize intermediate results.
    """

    model: Model
    tables: Frames
    derived: tuple[Dimension, ...] = ()
    filters: tuple[str, ...] = ()

    def where(self, condition: str) -> MetricView:
        """Filter rows by a SQL condition on dimensions."""
        return replace(
            self,
            filters=(*self.filters, *split_conjuncts(self._over_dimensions(condition))),
        )

    def slice(self, selections: Selections) -> MetricView:
        """Filter rows to the selected values of each dimension, ignoring empty selections."""
        selections_by_name = dict(zip(self.keys(selections), selections.values()))
        try:
            conditions = [
                selection_filter_sql({name: values})
                for name, values in selections_by_name.items()
            ]
        except TypeError as error:
            raise RequestError(f"a selection must hold plain values: {error}") from None
        return replace(self, filters=(*self.filters, *conditions))

    def with_dimensions(self, **expressions: str) -> MetricView:
        """Add derived dimensions, defined as SQL expressions over other dimensions."""
        derived = list(self.derived)
        for name, expr in expressions.items():
            if name.lower() in {
                field.name.lower() for field in (*self.model.fields, *derived)
            }:
                raise RequestError(
                    f"{self.model.name} already has a field named {name!r}"
                )
            expr = replace(self, derived=tuple(derived))._over_dimensions(expr)
            derived.append(Dimension(name=name, display_name=name, expr=expr))
        return replace(self, derived=tuple(derived))

    def with_measures(self, **definitions: Mapping) -> MetricView:
        """Add measures, using the same definition format as a model file."""
        entries = [
            {"name": name, **definition} for name, definition in definitions.items()
        ]
        return replace(self, model=extend_model(self.model, measures=entries))

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        order_by: SortOrder | None = None,
    ) -> DataFrame:
        """Compute the measures grouped by the ``by`` dimensions, or a single total row if ``by`` is empty."""
        resolved_measures = _require_unique_fields(self.model.measures_named(measures))
        if not resolved_measures and not by:
            raise RequestError("a request needs at least one measure or dimension")
        sort_order = self.sort_order(order_by or {}, [*by, *measures])
        result_df = self.aggregate(get_base_aggregates(resolved_measures), by)
        result_df = result_df.select(
            *self._key_columns(by), *[measure.column() for measure in resolved_measures]
        )
        return result_df.orderBy(*sort_columns(sort_order)) if sort_order else result_df

    def subtotals(
        self,
        measures: Sequence[str],
        levels: Mapping[object, Sequence[str]],
        label: str = "level",
    ) -> DataFrame:
        """Compute the measures at several grains. Each row matches a direct query at its grain.

        ``levels`` maps a label to a grain. The ``label`` column distinguishes subtotals from groups with null keys.
        """
        resolved_measures = _require_unique_fields(self.model.measures_named(measures))
        if not resolved_measures or not levels:
            raise RequestError("subtotals need at least one measure and one level")
        grains = [self.keys(by) for by in levels.values()]
        key_aliases = _build_key_aliases(key for grain in grains for key in grain)
        aggregates = get_base_aggregates(resolved_measures)
        grouping_sets = [[key_aliases[key] for key in grain] for grain in grains]
        result_df = _restore_key_names(
            subtotals(
                self._rows(key_aliases, _get_input_expressions(aggregates)),
                grouping_sets,
                aggregates,
            ),
            key_aliases,
        )
        label_col = F.expr(f"{literal(list(levels))}[{SET_INDEX}]").alias(label)
        return result_df.select(
            label_col,
            *self._key_columns(key_aliases),
            *[measure.column() for measure in resolved_measures],
        )

    def aggregate(
        self, aggregates: Sequence[Aggregate], by: Sequence[str]
    ) -> DataFrame:
        """Compute base aggregates at the given grain, without applying measure formulas."""
        key_aliases = _build_key_aliases(self.keys(by))
        result_df = self._aggregate_before_lookup(aggregates, key_aliases)
        if result_df is None:
            result_df = aggregate(
                self._rows(key_aliases, _get_input_expressions(aggregates)),
                list(key_aliases.values()),
                aggregates,
            )
        return _restore_key_names(result_df, key_aliases)

    def facts(
        self, by: Sequence[str], aggregates: Sequence[Aggregate] = ()
    ) -> DataFrame:
        """Return each source row's dimensions and aggregate inputs, with each input named after its aggregate."""
        key_aliases = _build_key_aliases(self.keys(by))
        key_exprs = [f"{alias} AS {quoted(key)}" for key, alias in key_aliases.items()]
        input_exprs = [f"{agg.input_sql} AS {quoted(agg.name)}" for agg in aggregates]
        return self._rows(key_aliases, _get_input_expressions(aggregates)).selectExpr(
            *key_exprs, *input_exprs
        )

    def ids(self, by: Sequence[str], distinct_counts: Sequence[Aggregate]) -> DataFrame:
        """Return the input IDs of the distinct counts with their dimensions, in ``stack_ids`` format."""
        return stack_ids(
            self.facts(by, distinct_counts),
            self.keys(by),
            [agg.over_own_column() for agg in distinct_counts],
        )

    def source_rows(self) -> DataFrame:
        """Return the source rows that match the filters, for drill-through."""
        columns = list(map(quoted, self.tables[self.model.source].columns))
        return self._rows({}, columns).selectExpr(*columns)

    def without_rows(self) -> MetricView:
        """Return this view over empty tables, to resolve a query's schema without scanning data."""
        table_names = [self.model.source, *(join.source for join in self.model.joins)]
        return replace(
            self,
            tables={name: self.tables[name].where("FALSE") for name in table_names},
        )

    def validate(self) -> None:
        """Raise ``ModelError`` if Spark cannot resolve a join or field, or a lookup has duplicate join keys."""
        dimensions_by_joins = defaultdict(list)
        measures_by_joins = defaultdict(list)
        for dimension in self.model.dimensions:
            dimensions_by_joins[self.model.joins_behind([dimension.expr])].append(
                dimension.name
            )
        for measure in self.model.measures:
            measures_by_joins[
                self.model.joins_behind(_get_input_expressions(measure.parts))
            ].append(measure.name)
        try:
            empty_view = self.without_rows()
            empty_view._joined(self.model.joins)
            # Resolve each field with only the lookups it references, as a real query would.
            for joins in dimensions_by_joins.keys() | measures_by_joins.keys():
                empty_view.query(measures_by_joins[joins], dimensions_by_joins[joins])
        except AnalysisException as error:
            raise ModelError(
                f"{self.model.name} does not fit its tables: {_clean_error_message(error)}"
            ) from None
        for join in self.model.joins:
            if join_keys := list(
                map(quoted, join.using or _parse_equi_join_keys(join).values())
            ):
                key_counts_df = (
                    self.tables[join.source]
                    .selectExpr(*join_keys)
                    .dropna()
                    .groupBy(*join_keys)
                    .agg(count("*"))
                )
                if not key_counts_df.where(key_counts_df[len(join_keys)] > 1).isEmpty():
                    raise ModelError(
                        f"lookup {join.name!r} has several rows for a key, and would multiply the facts"
                    )

    def keys(self, terms: Iterable[str]) -> list[str]:
        """Resolve names, display names or synonyms to canonical dimension names."""
        return [
            dimension.name
            for dimension in _require_unique_fields(map(self._dimension, terms))
        ]

    def sort_order(
        self, order_by: SortOrder, requested_fields: Sequence[str]
    ) -> SortOrder:
        """Validate a sort order and resolve its keys to result column names."""
        columns = {self._field(term).name for term in requested_fields}
        resolved_order = {
            self._field(term).name: direction for term, direction in order_by.items()
        }
        for name, direction in resolved_order.items():
            if name not in columns:
                raise RequestError(
                    f"cannot sort by {name!r}, which the request does not ask for"
                )
            if direction not in DIRECTIONS:
                raise RequestError(
                    f"sort direction {direction!r} is neither 'asc' nor 'desc'"
                )
        return resolved_order

    def _aggregate_before_lookup(
        self, aggregates: Sequence[Aggregate], key_aliases: Mapping[str, str]
    ) -> DataFrame | None:
        """Pre-aggregate before the lookup join, or return None if this optimization does not apply.

        It applies to large queries whose grouping keys are nearly unique in a lookup that nothing else references.
        """
        dimensions = {alias: self._dimension(key) for key, alias in key_aliases.items()}
        key_exprs = {alias: dimension.expr for alias, dimension in dimensions.items()}
        join = next(
            (
                candidate
                for candidate in self.model.joins
                if extract_identifiers(key_exprs.values()) == {candidate.name.lower()}
            ),
            None,
        )
        if (
            not join
            or not join.using
            or any(dim in self.derived for dim in dimensions.values())
        ):
            return None
        if join in (
            *self.model.joins_behind(_get_input_expressions(aggregates)),
            *self._joins_behind(self.filters),
        ):
            return None
        num_tasks = estimate_group_tasks(
            self.tables[self.model.source], join.using, aggregates
        )
        lookup_df = prune_columns(
            self.tables[join.source], [*key_exprs.values(), *join.using]
        ).alias(join.name)
        if not num_tasks or not is_nearly_unique(lookup_df, key_exprs.values()):
            return None
        facts_df = self._rows(
            {}, [*_get_input_expressions(aggregates), *map(quoted, join.using)]
        )
        return aggregate_before_lookup(
            facts_df, lookup_df, join.using, key_exprs, aggregates, num_tasks
        )

    def _rows(
        self, key_aliases: Mapping[str, str], input_exprs: Sequence[str]
    ) -> DataFrame:
        """Return the filtered rows with aliased grouping keys and the columns referenced by ``input_exprs``.

        Filters reference dimensions while measures reference table columns, and their names can collide.
        The input columns therefore use internal aliases while the filters are applied.
        """
        required_dims = self._dimensions_behind(
            [*self.filters, *map(quoted, key_aliases)]
        )
        expressions = [*(dim.expr for dim in required_dims), *input_exprs]
        # Join the lookups used by filters first, so later joins only process matching rows.
        joins = list(
            dict.fromkeys(
                [
                    *self._joins_behind(self.filters),
                    *self.model.joins_behind(expressions),
                ]
            )
        )
        joined_df = self._joined(joins, expressions)

        alias_exprs, restore_exprs = _build_alias_projections(
            joined_df, [join.name for join in joins], input_exprs
        )
        # Unqualified columns resolve to the source, even if a lookup has a column with the same name.
        qualified_names = {
            name: f"{SOURCE_ALIAS}.{quoted(name)}"
            for name in self._shared_columns(joins)
        }
        dimension_exprs = [
            f"({replace_identifiers(dim.expr, qualified_names)}) AS {quoted(dim.name)}"
            for dim in required_dims
            if dim not in self.derived
        ]
        filtered_df = self._filtered(
            joined_df.selectExpr(*dimension_exprs, *alias_exprs),
            [dim for dim in required_dims if dim in self.derived],
        )
        return filtered_df.selectExpr(
            *[f"{quoted(key)} AS {alias}" for key, alias in key_aliases.items()],
            *restore_exprs,
        )

    def _joined(
        self, joins: Sequence[Join], expressions: Sequence[str] = ()
    ) -> DataFrame:
        """Left join the source to the lookup tables, each pruned to its referenced columns."""
        join_exprs = [expr for join in joins for expr in (join.on, *join.using)]
        df = self._source_in_chosen_periods().alias(SOURCE_ALIAS)
        # Limit skew detection to rows that match the source-only filters.
        source_filters = tuple(
            condition
            for condition in self.filters
            if not self._joins_behind([condition])
        )
        facts_df = (
            replace(self, filters=source_filters).source_rows()
            if joins and source_filters
            else df
        )
        for join in joins:
            lookup_df = prune_columns(
                self.tables[join.source], [*expressions, *join_exprs]
            ).alias(join.name)
            if join.using:
                df = lookup(df, lookup_df, join.using, "left", facts=facts_df)
            elif is_broadcastable(lookup_df):
                df = df.join(broadcast(lookup_df), F.expr(join.on), "left")
            elif key_mapping := _parse_equi_join_keys(join):
                join_keys = [f"_on_{index}" for index in range(len(key_mapping))]
                left_keys = {
                    key: F.expr(column) for key, column in zip(join_keys, key_mapping)
                }
                right_keys = {
                    key: F.expr(quoted(column))
                    for key, column in zip(join_keys, key_mapping.values())
                }
                df = lookup(
                    df.withColumns(left_keys),
                    lookup_df.withColumns(right_keys),
                    join_keys,
                    "left",
                ).drop(*join_keys)
            else:
                df = df.join(lookup_df, F.expr(join.on), "left")
        return df

    def _source_in_chosen_periods(self) -> DataFrame:
        """Return the source with filters on a single period dimension pushed down as date ranges."""
        df = self.tables[self.model.source]
        for condition in self.filters:
            identifiers = extract_identifiers([condition])
            match [
                dim
                for dim in (*self.model.dimensions, *self.derived)
                if dim.name.lower() in identifiers
            ]:
                case [period] if period.period_of:
                    spark = df.sparkSession
                    date_col = quoted(period.period_of)
                    df = df.where(
                        period_range_sql(
                            spark, condition, period.name, period.period_sql, date_col
                        )
                    )
        return df

    def _shared_columns(self, joins: Sequence[Join]) -> set[str]:
        lookup_columns = {
            name.lower() for join in joins for name in self.tables[join.source].columns
        }
        return {
            name
            for name in self.tables[self.model.source].columns
            if name.lower() in lookup_columns
        }

    def _filtered(self, df: DataFrame, derived: Sequence[Dimension]) -> DataFrame:
        try:
            for dimension in derived:
                df = df.withColumn(dimension.name, F.expr(dimension.expr))
            for condition in self.filters:
                # Evaluate as a column: a direct filter could resolve upstream columns that are not dimensions.
                df = df.withColumn("_passes", F.expr(condition)).where("_passes")
        except AnalysisException as error:
            raise RequestError(
                f"not a valid expression over dimensions: {_clean_error_message(error)}"
            ) from None
        return df

    def _dimensions_behind(self, expressions: Sequence[str]) -> list[Dimension]:
        """Return the dimensions the expressions depend on, directly or transitively, in definition order."""
        identifiers = extract_identifiers(expressions)
        dependencies = []
        for dimension in reversed((*self.model.dimensions, *self.derived)):
            if dimension.name.lower() in identifiers:
                dependencies.insert(0, dimension)
                identifiers |= extract_identifiers([dimension.expr])
        return dependencies

    def _joins_behind(self, filters: Sequence[str]) -> tuple[Join, ...]:
        return self.model.joins_behind(
            dimension.expr for dimension in self._dimensions_behind(filters)
        )

    def _field(self, term: str) -> Field:
        return self._derived(term) or self.model.field(term)

    def _dimension(self, term: str) -> Dimension:
        return self._derived(term) or self.model.dimension(term)

    def _derived(self, term: str) -> Dimension | None:
        return next(
            (dim for dim in self.derived if dim.name.lower() == term.lower()), None
        )

    def _key_columns(self, terms: Iterable[str]) -> list[Column]:
        dimensions = map(self._dimension, terms)
        return [
            F.expr(quoted(dim.name)).alias(dim.name, metadata=dim.metadata)
            for dim in dimensions
        ]

    def _over_dimensions(self, expression: str) -> str:
        """Rewrite the expression to use canonical dimension names."""
        if may_read_outside_row(expression):
            raise RequestError(
                "an expression over dimensions may run no subquery or code"
            )
        terms = extract_identifiers([expression]) & self.model.terms
        return replace_identifiers(
            expression,
            {
                term: quoted(name)
                for term in terms
                if (name := self._dimension(term).name) != term
            },
        )


def _require_unique_fields(fields: Iterable[Field]) -> list:
    fields = list(fields)
    for field in fields:
        if fields.count(field) > 1:
            raise RequestError(f"{field.name!r} is asked for more than once")
    return fields


def _parse_equi_join_keys(join: Join) -> dict[str, str]:
    """Map left-side join keys to lookup columns, or return an empty dict if this is not a simple equi-join."""
    key_mapping = {}
    lookup_prefix = f"{join.name.lower()}."
    for conjunct in split_conjuncts(join.on):
        equality = re.fullmatch(r"\s*([\w.]+)\s*=\s*([\w.]+)\s*", conjunct)
        left_key, right_key = (
            sorted(
                equality.groups(),
                key=lambda operand: operand.lower().startswith(lookup_prefix),
            )
            if equality
            else ("", "")
        )
        if (
            left_key in key_mapping
            or left_key.lower().startswith(lookup_prefix)
            or not right_key.lower().startswith(lookup_prefix)
        ):
            return {}
        key_mapping[left_key] = right_key[len(lookup_prefix) :]
    return key_mapping


def _get_input_expressions(aggregates: Iterable[Aggregate]) -> list[str]:
    return [agg.input_sql for agg in aggregates]


def _build_alias_projections(
    joined_df: DataFrame, lookup_names: Sequence[str], input_exprs: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Build two select lists: one aliases the columns used by ``input_exprs``, the other restores them.

    Source columns are restored under their original names. Each table referenced by name is restored
    as a struct, so ``table.column`` still resolves.
    """
    alias_exprs, restore_exprs, identifiers = [], [], extract_identifiers(input_exprs)
    for table in SOURCE_ALIAS, *(
        name for name in lookup_names if name.lower() in identifiers
    ):
        columns = find_referenced_columns(
            joined_df.select(f"{quoted(table)}.*").columns, input_exprs
        )
        column_aliases = {
            quoted(column): f"_column_{len(alias_exprs) + index}"
            for index, column in enumerate(columns)
        }
        alias_exprs += [
            f"{quoted(table)}.{column} AS {alias}"
            for column, alias in column_aliases.items()
        ]
        fields = [f"{alias} AS {column}" for column, alias in column_aliases.items()]
        if table == SOURCE_ALIAS:
            restore_exprs += fields
            identifiers -= set(map(str.lower, columns))
        if table.lower() in identifiers:
            restore_exprs.append(f"struct({', '.join(fields)}) AS {quoted(table)}")
    return alias_exprs, restore_exprs


def _build_key_aliases(keys: Iterable[str]) -> dict[str, str]:
    return {key: f"_key_{index}" for index, key in enumerate(dict.fromkeys(keys))}


def _restore_key_names(df: DataFrame, key_aliases: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed({alias: key for key, alias in key_aliases.items()})


def _clean_error_message(error: AnalysisException) -> str:
    """Return Spark's error message without the query plan or suggestions that expose internal columns."""
    return str(error).strip().splitlines()[0].partition(" Did you mean")[0]
