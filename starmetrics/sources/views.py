"""Row-level views over a star schema, and helpers to publish any relation as a SQL view."""

from __future__ import annotations

import re
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import compress, product
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmetrics.functions.sql import quoted
from starmetrics.operators.lookups import hot_keys_sql, lookup, prune_columns
from starmetrics.sources.tables import Frames, Relation, Tables
from starmetrics.sources.warehouse import Warehouse

# Temporary views are shared within a session, so lock to ensure each caller gets the view it published.
_VIEW_LOCK = threading.Lock()


class Lookup(NamedTuple):
    """An aliased lookup table, joined to the fact table by key columns (``using``) or a condition (``on``).

    ``read_as`` optionally names a query to read instead of the table, with the same rows and extra columns.
    """

    alias: str
    table: str
    using: Sequence[str] = ()
    on: str = ""
    read_as: str = ""


def star_join_sql(
    tables: Tables,
    fact: str,
    alias: str,
    how: str,
    lookups: Sequence[Lookup],
    columns: Sequence[str],
    where: str,
) -> str:
    """Build a query that joins a fact table to its lookups without shuffling hot keys.

    As in ``lookup``, each large table's hot keys are broadcast-joined in a separate branch. The branches
    are disjoint and cover all rows, so the query stays correct when the key distribution changes.
    """
    hot_key_filters = {}
    for join in lookups:
        if join.using and set(join.using) <= set(tables[fact].columns):
            lookup_df = prune_columns(tables[join.table], [*join.using, *columns])
            hot_key_filters[join.alias] = hot_keys_sql(
                tables[fact], lookup_df, join.using
            )
    hot_key_filters = {
        name: condition for name, condition in hot_key_filters.items() if condition
    }

    def build_branch_sql(broadcast_aliases: Sequence[str]) -> str:
        branch_filter = " AND ".join(
            is_hot if name in broadcast_aliases else f"NOT {is_hot}"
            for name, is_hot in hot_key_filters.items()
        )
        hint = (
            f"/*+ BROADCAST({', '.join(map(quoted, broadcast_aliases))}) */ "
            if broadcast_aliases
            else ""
        )
        fact_sql = apply_filter(tables.sql(fact), branch_filter)
        clauses = [
            f"SELECT {hint}{', '.join(columns)}",
            f"FROM {fact_sql} AS {quoted(alias)}",
        ]
        for join in lookups:
            lookup_sql = apply_filter(
                join.read_as or tables.sql(join.table),
                hot_key_filters[join.alias] if join.alias in broadcast_aliases else "",
            )
            join_criteria = (
                f"USING ({', '.join(map(quoted, join.using))})"
                if join.using
                else f"ON {join.on}"
            )
            clauses.append(
                f"{how} JOIN {lookup_sql} AS {quoted(join.alias)} {join_criteria}"
            )
        return "\n".join([*clauses, f"WHERE {where}"])

    def apply_filter(source_sql: str, condition: str) -> str:
        return (
            f"(SELECT * FROM {source_sql} WHERE {condition})"
            if condition
            else source_sql
        )

    broadcast_flags = product([False, True], repeat=len(hot_key_filters))
    return "\nUNION ALL\n".join(
        build_branch_sql(list(compress(hot_key_filters, flags)))
        for flags in broadcast_flags
    )


@dataclass(frozen=True)
class DetailView:
    """A fact table filtered by ``where`` and inner-joined to its lookup tables.

    ``lookups`` maps each lookup table to its join key. List large tables first, so that
    their shuffles carry the fewest columns.
    """

    name: str
    fact: str
    lookups: Mapping[str, str]
    columns: Sequence[str]
    where: str = "TRUE"

    def frame(self, tables: Frames) -> DataFrame:
        joined_df = fact_df = tables[self.fact].alias(self.fact).where(self.where)
        for name, join_key in self.lookups.items():
            lookup_df = prune_columns(tables[name], [join_key, *self.columns])
            joined_df = lookup(
                joined_df, lookup_df.alias(name), [join_key], facts=fact_df
            )
        return joined_df.selectExpr(*self.columns)

    def narrowed(self, column_names: Sequence[str]) -> DetailView:
        """Return a copy of the view that selects only the named columns."""
        columns_by_name = {
            re.split(r"\W", column)[-1]: column for column in self.columns
        }
        return replace(self, columns=[columns_by_name[name] for name in column_names])

    def widened(self, *columns: str) -> DetailView:
        """Return a copy of the view with additional columns."""
        return replace(self, columns=[*self.columns, *columns])

    def without(self, table: str) -> DetailView:
        """Return a copy of the view without the given lookup. Its columns must then be removed with ``narrowed``."""
        return replace(
            self,
            lookups={
                name: join_key
                for name, join_key in self.lookups.items()
                if name != table
            },
        )

    def sql(self, tables: Tables) -> str:
        lookups = [
            Lookup(name, name, [join_key]) for name, join_key in self.lookups.items()
        ]
        return star_join_sql(
            tables, self.fact, self.fact, "INNER", lookups, self.columns, self.where
        )


def publish_view(
    tables: Tables,
    relation: Relation,
    target: Warehouse | None = None,
    name: str | None = None,
) -> DataFrame:
    """Create or replace a view, named after the relation by default, and return it as a DataFrame.

    The view is persisted in the ``target`` namespace if one is given, and is temporary otherwise. Either way
    it is defined in SQL, so each query reads the current files. Stored columns are cast to their
    declared types first, so the view's schema is stable when some or all of a table's files use wider types.
    """
    name = name or relation.name
    if not target:
        query = relation.sql(tables.for_views())
        with _VIEW_LOCK:
            tables.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} AS {query}"
            )
            return tables.spark.table(quoted(name))
    if tables.shows_clear_values():
        raise PermissionError(
            "a view that others can read must be published under the masks"
        )
    target.publish(name, relation.sql(tables.for_views(target)))
    return target[name]
