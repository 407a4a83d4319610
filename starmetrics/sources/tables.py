"""Input table definitions and their batch, streaming and SQL readers."""

from __future__ import annotations

import re
import threading
import zlib
from collections.abc import Collection, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmetrics.functions.masks import MaskPolicy
from starmetrics.functions.sql import literal, quoted
from starmetrics.scratch import get_scratch_dir
from starmetrics.sources.files import SharedPath
from starmetrics.sources.warehouse import Warehouse, parquet_writer

# A table name, optionally qualified by a namespace. Anything else could be a path that bypasses masking.
TABLE_NAME = re.compile(r"(?:(?:\w+|`\w+`)\.){1,2}(?:\w+|`\w+`)|\w+")
_SCHEMA_LOCK = threading.Lock()


class Frames(Protocol):
    """A mapping from table name to DataFrame, such as a ``Tables`` or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class Relation(Protocol):
    """A named data source: a stored table, a calendar or a view."""

    name: str

    def frame(self, tables: Tables) -> DataFrame:
        """Return the relation as a DataFrame."""

    def sql(self, tables: Tables) -> str:
        """Return an equivalent SQL query that can be used as a view definition."""


@dataclass(frozen=True)
class Table:
    """A stored Parquet table, with the masking and deduplication rules applied on read.

    ``has_copies`` marks a lookup table that may contain duplicate rows. It is deduplicated on read to
    prevent join fan-out.
    """

    name: str
    columns: Mapping[str, str]
    policy: MaskPolicy | None = None
    has_copies: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def widest_schema(self) -> str:
        """A schema that reads both declared and widened types, up to precision 38 and two extra digits of scale."""
        return ", ".join(
            f"{quoted(name)} {_widen_type(data_type)}"
            for name, data_type in self.columns.items()
        )

    @property
    def casts(self) -> list[str]:
        return [
            f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
            for name, data_type in self.columns.items()
        ]

    def frame(self, tables: Tables) -> DataFrame:
        return self.governed(tables.as_stored(self.name), tables.groups)

    def governed(self, df: DataFrame, groups: Collection[str]) -> DataFrame:
        """Apply the table's masking and deduplication rules for a member of ``groups``."""
        if self.policy:
            df = self.policy.apply(df, groups)
        return df.distinct() if self.has_copies else df

    def sql(self, tables: Tables) -> str:
        return self.governed_sql(
            f"(SELECT {', '.join(self.casts)} FROM {tables.stored_sql(self)})",
            tables.groups,
        )

    def governed_sql(self, source_sql: str, groups: Collection[str]) -> str:
        """Return the SQL equivalent of ``governed``, with ``source_sql`` as the FROM clause."""
        columns = (
            ", ".join(self.policy.columns_sql(self.columns, groups))
            if self.policy
            else "*"
        )
        return f"{'SELECT DISTINCT' if self.has_copies else 'SELECT'} {columns} FROM {source_sql}"


class Tables:
    """A registry of the relations over one data directory, masked for a member of ``groups``.

    Table ``name`` resolves to the file or directory ``<folder>/<name>.parquet``, and its schema is inferred
    if it is not declared. A qualified ``namespace.name`` is read from the session catalog instead, with
    the rules declared for ``name``. A table's files are listed on first access, so all queries through one
    ``Tables`` see the same snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        relations: Iterable[Relation] = (),
        groups: Collection[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.groups = groups
        self._relations = {relation.name: relation for relation in relations}
        self._schema_folder: SharedPath | None = None
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def sql(self, name: str) -> str:
        """Return a FROM-clause subquery equivalent to ``self[name]``."""
        if name in self._relations:
            return f"({self._relations[name].sql(self)})"
        if self._is_in_catalog(name):
            return f"({self._rules_for(name).governed_sql(name, self.groups)})"
        return f"({self._rules_for(name).governed_sql(f'parquet.{quoted(self.path(name))}', self.groups)})"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def as_stored(self, name: str, files: Sequence[str] = ()) -> DataFrame:
        """Read a table, or a subset of its files, without masking or deduplication. Intended for loads and audits."""
        table = self._table(name)
        reader = self.spark.read.schema(
            table.widest_schema if self._schema_folder else table.schema
        )
        if files and SharedPath(self.spark, self.path(name)).is_folder():
            reader = reader.option("basePath", self.path(name))
        return reader.parquet(*files or [self.path(name)]).selectExpr(*table.casts)

    def stored_sql(self, table: Table) -> str:
        """Return a FROM-clause expression that reads a table's current files at query time.

        SQL cannot specify a schema for a path, but Spark infers it from a Parquet summary file if one is
        present. A summary file with the widest schema is therefore read alongside the data files.
        """
        schema_root = self._schema_folder or SharedPath(
            self.spark, get_scratch_dir(self.spark)
        )
        schema_dir = (
            schema_root
            / f"{table.name}.{zlib.crc32(table.widest_schema.encode()):08x}.schema"
        )
        with _SCHEMA_LOCK:
            if not (schema_dir / "_WRITTEN").exists():
                empty_df = (
                    self.spark.range(0)
                    .select()
                    .to(StructType.fromDDL(table.widest_schema))
                )
                parquet_writer(empty_df).option(
                    "parquet.summary.metadata.level", "COMMON_ONLY"
                ).save(str(schema_dir))
                (schema_dir / "_WRITTEN").touch()
        return f"parquet.{quoted(self.path(table.name))} WITH ('path' = {literal(f'{schema_dir}/_common_metadata')})"

    def for_views(self, target: Warehouse | None = None) -> Tables:
        """Return a copy for views in ``target`` or the session that casts widened types instead of failing."""
        lenient_tables = copy(self)
        lenient_tables._schema_folder = (
            target.location
            if target
            else SharedPath(self.spark, get_scratch_dir(self.spark))
        )
        lenient_tables._opened = {}
        return lenient_tables

    def stream(self, name: str, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most ``max_files`` files per micro-batch."""
        table, path = self._table(name), self.path(name)
        if not SharedPath(self.spark, path).is_folder():
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(table.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # By default, the file source skips files more than a week older than the newest one.
        return table.governed(
            reader.option("maxFileAge", "36500d").parquet(path), self.groups
        )

    def shows_clear_values(self) -> bool:
        """Return whether the caller is exempt from any table's masking policy."""
        stored_tables = [
            relation
            for relation in self._relations.values()
            if isinstance(relation, Table)
        ]
        return any(
            table.policy.exempts(self.groups) for table in stored_tables if table.policy
        )

    def _open(self, name: str) -> DataFrame:
        if name in self._relations:
            return self._relations[name].frame(self)
        if self._is_in_catalog(name):
            return self._rules_for(name).governed(self.spark.table(name), self.groups)
        return self._rules_for(name).governed(
            self.spark.read.parquet(self.path(name)), self.groups
        )

    @staticmethod
    def _is_in_catalog(name: str) -> bool:
        if not TABLE_NAME.fullmatch(name):
            raise KeyError(f"{name!r} is not the name of a table")
        return "." in name

    def _rules_for(self, table_name: str) -> Table:
        relation = self._relations.get(
            table_name.rpartition(".")[2].strip("` ").lower()
        )
        return relation if isinstance(relation, Table) else Table(table_name, {})

    def _table(self, name: str) -> Table:
        table = self._relations.get(name)
        if not isinstance(table, Table):
            raise KeyError(f"{name!r} is not declared as a stored table")
        return table


class WarehouseTables(Tables):
    """Relations backed by a warehouse's catalog tables, using the schemas registered in the catalog."""

    def __init__(
        self,
        source: Warehouse,
        relations: Iterable[Relation],
        groups: Collection[str] = (),
    ) -> None:
        super().__init__(source.spark, str(source.location), relations, groups)
        self._source = source

    def stored_sql(self, table: Table) -> str:
        """Return a subquery over the catalog table. Missing declared columns are null, as in a direct file read."""
        stored_columns = self._source[table.name].columns
        columns = [
            quoted(name) if name in stored_columns else f"NULL AS {quoted(name)}"
            for name in table.columns
        ]
        return (
            f"(SELECT {', '.join(columns)} FROM {self._source.qualified(table.name)})"
        )


def _widen_type(data_type: str) -> str:
    if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", data_type):
        return (
            f"decimal(38,{int(decimal_match[2]) + min(2, 38 - int(decimal_match[1]))})"
        )
    return {
        "tinyint": "bigint",
        "smallint": "bigint",
        "int": "bigint",
        "float": "double",
    }.get(data_type, data_type)


def inline_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literal rows. They are inlined in the plan, so Spark knows their exact size."""
    values = ", ".join(
        f"({', '.join(map(literal, row))})" for row in rows or [[None] * len(columns)]
    )
    casts = ", ".join(
        f"CAST(col{position} AS {data_type}) AS {quoted(name)}"
        for position, (name, data_type) in enumerate(columns.items(), start=1)
    )
    return spark.sql(f"SELECT {casts} FROM VALUES {values} WHERE {literal(bool(rows))}")
