"""Job output storage: a catalog namespace of Parquet tables under a single location."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import quarter, year, zeroifnull
from pyspark.sql.types import StructType

from starmetrics.functions.sql import literal, quoted
from starmetrics.scratch import get_scratch_dir
from starmetrics.sources.files import SharedPath

log = logging.getLogger(__name__)

COMPRESSION = "zstd"
# Warehouse.build partitions a table by this column if it is present.
PERIOD = "period"

_OWNER_MARKER = "_STARMETRICS"
_CONCURRENT_WRITES = 8


@dataclass(frozen=True)
class TableBuildResult:
    """The result of building one table: ``stored``, ``failed`` or ``skipped``."""

    table: str
    status: str
    error: Exception | None = None


class BuildError(RuntimeError):
    """Raised when a table in a build cannot be written. ``outcomes`` holds the result for every table."""

    def __init__(self, outcomes: Sequence[TableBuildResult]) -> None:
        super().__init__(
            ", ".join(f"{outcome.table}: {outcome.status}" for outcome in outcomes)
        )
        self.outcomes = list(outcomes)


class Warehouse:
    """A catalog namespace and its storage location, both created if they do not exist.

    Jobs overwrite tables, so the location must be new, empty or an existing warehouse. Any other
    non-empty directory is rejected. Output tables use the same layout as input tables, so one
    job's target can be the next job's data directory.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str, comment: str = ""
    ) -> None:
        self.spark = spark
        self.namespace = validate_name(namespace)
        self.location = SharedPath(spark, location)
        contents = self.location.children()
        if contents and _OWNER_MARKER not in contents:
            raise ValueError(
                f"{self.location} holds other files; give the warehouse a folder of its own"
            )
        (self.location / _OWNER_MARKER).touch()
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} "
            f"COMMENT {literal(comment)} LOCATION {literal(str(self.location))}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in the shared scratch directory, for jobs with no explicit target."""
        name = f"starmetrics_{uuid.uuid4().hex[:12]}"
        return cls(spark, name, f"{get_scratch_dir(spark)}/{name}")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def qualified(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(validate_name(name))}"

    def path(self, name: str) -> SharedPath:
        return self.location / f"{validate_name(name)}.parquet"

    def state_path(self, name: str) -> SharedPath:
        """Return the path where a table's incremental job checkpoints its progress."""
        return self.location / f"{validate_name(name)}.state"

    def require_apart_from(self, folder: SharedPath) -> None:
        """Raise if ``folder`` is the warehouse location, since the job would overwrite its own input."""
        if str(folder) == str(self.location):
            raise ValueError(f"{folder} cannot be both the input and the target")

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or fully overwrite a table, including any output left by an earlier run, and return it."""
        writer = parquet_writer(df, partition_by).option("path", str(self.path(name)))
        writer.saveAsTable(self._own_table(name))
        return self[name]

    def build(self, *stages: Mapping[str, DataFrame]) -> list[TableBuildResult]:
        """Run the stages sequentially, writing the tables within each stage concurrently.

        Every table's outcome is logged. If a write fails, later stages are skipped and a
        ``BuildError`` is raised.
        """
        outcomes: list[TableBuildResult] = []
        try_store = inheritable_thread_target(self.spark)(self._attempt)
        with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
            for stage in stages:
                if any(outcome.error for outcome in outcomes):
                    outcomes += [TableBuildResult(name, "skipped") for name in stage]
                else:
                    outcomes += pool.map(try_store, stage, stage.values())
        for outcome in outcomes:
            level = logging.INFO if outcome.status == "stored" else logging.ERROR
            log.log(
                level,
                "%s.%s %s",
                self.namespace,
                outcome.table,
                outcome.status,
                exc_info=outcome.error,
            )
        errors = [outcome.error for outcome in outcomes if outcome.error]
        if errors:
            raise BuildError(outcomes) from errors[0]
        return outcomes

    def register(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or refresh the catalog entry for a table whose files were written directly to its path."""
        table = self._own_table(name)
        columns = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet {partition_clause} "
            f"LOCATION {literal(str(self.path(name)))}"
        )
        self.spark.sql(
            f"ALTER TABLE {table} RECOVER PARTITIONS"
            if partition_clause
            else f"REFRESH TABLE {table}"
        )

    def widen(self, name: str, column_types: Mapping[str, str]) -> None:
        """Widen column types of an unpartitioned table without rewriting its data files."""
        df = self[name]
        widened_schema = df.withColumns(
            {
                column: df[quoted(column)].cast(data_type)
                for column, data_type in column_types.items()
            }
        ).schema
        # A Parquet table's column types cannot be altered, but an external table can be dropped and recreated.
        self.spark.sql(f"DROP TABLE {self._own_table(name)}")
        self.register(name, widened_schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, casting them to its schema."""
        df.to(self[name].schema).write.option("compression", COMPRESSION).insertInto(
            self._own_table(name)
        )

    def publish(self, name: str, query: str) -> None:
        """Create or replace a view in the namespace."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} WITH SCHEMA COMPENSATION AS {query}"
        )

    def _own_table(self, name: str) -> str:
        """Return the qualified table name. Raise if it exists in the catalog but not at the expected location."""
        table = self.qualified(name)
        if self.spark.catalog.tableExists(table):
            location = json.loads(
                self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
            ).get("location")
            if not location or str(SharedPath(self.spark, location)) != str(
                self.path(name)
            ):
                raise ValueError(f"{table} already exists outside {self.location}")
        return table

    def _attempt(self, name: str, df: DataFrame) -> TableBuildResult:
        try:
            self.store(name, df, [PERIOD] if PERIOD in df.columns else [])
        except Exception as error:
            return TableBuildResult(name, "failed", error)
        return TableBuildResult(name, "stored")


def with_quarter_partition(df: DataFrame, date_col: str) -> DataFrame:
    """Add the year-quarter partition column ``PERIOD`` (e.g. 20243), so that date filters can skip files."""
    return df.withColumn(PERIOD, zeroifnull(year(date_col) * 10 + quarter(date_col)))


def parquet_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a Parquet writer that overwrites its entire destination."""
    writer = df.write
    if partition_by:
        # Rebalance so that small partitions get one file each and large ones are split across tasks.
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer = writer.options(compression=COMPRESSION, partitionOverwriteMode="static")
    return writer.format("parquet").mode("overwrite")


def validate_name(name: str) -> str:
    """Check that ``name`` is safe as both a catalog identifier and a path component, and return it."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )
    return name
