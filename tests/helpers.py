"""Helpers for writing test tables and comparing results against DuckDB or plain Python references."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmetrics import Table, Warehouse
from starmetrics.healthcare import star as healthcare
from starmetrics.operators.lookups import BROADCAST_LIMIT_SETTING
from starmetrics.retail import star as retail

ALL_TABLES = (
    *retail.TABLES,
    *healthcare.TABLES,
    healthcare.SUBMISSIONS,
    healthcare.BUDGET,
)

# Disable broadcast joins and partition coalescing so small tables shuffle into many partitions like large ones.
CLUSTER_LIKE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash(
    target_class: type, method_name: str, after: bool
) -> AbstractContextManager:
    """Patch a method to raise ``SimulatedCrash`` just before it runs, or just after if ``after`` is true."""
    original = getattr(target_class, method_name)

    def crash(*args):
        if after:
            original(*args)
        raise SimulatedCrash(method_name)

    return patch.object(target_class, method_name, crash)


def simulate_restart(target: Warehouse) -> Warehouse:
    """Simulate a new session without a metastore by dropping catalog entries while keeping the data files."""
    for kind in "VIEW", "TABLE":
        for _, name, _ in (
            target.spark.sql(f"SHOW {kind}S IN {target.namespace}")
            .where("NOT isTemporary")
            .collect()
        ):
            target.spark.sql(f"DROP {kind} {target.qualified(name)}")
    return Warehouse(target.spark, target.namespace, str(target.location))


def list_data_files(target: Warehouse, name: str) -> set[Path]:
    return set(
        Path(str(target.path(name)).removeprefix("file:")).rglob("part-*.parquet")
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def add_file(folder: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table. Columns missing from a row are null."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"delivery-{len(list(table_dir.iterdir())):03}.parquet"
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )
    # Write to a hidden file and rename it, so a stream watching the directory never reads a partial file.
    pq.write_table(arrow_table, table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all tables of both star schemas. Tables not given in ``rows`` are written empty."""
    for table in ALL_TABLES:
        add_file(folder, table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def run_sql(folder: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table.name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str | Path, query: str) -> None:
    columns, rows = run_sql(folder, query)
    assert result.columns == columns
    assert_rows(result, rows)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def executed_plan(rows: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    rows.collect()
    return physical_plan(rows).split("== Initial Plan ==")[0]


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return found == wanted
