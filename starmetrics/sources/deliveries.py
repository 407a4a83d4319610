"""Incremental ingestion of the files added to a table since a job's last run."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmetrics.sources.files import SharedPath
from starmetrics.sources.tables import Tables
from starmetrics.sources.warehouse import parquet_writer

_FILE_METADATA_COLUMNS = ["path", "length", "modificationTime"]


class FileBatch(NamedTuple):
    """Rows from a batch of new files, or a full reload (``is_whole``) if earlier files were modified or deleted."""

    name: str
    rows: DataFrame
    is_whole: bool


def deliveries(
    tables: Tables, table_name: str, state_dir: SharedPath
) -> Iterator[FileBatch]:
    """Yield any uncommitted batch from an interrupted run, then a batch of any new files.

    Files are identified by path, size and modification time, not by content, so late-arriving rows are never
    dropped. A batch's manifest is written before it is yielded, and the batch is committed when the next is requested.
    """
    spark = tables.spark

    def get_manifest_path(batch_id: int) -> SharedPath:
        return state_dir / "deliveries" / str(batch_id)

    def yield_and_commit(batch_id: int) -> Iterator[FileBatch]:
        new_files = (
            spark.read.parquet(str(get_manifest_path(batch_id)))
            .where("is_new")
            .collect()
        )
        yield FileBatch(
            f"delivery_{batch_id}",
            tables.as_stored(table_name, [file.path for file in new_files]),
            new_files[0].is_whole,
        )
        (get_manifest_path(batch_id) / "_FINISHED").touch()

    batch_id = next(
        batch_id
        for batch_id in count()
        if not (get_manifest_path(batch_id) / "_FINISHED").exists()
    )
    if (get_manifest_path(batch_id) / "_LISTED").exists():
        yield from yield_and_commit(batch_id)
        batch_id += 1

    files_df = (
        spark.read.format("binaryFile")
        .load(tables.path(table_name), recursiveFileLookup=True)
        .select(_FILE_METADATA_COLUMNS)
    )
    processed_df = (
        spark.read.parquet(str(get_manifest_path(batch_id - 1))).select(
            _FILE_METADATA_COLUMNS
        )
        if batch_id
        else files_df.limit(0)
    )
    is_full_reload = not processed_df.join(
        files_df, _FILE_METADATA_COLUMNS, "anti"
    ).isEmpty()
    files_df = files_df.join(
        processed_df.withColumn("is_known", lit(True)), _FILE_METADATA_COLUMNS, "left"
    )
    files_df = files_df.selectExpr(
        *_FILE_METADATA_COLUMNS,
        f"{is_full_reload} AS is_whole",
        f"{is_full_reload} OR is_known IS NULL AS is_new",
    )
    if not files_df.where("is_new").isEmpty():
        parquet_writer(files_df).save(str(get_manifest_path(batch_id)))
        (get_manifest_path(batch_id) / "_LISTED").touch()
        yield from yield_and_commit(batch_id)
