"""Scratch storage that is shared by all executors and survives executor loss."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_WORK_DIR_ENV_VAR = "STARMETRICS_LOCAL_WORK_DIR"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory under the cluster's checkpoint directory.

    A checkpoint directory is required except in local mode, which falls back to the environment variable
    named by ``LOCAL_WORK_DIR_ENV_VAR`` and then to the SQL warehouse directory.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        base_dir = os.environ.get(LOCAL_WORK_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{base_dir.rstrip('/')}/starmetrics-{sc.applicationId}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation.

    Unlike a checkpoint, a Parquet table has size statistics and supports column pruning.
    """
    path = f"{get_scratch_dir(rows.sparkSession)}/{uuid.uuid4().hex}"
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at the next garbage collection.

    This limits a multi-step job's disk usage to that of its largest step. An existing setting is not overridden.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
