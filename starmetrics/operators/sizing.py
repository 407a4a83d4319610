"""Task count estimates based on input size, for stages that hold their rows in memory.

Spark sizes tasks by compressed input bytes, but a stage that copies, hashes or sorts those rows uses many
times more memory. These estimates only affect partitioning, never results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

# Approximate target size of the rows each task holds in memory, in bytes.
TASK_MEMORY_SETTING = "spark.starmetrics.taskMemory"
DEFAULT_TASK_MEMORY = 128 * 2**20

# Above this task count, scheduling overhead costs more than spilling.
MOST_TASKS = 20_000

# Approximate size of one value in a compressed file, and in a hash table or sort buffer.
_STORED_VALUE_BYTES, _HELD_VALUE_BYTES = 2, 32


def estimate_tasks(rows: DataFrame, values_per_row: int) -> int | None:
    """Estimate the tasks needed to hold ``values_per_row`` values per row of the largest source table of ``rows``.

    Return None if one task per core is enough, or if no size is known. Does not run a Spark job.
    """
    spark = rows.sparkSession
    row_count = max(
        (
            size / (num_columns * _STORED_VALUE_BYTES)
            for size, num_columns in _get_source_table_stats(rows)
        ),
        default=0,
    )
    task_memory = int(spark.conf.get(TASK_MEMORY_SETTING, str(DEFAULT_TASK_MEMORY)))
    num_tasks = min(
        math.ceil(row_count * values_per_row * _HELD_VALUE_BYTES / task_memory),
        MOST_TASKS,
    )
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def estimate_tasks_for_wide_rows(rows: DataFrame, values_per_row: int) -> int | None:
    """Like ``estimate_tasks``, for rows wide enough to put map tasks under memory pressure too.

    Up to the bypass merge threshold, Spark writes shuffle output directly to files; above it, each map task
    buffers all its rows. Avoiding that is worth making reduce tasks up to four times larger.
    """
    num_tasks = estimate_tasks(rows, values_per_row)
    bypass_threshold = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        bypass_threshold
        if num_tasks and bypass_threshold < num_tasks <= 4 * bypass_threshold
        else num_tasks
    )


def spread(rows: DataFrame, by: Sequence[str], values_per_row: int) -> DataFrame:
    """Repartition ``rows`` if that at least halves per-task memory during partial aggregation.

    Rows from the same input partition with equal ``by`` expressions stay together. Rows from different
    partitions are distributed independently, so a hot key is not sent to one task before partial aggregation.
    """
    num_tasks = estimate_tasks(rows, values_per_row)
    if not num_tasks or num_tasks < 2 * _estimate_scan_tasks(rows):
        return rows
    return rows.repartition(num_tasks, *map(expr, by), spark_partition_id())


def _estimate_scan_tasks(rows: DataFrame) -> float:
    spark = rows.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return max(
        spark.sparkContext.defaultParallelism,
        *(size / split_bytes for size, _ in _get_source_table_stats(rows)),
    )


def _get_source_table_stats(rows: DataFrame) -> list[tuple[int, int]]:
    """Return the size in bytes and column count of each source table of ``rows`` whose size is known."""
    if rows.isStreaming:
        return []
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    tables = map(leaves.apply, range(leaves.size()))
    table_stats = [
        (int(table.stats().sizeInBytes()), table.output().size()) for table in tables
    ]
    return [
        (size, num_columns)
        for size, num_columns in table_stats
        if num_columns and size < unknown_size
    ]
