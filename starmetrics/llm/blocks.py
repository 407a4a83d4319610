"""Shuffle large numbers of small fixed-size records as binary blocks, one per input batch and target group."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm.arrays import run_offsets

BLOCK_SCHEMA = "group int, block binary"


def to_blocks(records: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """Pack records into one block per group, transposing their bytes to improve shuffle compression."""
    order = np.argsort(groups, kind="stable")
    runs = run_offsets(groups[order])
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)[order]
    blocks = [
        record_bytes[start:stop].T.tobytes() for start, stop in zip(runs, runs[1:])
    ]
    return pa.record_batch(
        {
            "group": groups[order[runs[:-1]]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def apply_to_groups(
    blocks: DataFrame,
    record: np.dtype,
    compute: Callable[[np.ndarray], pa.RecordBatch],
    ddl: str,
) -> DataFrame:
    """Shuffle the blocks and apply ``compute`` to each group's records. Groups map to partitions round-robin."""

    def process_group(group: pa.Table) -> pa.Table:
        parts = [
            np.frombuffer(block.as_buffer(), np.uint8).reshape(record.itemsize, -1)
            for block in group["block"]
        ]
        return pa.Table.from_batches(
            [compute(np.concatenate(parts, axis=1).T.ravel().view(record))]
        )

    repartitioned = blocks.repartitionById(
        shuffle_partitions(blocks.sparkSession), "group"
    )
    return repartitioned.groupBy("group").applyInArrow(process_group, ddl)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
