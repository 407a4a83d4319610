"""Streaming sinks that write to warehouse tables with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmetrics.sources.files import SharedPath
from starmetrics.sources.merging import MergedTable
from starmetrics.sources.warehouse import COMPRESSION, Warehouse

# Without a watermark, state grows with the number of distinct ids, so store it in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Without an ``interval`` such as "1 minute", the query processes all available files and stops.
    ``max_files`` limits the files per micro-batch; the rest are deferred to later batches.
    """

    interval: str | None = None
    max_files: int | None = 1000

    def start(self, writer: DataStreamWriter, state_path: SharedPath) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", str(state_path / "stream"))
            .start()
        )


def merge_into(
    stream: DataFrame,
    table: MergedTable,
    summarize: Callable[[DataFrame], DataFrame],
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Compute changes from each micro-batch with ``summarize`` and merge them into the table.

    Merges are idempotent: on restart, Spark replays the last batch with the same batch id,
    and the table skips it if it was already merged.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(f"batch_{batch_id}", summarize(batch_df)):
            # The batch is already merged, but its rows must still be consumed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    with _STREAM_START_LOCK, _temporary_conf_defaults(
        stream.sparkSession, _STATE_DEFAULTS
    ):
        return trigger.start(
            stream.writeStream.outputMode("update").foreachBatch(write_batch),
            table.state,
        )


def append_to(
    stream: DataFrame, target: Warehouse, name: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Add every row of the stream to a table of the warehouse."""
    target.path(name).make_folder()
    target.register(name, stream.schema)
    writer = stream.writeStream.format("parquet").options(
        path=str(target.path(name)), compression=COMPRESSION
    )
    return trigger.start(writer, target.state_path(name))


def await_streams(*queries: StreamingQuery) -> None:
    """Block until all streaming queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a streaming query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
