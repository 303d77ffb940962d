"""Streaming job runner and shared sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, sequence
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haunts.functions.times import time_slot
from haunts.plans.scratch import materialize, scratch_scope
from haunts.session import overridden
from haunts.sources.datasets import Dataset
from haunts.sources.folders import Folder

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State never expires, so store it off-heap in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Logs and tables that micro-batches read history from are partitioned by periods of this length.
PARTITION_PERIOD = timedelta(days=7)


@dataclass(frozen=True)
class StreamJob:
    """Stream writers that maintain a table under ``folder`` and resume from the checkpoints there on restart."""

    folder: Folder
    writers: Mapping[str, DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start one streaming query per writer, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        spark = self.folder.spark
        with overridden(
            spark,
            (
                {}
                if spark.conf.get(_STATE_PROVIDER_SETTING, None)
                else _ROCKSDB_STATE_SETTINGS
            ),
        ):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=(self.folder / "checkpoints" / name).path
                )
                for name, writer in self.writers.items()
            ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the table."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


def build_append_writer(stream_df: DataFrame, table_folder: Folder) -> DataStreamWriter:
    """Build a writer that appends to an ORC table. The file sink's metadata log gives exactly-once semantics."""
    return stream_df.writeStream.format("orc").option("path", table_folder.path)


def build_foreach_batch_writer(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch's new or updated rows and its batch ID.

    The handler must be idempotent. Each batch is materialized once and read back in the caller's session, where
    adaptive query execution applies.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(batch_df, stream_df.sparkSession), batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def period_partitioned_dataset(
    folder: Folder, schema: str, key: Sequence[str] = ()
) -> Dataset:
    """Open or create a dataset partitioned by an added ``period`` column, so batches can prune partitions.

    Without a ``key`` it is an append-only log.
    """
    dataset = Dataset(
        folder,
        f"{schema}, period bigint",
        [*key, "period"] if key else (),
        partition="period",
    )
    dataset.create_if_missing()
    return dataset


def period_of(timestamp: Column) -> Column:
    return time_slot(timestamp, PARTITION_PERIOD)


def explode_periods(intervals: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into one row per ``period`` that overlaps the interval from ``start`` to ``end``."""
    return intervals.withColumn(
        "period", explode(sequence(period_of(start), period_of(end)))
    )


def collect_periods(intervals: DataFrame, start: Column, end: Column) -> list[int]:
    """Collect the distinct periods from ``explode_periods``. The date range bounds the size of the result."""
    return [
        row.period
        for row in explode_periods(intervals, start, end)
        .select("period")
        .distinct()
        .collect()
    ]
