"""Base class and default configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sidewatch.session import apply_defaults
from sidewatch.sources import files

# Use RocksDB to keep unbounded state on disk rather than on the heap. No-data micro-batches are
# disabled because no job emits rows based on elapsed time alone.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_POLL_INTERVAL_SECONDS = 5


class LateDataError(RuntimeError):
    """Raised when the watermark drops late rows. Processed batches are committed, so the job can be resumed."""


class StreamJob(ABC):
    """Base class for a streaming query that maintains an output table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.table_path = files.join_path(path, "table")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or with `availableNow` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", files.join_path(self.path, "checkpoint")
        )
        # The query copies the session config on start, so the caller's session can be restored afterwards.
        applied_keys = apply_defaults(self.spark, STREAM_DEFAULTS)
        try:
            return writer.trigger(**trigger).start()
        finally:
            for key in applied_keys:
                self.spark.conf.unset(key)

    def run(self, stream_df: DataFrame, every: str | None = None) -> None:
        """Run the query until it terminates. Stop it and raise `LateDataError` if the watermark drops rows."""
        query = self.start(stream_df, every)
        finished = False
        while not finished:
            finished = query.awaitTermination(_POLL_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                if any(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ):
                    query.stop()
                    raise LateDataError(
                        f"Batch {progress.batchId} of {self.path} had rows beyond the allowed lateness"
                    )

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output of all micro-batches processed so far."""
