"""File-based streaming sources, and helpers for replaying historical data through them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from sidewatch.sources.bronze import (
    COMPRESSED_WRITE_OPTIONS,
    LINE_READ_OPTIONS,
    parse_lines,
)
from sidewatch.sources.scratch import create_scratch_folder
from sidewatch.streaming.job import StreamJob

_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class Feed:
    """A streaming source over a folder of 'json' or 'parquet' files. JSON is parsed permissively, as in bronze."""

    spark: SparkSession
    folder: str
    schema: StructType
    file_format: str = "json"

    def stream(self, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a stream that reads each file once. A null `received_at` defaults to the file's modification time."""
        reader = self.spark.readStream
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if self.file_format == "json":
            rows = parse_lines(
                reader.options(**LINE_READ_OPTIONS).text(self.folder), self.schema
            )
        else:
            rows = reader.load(self.folder, self.file_format, self.schema)
        if "received_at" not in self.schema.names:
            return rows
        return rows.withColumn(
            "received_at", coalesce("received_at", "_metadata.file_modification_time")
        )

    def deliver(self, rows: DataFrame) -> None:
        """Append `rows` to the source folder as new files."""
        writer = (
            rows.select(*self.schema.names)
            .write.format(self.file_format)
            .mode("append")
        )
        if self.file_format == "json":
            writer = writer.options(**COMPRESSED_WRITE_OPTIONS)
        writer.option("timestampFormat", _MICROSECOND_TIMESTAMP_FORMAT).save(
            self.folder
        )


def replay(
    history: DataFrame,
    time_col: str,
    job: StreamJob,
    transform: Callable[[DataFrame], DataFrame] = lambda stream: stream,
    file_format: str = "parquet",
    num_batches: int = 3,
) -> DataFrame:
    """Replay historical rows through a streaming job in `time_col` order, and return its result.

    Use this to backfill a new job or backtest an alert rule. After each batch is written, the job
    processes the available data and stops, then resumes from its checkpoint for the next batch.
    """
    return replay_tables({time_col: history}, job, transform, file_format, num_batches)


def replay_tables(
    histories: Mapping[str, DataFrame],
    job: StreamJob,
    combine: Callable[..., DataFrame],
    file_format: str = "parquet",
    num_batches: int = 3,
) -> DataFrame:
    """Replay tables, keyed by timestamp column name, in time-aligned batches. `combine` gets one stream per table."""
    feeds = {
        time_col: Feed(
            job.spark,
            create_scratch_folder(job.spark, "feed"),
            history.schema,
            file_format,
        )
        for time_col, history in histories.items()
    }
    stream = combine(*[feed.stream() for feed in feeds.values()])
    timestamps = reduce(
        DataFrame.union,
        [history.select(time_col) for time_col, history in histories.items()],
    )
    boundaries = _compute_time_boundaries(timestamps.toDF("time"), "time", num_batches)
    for batches in zip(
        *[
            _split_at_boundaries(history, time_col, boundaries)
            for time_col, history in histories.items()
        ]
    ):
        for feed, batch in zip(feeds.values(), batches):
            feed.deliver(batch)
        job.run(stream)
    return job.read()


def split_by_time(rows: DataFrame, time_col: str, num_splits: int) -> list[DataFrame]:
    """Split `rows` into up to `num_splits` consecutive slices of similar size. Equal timestamps stay together."""
    return _split_at_boundaries(
        rows, time_col, _compute_time_boundaries(rows, time_col, num_splits)
    )


def _compute_time_boundaries(
    rows: DataFrame, time_col: str, num_splits: int
) -> list[Column]:
    quantiles = [i / num_splits for i in range(1, num_splits)]
    boundaries = (
        rows.agg(percentile_approx(unix_micros(time_col), quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return [
        timestamp_micros(lit(boundary)) for boundary in sorted(set(boundaries or []))
    ]


def _split_at_boundaries(
    rows: DataFrame, time_col: str, boundaries: list[Column]
) -> list[DataFrame]:
    slices = []
    for start, end in pairwise([None, *boundaries, None]):
        from_start = rows if start is None else rows.where(col(time_col) >= start)
        slices.append(
            from_start if end is None else from_start.where(col(time_col) < end)
        )
    return slices
