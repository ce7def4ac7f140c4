"""Streaming jobs that maintain the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    current_timestamp,
    grouping,
    max_by,
)
from pyspark.sql.streaming import DataStreamWriter

from sidewatch.plans.changes import Dimension, DimensionTable
from sidewatch.plans.gold import drug_aggregates, classify_signals, monthly_event_stats
from sidewatch.quality.uploads import UploadStore
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.schemas import REPORT, SIGNAL_KEY
from sidewatch.sources.tables import AppendTable, SwapTable
from sidewatch.streaming.job import StreamJob


class UploadIngest(StreamJob):
    """Routes uploaded lines to the typed tables and the quarantine of an `UploadStore`."""

    @property
    def store(self) -> UploadStore:
        """The store for accepted records and quarantined lines."""
        return UploadStore(self.spark, self.table_path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.store.ingest)

    def read(self) -> DataFrame:
        return self.store.totals()


class FirstArrivals(StreamJob):
    """Appends each distinct report once, regardless of how late its duplicates arrive.

    `dropDuplicates` would keep an arbitrary row within a micro-batch and shuffle all duplicates to one
    task. An aggregation keeps the earliest row and partially aggregates duplicates before the shuffle.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        deduplicated_df = (
            _with_batch_time(stream_df)
            .groupBy(*REPORT.names)
            .agg(
                F.min("received_at").alias("received_at"),
                _is_new_group().alias("is_new"),
            )
        )
        new_reports_df = deduplicated_df.where("is_new").drop("is_new")
        return new_reports_df.writeStream.outputMode("update").foreachBatch(
            AppendTable(self.spark, self.table_path).append
        )

    def read(self) -> DataFrame:
        return AppendTable(self.spark, self.table_path).read()


class SilverLog(StreamJob):
    """Appends a stream of silver rows to a Parquet table."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("parquet").option("path", self.table_path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


class LiveSignals(StreamJob):
    """Upserts the signal table from a stream of silver rows, with exact distinct patient counts.

    Streaming aggregations do not support exact distinct counts, so state is kept at two levels:
    per drug for the running metrics, and per drug and patient to detect new patients.
    A micro-batch only accesses state for its own keys, regardless of the size of the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._signals = SwapTable(spark, self.table_path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        drug_keys = list(SIGNAL_KEY)
        drug_patient_keys = [*SIGNAL_KEY, "patient_id"]
        new_patient_flag = (col("patient_id").isNotNull() & _is_new_group()).cast(
            "bigint"
        )
        is_drug_level = grouping("patient_id") == 1
        updates_df = (
            _with_batch_time(stream_df)
            .groupingSets([drug_keys, drug_patient_keys], *drug_patient_keys)
            .agg(
                *drug_aggregates(),
                new_patient_flag.alias("unique_patients_affected"),
                is_drug_level.alias("whole_drug"),
            )
            .where(col("whole_drug") | (col("unique_patients_affected") == 1))
            .drop("whole_drug", "patient_id")
        )
        return updates_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self._signals.read()

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, taking each drug's metrics from its row with the most events and summing patient counts."""
        if batch_id in self._signals.batches():
            # This batch was already applied, but Spark only commits its state once it is fully consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        if self._signals.exists():
            updates_df = updates_df.unionByName(
                self._signals.read().select(*updates_df.columns)
            )
        metric_cols = [
            name
            for name in updates_df.columns
            if name not in (*SIGNAL_KEY, "unique_patients_affected")
        ]
        stats_df = updates_df.groupBy(*SIGNAL_KEY).agg(
            *[max_by(name, "total_events").alias(name) for name in metric_cols],
            F.sum("unique_patients_affected").alias("unique_patients_affected"),
        )
        self._signals.replace(classify_signals(stats_df), batch_id)


class LiveTrends(StreamJob):
    """Maintains the monthly trend table from a stream of silver rows.

    No watermark is used because reports can arrive years late. The state is one row per month.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        table = SwapTable(self.spark, self.table_path)
        trends_writer = monthly_event_stats(stream_df).writeStream.outputMode(
            "complete"
        )
        return trends_writer.foreachBatch(lambda batch_df, _: table.replace(batch_df))

    def read(self) -> DataFrame:
        return (
            SwapTable(self.spark, self.table_path)
            .read()
            .orderBy(asc_nulls_first("year_month"))
        )


class DimensionCdcSink(StreamJob):
    """Merges a possibly out-of-order CDC stream into a patient or drug table seeded from `initial`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: Dimension,
        initial: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path)
        self._table = DimensionTable(spark, self.table_path, dimension, rules)
        self._initial = initial

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._table.initialize(self._initial)
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self._table.merge(batch_df)
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add `batch_time`. In a stream, `current_timestamp` is the micro-batch timestamp and is stable across retries."""
    return stream_df.withColumn("batch_time", current_timestamp())


def _is_new_group() -> Column:
    """Return an aggregate expression that is true if the group has appeared in only one micro-batch."""
    return F.min("batch_time") == F.max("batch_time")
