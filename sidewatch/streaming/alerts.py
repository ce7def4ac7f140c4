"""Streaming jobs that emit alerts as reports arrive."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    floor,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from sidewatch.functions import measures, scoring
from sidewatch.functions.dates import utc_day
from sidewatch.functions.measures import SIGNAL_COUNTS
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.running import max_before, sum_before, with_running_aggregates
from sidewatch.rules import DEFAULT_RULES, URGENT_DAYS, Rules
from sidewatch.schemas import SIGNAL_KEY
from sidewatch.sources import files
from sidewatch.sources.tables import AppendTable, SwapTable
from sidewatch.streaming.job import StreamJob
from sidewatch.streaming.tables import SilverLog

_MICROS_PER_MINUTE = 60_000_000


class DeadlineAlerts(SilverLog):
    """Append reportable events from a silver stream that are overdue, urgent or undated on arrival."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        days_left = col("days_left")
        events = stream.where("fda_reportable").select(
            "patient_id",
            "drug_id",
            "drug_name",
            "event_date",
            "outcome",
            "total_score",
            "reporting_deadline",
            "received_at",
            scoring.days_to_deadline(utc_day("received_at")).alias("days_left"),
        )
        urgent_events = events.where(coalesce(days_left <= URGENT_DAYS, lit(True)))
        return super().writer(
            urgent_events.withColumn("urgency", scoring.urgency(days_left))
        )


class WeeklySignals(StreamJob):
    """Detect drugs in a silver stream that require investigation based on a single week's reports.

    Weekly windows on `received_at` start on Monday in UTC. A window is emitted as soon as it qualifies,
    and again on every update. Its state is evicted once the watermark, delayed by `lateness`, passes
    the window end. Any later reports for that window are dropped, in which case `run` raises.
    """

    def __init__(
        self, spark: SparkSession, path: str, lateness: str = "28 days"
    ) -> None:
        super().__init__(spark, path)
        self._updates = AppendTable(spark, self.table_path)
        self._lateness = lateness

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Windows align to 1970-01-01, a Thursday, so offset by four days to start on Monday.
        week_window = window("received_at", "7 days", startTime="4 days")
        weekly = (
            stream.where(col("drug_id").isNotNull())
            .withWatermark("received_at", self._lateness)
            .groupBy("drug_id", week_window)
            .agg(
                *measures.signal_counts(), F.max("total_score").alias("max_total_score")
            )
        )
        signals = weekly.where(measures.requires_investigation()).withColumn(
            "week_start", utc_day("window.start")
        )
        return (
            signals.drop("window")
            .writeStream.outputMode("update")
            .foreachBatch(self._updates.append)
        )

    def read(self) -> DataFrame:
        latest_metrics = [
            F.max(name).alias(name) for name in (*SIGNAL_COUNTS, "max_total_score")
        ]
        return (
            self._updates.read().groupBy("drug_id", "week_start").agg(*latest_metrics)
        )


class ArrivalAlerts(StreamJob):
    """Base class for alerts that depend on earlier reports. Batches must arrive in `received_at` order.

    A per-key stateful function would suffer from skew, sending all rows for a popular drug to one task.
    Instead, each batch is pre-aggregated by key and arrival time, unioned with the relevant history,
    and evaluated with running aggregates.
    """

    COLUMNS: tuple[str, ...]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._alerts = AppendTable(spark, self.table_path)

    @abstractmethod
    def alerts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Update state from the batch's `COLUMNS` and return its alerts. Must be idempotent on retry."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*self.COLUMNS).writeStream.foreachBatch(self.process)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A retry overwrites the batch's alerts instead of duplicating them."""
        self._alerts.append(self.alerts(batch, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()


class InvestigationAlerts(ArrivalAlerts):
    """Emit one alert per drug in a silver stream when it first crosses the investigation threshold."""

    COLUMNS = (*SIGNAL_KEY, "received_at", "outcome", "risk_tier")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._timeline = SwapTable(spark, files.join_path(path, "timeline"))

    def alerts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id not in self._timeline.batches():
            timeline = batch.groupBy(
                struct(*SIGNAL_KEY).alias("drug"), "received_at"
            ).agg(*measures.signal_counts())
            if self._timeline.exists():
                # Totals from earlier batches have a null `received_at`, so they sort first.
                totals = (
                    self._timeline.read()
                    .groupBy("drug")
                    .agg(*[F.sum(name).alias(name) for name in SIGNAL_COUNTS])
                )
                timeline = timeline.unionByName(totals, allowMissingColumns=True)
            self._timeline.replace(timeline, batch_id)

        prior_sums = {f"before_{name}": sum_before(col(name)) for name in SIGNAL_COUNTS}
        running_totals = with_running_aggregates(
            self._timeline.read(),
            ["drug"],
            ["received_at"],
            _minute_block(),
            **prior_sums,
        ).withColumns(
            {name: col(f"before_{name}") + col(name) for name in SIGNAL_COUNTS}
        )
        crosses_threshold = (
            measures.requires_investigation()
            & ~measures.requires_investigation("before_")
        )
        return running_totals.where(
            col("received_at").isNotNull() & crosses_threshold
        ).select(
            "drug.*",
            col("received_at").alias("alerted_at"),
            *SIGNAL_COUNTS,
            measures.signal_strength().alias("signal_strength"),
        )


class OutcomeEscalations(ArrivalAlerts):
    """Alert on streamed reports whose outcome is worse than any for that patient and drug in the last `hours` hours.

    Arrivals are written once. Each batch reads only the history that matches its keys within the lookback window.
    """

    KEY = ("patient_id", "drug_id")
    COLUMNS = (*KEY, "received_at", "outcome")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        hours: int = 720,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path)
        self._arrivals = AppendTable(spark, files.join_path(path, "arrivals"))
        self._lookback = hours * 60 * _MICROS_PER_MINUTE
        self._rules = rules

    def alerts(self, batch: DataFrame, batch_id: int) -> DataFrame:
        received_us = unix_micros("received_at")
        score = col("outcome_score")
        max_score = F.max(scoring.outcome_score(self._rules)).alias("outcome_score")
        arrivals = (
            batch.dropna(subset=self.KEY)
            .groupBy(*self.KEY, "received_at")
            .agg(max_score)
        )
        timeline = self._with_past(self._arrivals.append(arrivals, batch_id), batch_id)

        # There are few distinct scores, so derive the sliding-window maximum from when each was last seen.
        levels = {
            f"seen_{i}": level
            for i, level in enumerate({0, *self._rules.outcome_weights.values()})
        }
        last_seen = {
            name: max_before(when(score == level, received_us))
            for name, level in levels.items()
        }
        recent_scores = [
            when(col(name) >= received_us - self._lookback, level)
            for name, level in levels.items()
        ]
        return (
            with_running_aggregates(
                timeline, self.KEY, ["received_at"], _minute_block(), **last_seen
            )
            .withColumn("previous_score", array_max(array(*recent_scores)))
            .where(col("is_new") & (score > col("previous_score")))
            .select(*self.KEY, "received_at", "outcome_score", "previous_score")
        )

    def _with_past(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        """Union `arrivals` with their lookback history. Save in-window batch IDs and end times for the next batch."""

        def get_metadata_path(batch_no: int) -> str:
            return files.join_path(self.path, "reach", f"{batch_no % 2}.json")

        start_us, end_us = arrivals.agg(
            *[unix_micros(agg_fn("received_at")) for agg_fn in (F.min, F.max)]
        ).first()
        end_times = (
            (files.read_metadata(self.spark, get_metadata_path(batch_id - 1)) or {})
            if batch_id
            else {}
        )
        timeline = arrivals.withColumn("is_new", lit(True))
        if start_us is not None:
            cutoff_us = start_us - self._lookback
            if end_times := {
                batch_no: end for batch_no, end in end_times.items() if end >= cutoff_us
            }:
                history = self._arrivals.read_batches(
                    map(int, end_times), arrivals.schema
                )
                history = history.where(
                    col("received_at") >= timestamp_micros(lit(cutoff_us))
                )
                matched_history = skew_aware_join(
                    history,
                    arrivals.select(*self.KEY).distinct(),
                    self.KEY,
                    "left_semi",
                )
                timeline = timeline.unionByName(
                    matched_history, allowMissingColumns=True
                )
            end_times[str(batch_id)] = end_us
        files.write_metadata(self.spark, get_metadata_path(batch_id), end_times)
        return timeline


def _minute_block() -> Column:
    """Return one-minute block IDs for rows unique by key and time. Unlike quantiles, these leave no scratch table."""
    return coalesce(
        floor(unix_micros("received_at") / _MICROS_PER_MINUTE), lit(-(2**63))
    )
