"""Alerts for reporting deadlines that pass without a submission."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, try_to_date
from pyspark.sql.streaming import DataStreamWriter

from sidewatch.analytics.submissions import match_submissions
from sidewatch.functions.dates import utc_day
from sidewatch.plans.silver import assess_risk_per_report
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.schemas import REPORT
from sidewatch.sources import files
from sidewatch.sources.bronze import Inputs
from sidewatch.sources.tables import AppendTable, SwapTable, store
from sidewatch.streaming.job import StreamJob

_TIMESTAMP_COLUMNS = ("received_at", "submitted_at")


def follow_both(reports: DataFrame, submissions: DataFrame) -> DataFrame:
    """Combine both streams into the input for `MissedDeadlines`. The state store deduplicates resent reports."""
    return match_submissions(
        reports, submissions, *[F.max(name).alias(name) for name in _TIMESTAMP_COLUMNS]
    )


class MissedDeadlines(StreamJob):
    """Emit one alert per distinct report not submitted by its `due_day`, the later of its deadline and arrival date.

    A day is finalized once both streams have advanced past it, so a lagging stream causes no false alerts. Each stream
    must arrive in its own timestamp order. A batch rewrites only the reports whose due day is not yet finalized.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        patients: DataFrame,
        drugs: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path)
        self._alerts = AppendTable(spark, self.table_path)
        self._watched = SwapTable(spark, files.join_path(path, "watched"))
        self._patients = patients
        self._drugs = drugs
        self._rules = rules

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("update").foreachBatch(self._process)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def missed_before(self, cutoff_date: date) -> DataFrame:
        """Return alerts for all days before `cutoff_date`, assuming neither stream has more data for those days."""
        pending = self._watched.read().where(
            col("due_day") >= self._settled_before(self._watched.batches()[-1])
        )
        return (
            self.read()
            .unionByName(_filter_missed_deadlines(pending))
            .where(col("due_day") < lit(cutoff_date))
        )

    def _process(self, updates: DataFrame, batch_id: int) -> None:
        updates = store(updates, files.join_path(self.path, "updates"))
        if batch_id not in self._watched.batches():
            max_dates = updates.agg(
                *[utc_day(F.max(name)).cast("string") for name in _TIMESTAMP_COLUMNS]
            ).first()
            watermarks = [
                max(old, new or old)
                for old, new in zip(self._reached(batch_id - 1), max_dates)
            ]
            files.write_metadata(
                self.spark,
                self._note_path(batch_id),
                dict(zip(_TIMESTAMP_COLUMNS, watermarks)),
            )
            self._watched.replace(
                self._unsettled(updates, self._settled_before(batch_id - 1)), batch_id
            )
        finalized = self._watched.read().where(
            col("due_day") < self._settled_before(batch_id)
        )
        self._alerts.append(_filter_missed_deadlines(finalized), batch_id)

    def _unsettled(self, updates: DataFrame, watermark: str) -> DataFrame:
        scored = assess_risk_per_report(
            Inputs(updates, self._patients, self._drugs), self._rules
        )
        due_day = greatest(
            try_to_date("reporting_deadline"), utc_day("first_received_at")
        )
        group_cols = [
            *REPORT.names,
            "first_received_at",
            "total_score",
            "reporting_deadline",
            "due_day",
        ]
        rows = scored.dropna(
            subset=["first_received_at", "reporting_deadline"]
        ).withColumn("due_day", due_day)
        rows = rows.select(*group_cols, "first_submitted_at")
        if self._watched.exists():
            rows = rows.unionByName(self._watched.read())
        first_submission = F.min("first_submitted_at").alias("first_submitted_at")
        return (
            rows.where(col("due_day") >= watermark)
            .groupBy(*group_cols)
            .agg(first_submission)
        )

    def _settled_before(self, batch_id: int) -> str:
        return min(self._reached(batch_id))

    def _reached(self, batch_id: int) -> list[str]:
        """Return each stream's high watermark at the end of a batch, as an ISO date string."""
        if batch_id < 0:
            return [date.min.isoformat()] * len(_TIMESTAMP_COLUMNS)
        return list(files.read_metadata(self.spark, self._note_path(batch_id)).values())

    def _note_path(self, batch_id: int) -> str:
        return files.join_path(self.path, "reached", f"{batch_id % 2}.json")


def _filter_missed_deadlines(reports: DataFrame) -> DataFrame:
    is_missed = coalesce(utc_day("first_submitted_at") > col("due_day"), lit(True))
    return reports.where(is_missed).drop("first_submitted_at")
