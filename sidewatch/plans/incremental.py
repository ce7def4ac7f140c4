"""Incremental loading of numbered report deliveries, as an alternative to a full refresh."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from sidewatch import schemas
from sidewatch.functions.dates import event_month, month_label
from sidewatch.functions.measures import SIGNAL_COUNTS, signal_counts
from sidewatch.operators.joins import null_safe_join
from sidewatch.operators.packing import pack_strings, unpack_strings
from sidewatch.plans.gold import classify_signals
from sidewatch.schemas import INT, SIGNAL_KEY, STRING, build_schema
from sidewatch.sources import files
from sidewatch.sources.tables import COMPRESSION, AppendTable, SwapTable, hash_bucket

log = logging.getLogger(__name__)

_EXPOSURE_KEY = (*SIGNAL_KEY, "patient_id")
_SUM_COLUMNS = (
    *SIGNAL_COUNTS,
    "fda_reportable_count",
    "score_sum",
    "unique_patients_affected",
)
_MAX_AGG_COLUMNS = ("max_severity_score", "last_delivery")
_STRING_COLUMNS = (
    "drug_name",
    "drug_class",
    "manufacturer",
    "gender",
    "risk_tier",
    "reporting_deadline",
    *schemas.REPORT_STRING_COLUMNS,
)


class MonthlySilver:
    """Silver table partitioned by event month, then by delivery.

    A late-arriving report adds a partition under its event month without rewriting existing files.
    A failed delivery is safe to retry because it only overwrites its own partitions.
    """

    SCHEMA = build_schema(schemas.SILVER, year_month=STRING, delivery=INT)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def load(self, silver: DataFrame, delivery: int) -> bool:
        """Write a delivery's silver rows. Return False without evaluating them if it was already loaded."""
        marker_path = files.join_path(self._path, "_deliveries", f"{delivery}.json")
        if files.read_metadata(self._spark, marker_path):
            log.info("Delivery %s is already in %s", delivery, self._path)
            return False
        with_partition_columns = silver.withColumns(
            {"year_month": month_label(event_month()), "delivery": lit(delivery)}
        )
        # Rebalancing coalesces each small month into one file while splitting large months across tasks.
        rebalanced = pack_strings(
            with_partition_columns.select(*self.SCHEMA.names), _STRING_COLUMNS
        ).hint("rebalance", "year_month")
        writer = (
            unpack_strings(rebalanced, _STRING_COLUMNS).select(*self.SCHEMA.names).write
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path, partitionBy=["year_month", "delivery"], compression=COMPRESSION
        )
        files.write_metadata(self._spark, marker_path, {"delivery": delivery})
        return True

    def read(self) -> DataFrame:
        """Read the table. Filters on `year_month` or `delivery` use partition pruning."""
        return self._spark.read.schema(self.SCHEMA).parquet(self._path)

    def totals(self) -> DataFrame:
        """Return control totals per month and delivery for reconciliation against the source."""
        return (
            self.read()
            .groupBy("year_month", "delivery")
            .agg(
                count("*").alias("row_count"),
                count_if("fda_reportable").alias("reportable_events"),
                F.sum("total_score").alias("score_sum"),
            )
        )


class SignalTable:
    """Safety signal table, updated incrementally by merging each delivery into the stored aggregates.

    Sums and maxima merge directly. Distinct patient counts are not additive, so each delivery's
    aggregates per drug and patient are also stored, and a patient is counted in the first delivery
    containing that pair. This history is hash-bucketed by patient, so a delivery reads only the
    buckets containing its patients. `buckets` must not change between runs.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 32) -> None:
        self._bucket = hash_bucket("patient_id", buckets)
        self._signals = SwapTable(spark, files.join_path(path, "signals"))
        self._exposures = AppendTable(
            spark, files.join_path(path, "exposures"), partition_by="bucket"
        )

    def upsert(self, silver: DataFrame, delivery: int) -> bool:
        """Merge a delivery's silver rows. Return False without evaluating them if it was already applied."""
        applied_deliveries = self._signals.batches()
        if delivery in applied_deliveries:
            log.info("Delivery %s is already in %s", delivery, self._signals.path)
            return False

        exposures = self._exposures.append(
            _aggregate_by_exposure(silver).withColumn("bucket", self._bucket), delivery
        )
        is_new_patient = col("patient_id").isNotNull()
        if applied_deliveries:
            exposures = null_safe_join(
                exposures,
                self._seen_before(exposures, applied_deliveries),
                _EXPOSURE_KEY,
                "left",
            )
            is_new_patient &= col("seen").isNull()
        partial_aggregates = exposures.withColumns(
            {
                "unique_patients_affected": is_new_patient.cast("bigint"),
                "last_delivery": lit(delivery),
            }
        ).select(*SIGNAL_KEY, *_SUM_COLUMNS, *_MAX_AGG_COLUMNS)
        if applied_deliveries:
            partial_aggregates = partial_aggregates.unionByName(
                self._signals.read().select(*partial_aggregates.columns)
            )

        totals = partial_aggregates.groupBy(*SIGNAL_KEY).agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            *[F.max(name).alias(name) for name in _MAX_AGG_COLUMNS],
        )
        stats = totals.withColumn(
            "avg_severity_score", col("score_sum") / col("total_events")
        )
        self._signals.replace(classify_signals(stats), delivery)
        return True

    def read(self) -> DataFrame:
        """Read the signal table. `last_delivery` is the latest delivery containing a report for the drug."""
        return self._signals.read().select(*schemas.SIGNALS.names, "last_delivery")

    def _seen_before(
        self, exposures: DataFrame, applied_deliveries: list[int]
    ) -> DataFrame:
        """Return the drug-patient pairs in `exposures` that also appear in earlier deliveries.

        For a small delivery, the history is filtered without being shuffled.
        """
        buckets = [
            bucket for (bucket,) in exposures.select("bucket").distinct().collect()
        ]
        history = self._exposures.read_batches(applied_deliveries, exposures.schema)
        existing_keys = history.where(col("bucket").isin(buckets)).select(
            *_EXPOSURE_KEY
        )
        matched_keys = null_safe_join(
            existing_keys, exposures.select(*_EXPOSURE_KEY), _EXPOSURE_KEY, "left_semi"
        )
        return matched_keys.distinct().withColumn("seen", lit(True))


def _aggregate_by_exposure(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*_EXPOSURE_KEY).agg(
        *signal_counts(),
        count_if("fda_reportable").alias("fda_reportable_count"),
        F.sum("total_score").alias("score_sum"),
        F.max("total_score").alias("max_severity_score"),
    )
