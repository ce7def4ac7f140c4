"""The gold tables: safety signals per drug, the reporting worklist and monthly trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from sidewatch import schemas
from sidewatch.functions import measures
from sidewatch.functions.dates import event_month, month_label, today
from sidewatch.functions.scoring import days_to_deadline
from sidewatch.operators.distinct import distinct_counts
from sidewatch.operators.joins import skew_aware_join, null_safe_join
from sidewatch.operators.ranking import sort_packed
from sidewatch.sources.scratch import materialize


def drug_aggregates() -> list[Column]:
    """Return the event count and score aggregates for the signal table. Both severity metrics use `total_score`."""
    return [
        *measures.signal_counts(),
        count_if("fda_reportable").alias("fda_reportable_count"),
        avg("total_score").alias("avg_severity_score"),
        F.max("total_score").alias("max_severity_score"),
    ]


def drug_event_stats(silver_df: DataFrame) -> DataFrame:
    """Compute `drug_aggregates` and the exact distinct patient count per drug, including unknown drugs."""
    return silver_df.groupBy(*schemas.SIGNAL_KEY).agg(
        *drug_aggregates(), _unique_patients()
    )


def classify_signals(stats_df: DataFrame) -> DataFrame:
    """Add `signal_strength` and `requires_investigation` to per-drug counts."""
    return stats_df.withColumns(
        {
            "signal_strength": measures.signal_strength(),
            "requires_investigation": measures.requires_investigation(),
        }
    )


def build_signals(silver_df: DataFrame) -> DataFrame:
    """Build the signal table from each drug's full event history."""
    return classify_signals(drug_event_stats(silver_df))


def build_signals_from_stored(silver_df: DataFrame) -> DataFrame:
    """Build the same table as `build_signals` from persisted silver data that is cheap to rescan.

    Counting distinct patients shuffles one row per drug and patient. To reduce shuffle size, the drug name and class
    are included only when `drug_id` alone does not determine them.
    """
    metrics_df = materialize(
        silver_df.groupBy(*schemas.SIGNAL_KEY).agg(*drug_aggregates()), "signals"
    )
    ambiguous_ids_df = (
        metrics_df.groupBy("drug_id")
        .agg((count("*") > 1).alias("ambiguous"))
        .where("ambiguous")
    )
    ambiguous_ids_df = materialize(ambiguous_ids_df, "signals")
    label = when(
        col("ambiguous") | col("drug_id").isNull(), struct("drug_name", "drug_class")
    )

    def with_label(df: DataFrame) -> DataFrame:
        return (
            skew_aware_join(df, ambiguous_ids_df, ["drug_id"])
            .withColumn("label", label)
            .drop("ambiguous")
        )

    drug_keys = ["drug_id", "label"]
    patient_count_col = "unique_patients_affected"
    patient_counts_df = distinct_counts(
        with_label(silver_df), drug_keys, "patient_id", patient_count_col
    )
    stats_df = null_safe_join(
        with_label(metrics_df), patient_counts_df, drug_keys, "left"
    )
    return classify_signals(
        stats_df.withColumn(patient_count_col, zeroifnull(patient_count_col)).drop(
            "label"
        )
    )


def mark_newly_listed(previous_df: DataFrame, signals_df: DataFrame) -> DataFrame:
    """Return the signals that require investigation, flagged `newly_listed` if they did not in `previous_df`."""
    previously_listed_df = previous_df.where("requires_investigation").select(
        *schemas.SIGNAL_KEY, lit(True).alias("_was_listed")
    )
    joined_df = null_safe_join(
        signals_df.where("requires_investigation"),
        previously_listed_df,
        schemas.SIGNAL_KEY,
        "left",
    )
    return joined_df.select(
        *signals_df.columns, col("_was_listed").isNull().alias("newly_listed")
    )


def with_added_deaths(previous_df: DataFrame, signals_df: DataFrame) -> DataFrame:
    """Add `added_deaths`, the change in each signal's death count since `previous_df`. New signals start from 0."""
    previous_deaths_df = previous_df.select(
        *schemas.SIGNAL_KEY, col("deaths").alias("_earlier_deaths")
    )
    joined_df = null_safe_join(
        signals_df, previous_deaths_df, schemas.SIGNAL_KEY, "left"
    )
    return joined_df.select(
        *signals_df.columns,
        (col("deaths") - zeroifnull("_earlier_deaths")).alias("added_deaths"),
    )


def reportable_events(silver_df: DataFrame) -> DataFrame:
    """Return the FDA-reportable events with the columns required for submission."""
    return silver_df.where("fda_reportable").select(*schemas.REPORTABLE_EVENT.names)


def with_days_until_deadline(
    events_df: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add `days_until_deadline` relative to `as_of`, which defaults to today."""
    return events_df.withColumn(
        "days_until_deadline", days_to_deadline(lit(as_of or today()))
    )


def sort_by_deadline(events_df: DataFrame, partitions: int = 0) -> DataFrame:
    """Sort by ascending deadline. Null deadlines sort first, as those events may already be overdue."""
    string_cols = [
        name
        for name in ("gender", "risk_tier", *schemas.REPORT_STRING_COLUMNS, "drug_name")
        if name in events_df.columns
    ]
    return sort_packed(
        events_df,
        string_cols,
        asc_nulls_first("reporting_deadline"),
        partitions=partitions,
    )


def build_worklist(
    silver_df: DataFrame, as_of: date | None = None, partitions: int = 0
) -> DataFrame:
    """Build the worklist of reportable events with `days_until_deadline`, sorted by deadline."""
    return with_days_until_deadline(
        sort_by_deadline(reportable_events(silver_df), partitions), as_of
    )


def monthly_event_stats(silver_df: DataFrame) -> DataFrame:
    """Compute event counts and the mean score per event month. Unparseable dates are grouped under a null month."""
    monthly_df = silver_df.groupBy(event_month().alias("month")).agg(
        *measures.signal_counts(),
        avg("total_score").alias("avg_severity"),
        count_if("fda_reportable").alias("fda_reportable_events"),
    )
    return monthly_df.withColumn("year_month", month_label(col("month"))).select(
        *schemas.TRENDS.names
    )


def build_trends(silver_df: DataFrame) -> DataFrame:
    """Build the trend table, sorted by month."""
    return monthly_event_stats(silver_df).orderBy(asc_nulls_first("year_month"))


def _unique_patients() -> Column:
    return count_distinct("patient_id").alias("unique_patients_affected")
