"""Regulatory reporting compliance: triggers, urgency, timeliness and workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    least,
    posexplode,
    sequence,
    try_to_date,
    when,
)

from sidewatch.functions import scoring
from sidewatch.functions.dates import event_day, utc_day
from sidewatch.functions.measures import sum_if
from sidewatch.functions.text import normalize_or_null, trim_whitespace
from sidewatch.operators.quantiles import cumulative_histogram, percentile
from sidewatch.plans.gold import sort_by_deadline
from sidewatch.rules import DEFAULT_RULES, Rules


def label_urgency(worklist: DataFrame, partitions: int = 0) -> DataFrame:
    """Sort the worklist by deadline and add an `urgency` label based on the days remaining."""
    return sort_by_deadline(worklist, partitions).withColumn(
        "urgency", scoring.urgency(col("days_until_deadline"))
    )


def count_reporting_triggers(
    silver: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count events per combination of the three reporting rules, and those all three miss due to whitespace padding."""
    triggers = {
        "by_severity": scoring.is_reportable_severity("severity", rules),
        "by_outcome": scoring.is_reportable_outcome("outcome", rules),
        "by_score": col("total_score") >= rules.reportable_score,
    }
    matches_trimmed = scoring.is_reportable_severity(
        trim_whitespace("severity"), rules
    ) | scoring.is_reportable_outcome(trim_whitespace("outcome"), rules)
    return (
        silver.withColumns(triggers)
        .groupBy(*triggers)
        .agg(
            count("*").alias("event_count"),
            count_if(event_day().isNull()).alias("without_event_day"),
            count_if(~greatest(*triggers) & matches_trimmed).alias("missed_by_padding"),
        )
    )


def summarize_timeliness(silver: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize the reporting lag in days and the late arrivals of reportable events per reporter type."""
    lag = datediff(utc_day("received_at"), event_day())
    lags = silver.where("fda_reportable").select(
        normalize_or_null("reported_by").alias("reporter"), lag.alias("lag")
    )
    event_count = F.sum("rows")
    late_count = sum_if(col("lag") > rules.reporting_days, "rows")
    return (
        cumulative_histogram(lags.where(col("lag").isNotNull()), ["reporter"], "lag")
        .groupBy("reporter")
        .agg(
            event_count.alias("event_count"),
            late_count.alias("late_events"),
            (100 * late_count / event_count).alias("late_pct"),
            percentile("lag", 50).alias("median_lag_days"),
            percentile("lag", 90).alias("p90_lag_days"),
        )
    )


def compute_daily_workload(silver: DataFrame) -> DataFrame:
    """Count arrived, open and due events for every day from the first arrival to the last.

    An event opens on the day it arrives and closes after its deadline, so the open count is a
    running total. Its window runs over daily aggregates, never over individual events.
    """
    calendar_day = col("calendar_day")
    day_window = Window.orderBy("day")
    last_arrival = F.max(when(col("arrived_events") > 0, col("day"))).over(
        Window.partitionBy()
    )
    net_change = col("arrived_events") - col("arrived_overdue") - col("due_events")
    active_days = _daily_workload_deltas(silver).withColumns(
        {
            "open_overnight": F.sum(net_change).over(day_window),
            "quiet_until": least(
                date_sub(lead("day").over(day_window), 1), last_arrival
            ),
        }
    )
    calendar = active_days.where(col("day") <= col("quiet_until")).withColumn(
        "calendar_day", explode(sequence("day", "quiet_until"))
    )

    def zero_fill_gaps(column: str) -> Column:
        return when(calendar_day == col("day"), col(column)).otherwise(0)

    return calendar.select(
        calendar_day,
        zero_fill_gaps("arrived_events").alias("arrived_events"),
        zero_fill_gaps("arrived_overdue").alias("arrived_overdue"),
        (col("open_overnight") + zero_fill_gaps("due_events")).alias("open_events"),
        zero_fill_gaps("due_events").alias("due_events"),
    )


def _daily_workload_deltas(silver: DataFrame) -> DataFrame:
    """Count arrivals, already overdue arrivals and open events falling due for each `day` with activity."""
    arrival_day = col("arrived")
    deadline = col("deadline")
    is_arrival = col("end") == 0
    intervals = (
        silver.groupBy(
            utc_day("received_at").alias("arrived"),
            try_to_date("reporting_deadline").alias("deadline"),
        )
        .agg(count("*").alias("events"))
        .where(deadline.isNotNull())
    )
    return (
        intervals.select(
            "*", posexplode(array(arrival_day, deadline)).alias("end", "day")
        )
        .where(col("day") >= arrival_day)
        .groupBy("day")
        .agg(
            sum_if(is_arrival, "events").alias("arrived_events"),
            sum_if(is_arrival & (deadline < arrival_day), "events").alias(
                "arrived_overdue"
            ),
            sum_if(~is_arrival, "events").alias("due_events"),
        )
    )
