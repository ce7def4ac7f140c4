"""Reconcile reports against the regulatory submission log.

Reports have no ID, so submissions are matched by null-safe equality on all seven raw report fields.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, try_to_date, when

from sidewatch.analytics.compliance import label_urgency
from sidewatch.functions.dates import (
    month_label,
    month_number,
    received_before,
    today,
    utc_day,
)
from sidewatch.operators.quantiles import cumulative_histogram, percentile
from sidewatch.plans.gold import with_days_until_deadline
from sidewatch.plans.silver import assess_risk_per_report
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.schemas import REPORT
from sidewatch.sources.bronze import Inputs
from sidewatch.sources.scratch import materialize


def match_submissions(
    reports: DataFrame, submissions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each distinct report in either input with its `first_received_at` and `first_submitted_at`.

    Accepts batch or streaming inputs. Uses a union and aggregation instead of a join so that
    partial aggregation collapses heavily duplicated reports before the shuffle.
    """
    first_seen_aggs = [
        F.min(timestamp_col).alias(f"first_{timestamp_col}")
        for timestamp_col in ("received_at", "submitted_at")
    ]
    return (
        reports.unionByName(submissions, allowMissingColumns=True)
        .groupBy(*REPORT.names)
        .agg(*first_seen_aggs, *extra_aggs)
    )


def get_backlog(
    inputs: Inputs,
    submissions: DataFrame,
    as_of: date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return distinct reportable reports unsubmitted at the end of `as_of` (default: today), ordered by deadline."""
    as_of = as_of or today()
    received = inputs.reports.where(received_before(as_of + timedelta(days=1)))
    submitted = submissions.where(utc_day("submitted_at") <= lit(as_of))
    report_count = count("received_at").alias("report_count")
    unsubmitted = match_submissions(received, submitted, report_count).where(
        "first_submitted_at IS NULL"
    )
    reportable = assess_risk_per_report(
        inputs._replace(reports=materialize(unsubmitted, "backlog")), rules
    ).where("fda_reportable")
    backlog = reportable.select(
        *REPORT.names,
        "first_received_at",
        "report_count",
        "total_score",
        "reporting_deadline",
    )
    return label_urgency(with_days_until_deadline(backlog, as_of))


def compliance_by_month(
    inputs: Inputs, submissions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count monthly submissions by status, such as on time, late, not required, repeated or unmatched.

    ARRIVED_LATE means the report itself was received after its deadline. The median delay is exact.
    """
    first_submissions = materialize(
        match_submissions(inputs.reports, submissions).dropna(
            subset="first_submitted_at"
        ),
        "submissions",
    )
    deadline = try_to_date("reporting_deadline")
    submitted_date = utc_day("first_submitted_at")
    status = (
        when(col("first_received_at").isNull(), "UNMATCHED")
        .when(~col("fda_reportable"), "NOT_REQUIRED")
        .when(deadline.isNull(), "NO_DEADLINE")
        .when(submitted_date <= deadline, "ON_TIME")
        .when(utc_day("first_received_at") > deadline, "ARRIVED_LATE")
        .otherwise("LATE")
    )
    assessed = assess_risk_per_report(inputs._replace(reports=first_submissions), rules)
    classified = assessed.withColumns(
        {"month": month_number(submitted_date), "status": status}
    )
    classified = classified.withColumn(
        "days_late",
        when(col("status").endswith("LATE"), datediff(submitted_date, deadline)),
    )
    status_counts = (
        cumulative_histogram(classified, ["month", "status"], "days_late")
        .groupBy("month", "status")
        .agg(
            F.sum("rows").alias("submission_count"),
            percentile("days_late", 50).alias("median_days_late"),
        )
    )

    # Duplicates per month = total submissions - first submissions.
    count_deltas = submissions.select("submitted_at", lit(1).alias("sign"))
    count_deltas = count_deltas.union(
        first_submissions.select("first_submitted_at", lit(-1))
    )
    by_month = count_deltas.groupBy(
        month_number(utc_day("submitted_at")).alias("month")
    )
    duplicate_counts = by_month.agg(F.sum("sign").alias("submission_count"))
    duplicate_counts = duplicate_counts.where("submission_count > 0").withColumn(
        "status", lit("REPEATED")
    )
    share_pct = (
        100
        * col("submission_count")
        / F.sum("submission_count").over(Window.partitionBy("month"))
    )
    return status_counts.unionByName(duplicate_counts, allowMissingColumns=True).select(
        month_label(col("month")).alias("year_month"),
        "status",
        "submission_count",
        share_pct.alias("share_pct"),
        "median_days_late",
    )
