"""Monthly trends and the impact of late-arriving reports.

Unpartitioned windows in this module process one row per calendar month, never event-level rows.
"""

from __future__ import annotations

from datetime import date
from math import prod

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from sidewatch.functions.dates import (
    event_month,
    month_label,
    month_number,
    month_number_of,
    received_before,
    utc_day,
)
from sidewatch.functions.measures import is_death


def month_over_month(trends: DataFrame) -> DataFrame:
    """Drop undated rows and add the month-over-month change, which is null if the previous month is missing."""
    prev_month_window = Window.orderBy(event_month("year_month")).rangeBetween(-1, -1)
    prev_count = col("prev_month_events")
    return (
        trends.where(col("year_month").isNotNull())
        .withColumn("prev_month_events", F.max("total_events").over(prev_month_window))
        .withColumn(
            "mom_pct_change", 100 * (col("total_events") - prev_count) / prev_count
        )
        .orderBy("year_month")
    )


def find_restated_months(silver: DataFrame, cutoff: date) -> DataFrame:
    """Find months before `cutoff` whose counts increased due to reports received on or after it."""
    is_published = received_before(cutoff)
    return (
        silver.groupBy(event_month().alias("year_month"))
        .agg(
            count_if(is_published).alias("published_events"),
            count_if(is_published & is_death()).alias("published_deaths"),
            count("*").alias("total_events"),
            count_if(is_death()).alias("deaths"),
            count_if(~is_published).alias("late_events"),
        )
        .where((col("year_month") < month_number_of(cutoff)) & (col("late_events") > 0))
        .withColumn("year_month", month_label(col("year_month")))
        .withColumn("late_pct", 100 * col("late_events") / col("total_events"))
    )


def detect_monthly_spikes(
    reports: DataFrame,
    lookback_months: int = 6,
    min_ratio: int = 3,
    min_reports: int = 5,
) -> DataFrame:
    """Find months where a drug's report count is at least `min_ratio` times its mean over the prior `lookback_months`."""
    report_count = col("report_count")
    lookback_count = col("earlier_reports")
    monthly_counts = (
        reports.groupBy("drug_id", event_month().alias("month"))
        .agg(count("*").alias("report_count"), count_if(is_death()).alias("deaths"))
        .where(col("drug_id").isNotNull() & col("month").isNotNull())
    )
    lookback_window = (
        Window.partitionBy("drug_id")
        .orderBy("month")
        .rangeBetween(-lookback_months, -1)
    )
    return (
        monthly_counts.withColumn(
            "earlier_reports", zeroifnull(F.sum(report_count).over(lookback_window))
        )
        .where(
            (report_count >= min_reports)
            & (report_count * lookback_months >= lookback_count * min_ratio)
        )
        .select(
            "drug_id",
            month_label(col("month")).alias("year_month"),
            "report_count",
            (lookback_count / lookback_months).alias("baseline"),
            try_divide(report_count * lookback_months, lookback_count).alias(
                "spike_ratio"
            ),
            "deaths",
        )
    )


def nowcast(
    reports: DataFrame, start_date: date, as_of: date, max_delay: int = 6
) -> DataFrame:
    """Estimate each month's final report count, including reports that arrive up to `max_delay` months late.

    Uses the chain-ladder method: a development factor for each month of delay is estimated from
    older months, and each incomplete month's count is multiplied by its remaining factors.
    `start_date` is when data collection began, and `as_of` should be the last day of a month.
    """
    month, delay = col("month"), col("delay")
    age_months = month_number_of(as_of) - month
    received_date = utc_day("received_at")
    development_triangle = (
        reports.where(received_date <= lit(as_of))
        .withColumn("month", event_month())
        .withColumn("delay", month_number(received_date) - month)
        .where((month >= month_number_of(start_date)) & delay.between(0, max_delay))
        .groupBy("month")
        .agg(*[count_if(delay <= k).alias(f"within_{k}") for k in range(max_delay + 1)])
    )

    def compute_development_factor(k: int) -> Column:
        next_total, current_total = (
            F.sum(when(age_months > k, col(f"within_{j}"))).over(Window.partitionBy())
            for j in (k + 1, k)
        )
        return coalesce(
            when(age_months <= k, try_divide(next_total, current_total)), lit(1.0)
        )

    observed_count = col(f"within_{max_delay}")
    return development_triangle.select(
        month_label(month).alias("year_month"),
        observed_count.alias("reports_so_far"),
        prod(
            map(compute_development_factor, range(max_delay)),
            start=observed_count.cast("double"),
        ).alias("expected_reports"),
    )
