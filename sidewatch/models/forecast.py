"""Forecast monthly event volume per drug class for capacity planning."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from sidewatch.functions.dates import (
    month_label,
    month_number,
    month_number_of,
    utc_day,
)
from sidewatch.functions.literals import collection_literal
from sidewatch.functions.text import normalize_text
from sidewatch.sources.scratch import materialize

# Half-lives, in months, of the exponential recency weights applied to the full history.
CURVE_HALF_LIFE = 24
LEVEL_HALF_LIFE = 9

# Prior scales for monthly growth and annual seasonality, in log space. With little history, both stay near zero.
_GROWTH_PRIOR_SCALE = 0.02
_SEASONALITY_PRIOR_SCALE = 0.15
# Fraction of the total weight trimmed from each tail when estimating a level.
_TRIM_FRACTION = 0.15

# Months whose absolute log residual exceeds this are treated as outliers and down-weighted.
_RESIDUAL_SCALE = 0.03
_IRLS_ITERATIONS = 20


def forecast_class_volumes(
    silver: DataFrame, cutoff: date, horizon: int = 6
) -> DataFrame:
    """Return forecast and actual volumes for `horizon` months from the `cutoff` month, fitted on earlier months only.

    All classes share one trend and seasonality curve, fitted to their total, which is far less noisy than
    any single class. Each class's level on that curve is a trimmed mean, so spikes do not inflate it.
    """
    cutoff_month = month_number_of(cutoff)
    month = col("month")
    received_month = month_number(utc_day("received_at")).alias("month")
    drug_class = normalize_text("drug_class").alias("drug_class")
    monthly_counts = materialize(
        silver.groupBy(drug_class, received_month).count(), "volumes"
    )

    totals = dict(
        monthly_counts.where(month < cutoff_month)
        .groupBy("month")
        .agg(F.sum("count"))
        .collect()
    )
    first_month = min(totals, default=cutoff_month - 1)
    curve = collection_literal(
        fit_seasonal_curve(
            totals, np.arange(first_month, cutoff_month + horizon), cutoff_month
        ).tolist(),
        "array<double>",
    )
    weights = _recency_weights(
        np.arange(first_month, cutoff_month), cutoff_month, LEVEL_HALF_LIFE
    )

    def get_event_count(month_no: Column) -> Column:
        return zeroifnull(try_element_at("events", month_no))

    def to_weighted_ratio(weight: Column, index: Column) -> Column:
        return struct(
            (get_event_count(first_month + index) / curve[index]).alias("value"),
            weight.alias("weight"),
        )

    level = _trimmed_mean(
        transform(
            collection_literal((weights / weights.sum()).tolist(), "array<double>"),
            to_weighted_ratio,
        )
    )
    counts_by_month = map_from_entries(collect_list(struct("month", "count")))
    return (
        monthly_counts.groupBy("drug_class")
        .agg(counts_by_month.alias("events"), F.min("month").alias("first_seen"))
        .where(col("first_seen") < cutoff_month)
        .withColumn("level", level)
        .withColumn(
            "month",
            explode(sequence(lit(cutoff_month), lit(cutoff_month + horizon - 1))),
        )
        .select(
            "drug_class",
            month_label(month).alias("year_month"),
            get_event_count(month).alias("actual_events"),
            (col("level") * curve[month - first_month]).alias("forecast_events"),
        )
    )


def fit_seasonal_curve(
    totals: dict[int, int], months: np.ndarray, cutoff_month: int
) -> np.ndarray:
    """Return relative volumes for `months` from a robust regression on daily event rates before `cutoff_month`.

    Trend and annual seasonality are shrunk towards zero, more strongly for short histories. The adjustment for month
    length always applies.
    """

    def days_in_month(month_numbers: np.ndarray) -> np.ndarray:
        starts = np.datetime64("0000-01") + month_numbers
        return (
            (starts + 1).astype("datetime64[D]") - starts.astype("datetime64[D]")
        ).astype(float)

    def build_design_matrix(month_numbers: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * month_numbers / 12
        return np.column_stack(
            [
                np.ones(len(angle)),
                month_numbers - cutoff_month,
                np.sin(angle),
                np.cos(angle),
            ]
        )

    observed_months = np.array(list(totals), int)
    counts = np.array(list(totals.values()), float)
    design = build_design_matrix(observed_months)
    log_rates = np.log(counts / days_in_month(observed_months))
    prior = np.diag(
        [
            0,
            1 / _GROWTH_PRIOR_SCALE,
            1 / _SEASONALITY_PRIOR_SCALE,
            1 / _SEASONALITY_PRIOR_SCALE,
        ]
    )
    base_weights = weights = np.sqrt(
        _recency_weights(observed_months, cutoff_month, CURVE_HALF_LIFE)
        / (_RESIDUAL_SCALE**2 + 1 / counts)
    )
    for _ in range(_IRLS_ITERATIONS):
        lhs = np.vstack([design * weights[:, None], prior])
        rhs = np.append(log_rates * weights, [0] * 4)
        coefficients = np.linalg.lstsq(lhs, rhs, rcond=None)[0]
        weights = (
            base_weights
            * np.maximum(np.abs(log_rates - design @ coefficients) / _RESIDUAL_SCALE, 1)
            ** -0.5
        )
    return np.exp(
        np.clip(build_design_matrix(months) @ coefficients, -300, 300)
    ) * days_in_month(months)


def _recency_weights(
    months: np.ndarray, cutoff_month: int, half_life: int
) -> np.ndarray:
    return 0.5 ** ((cutoff_month - months) / half_life)


def _trimmed_mean(entries: Column) -> Column:
    """Return the weighted trimmed mean of an array of (`value`, `weight`) structs. The weights must sum to 1."""

    def accumulate(acc: Column, entry: Column) -> Column:
        cumulative_weight = acc.passed + entry.weight
        overlap = least(cumulative_weight, lit(1 - _TRIM_FRACTION)) - greatest(
            acc.passed, lit(_TRIM_FRACTION)
        )
        effective_weight = greatest(overlap, lit(0))
        return struct(
            cumulative_weight.alias("passed"),
            (acc.total + effective_weight * entry.value).alias("total"),
        )

    initial_value = struct(lit(0.0).alias("passed"), lit(0.0).alias("total"))
    return aggregate(sort_array(entries), initial_value, accumulate).total / (
        1 - 2 * _TRIM_FRACTION
    )
