"""Empirical Bayes screening of drug-symptom pairs with a gamma-Poisson shrinker (after DuMouchel, 1999).

A pair's count is Poisson distributed, with a mean equal to its expected count times a gamma-distributed
factor with shape and rate s. Up to a constant, a cell with observed count o and expected count e has log likelihood

    lgamma(o + s) - lgamma(s) - o * log(e + s) - s * log(1 + e / s).

Only the last term involves zero-count cells, which are far too many to enumerate. However, log e is the log of
a drug total plus the log of a symptom total, minus a constant, so its distribution over all cells is
the convolution of two histograms. The whole fit therefore runs on fixed-size histograms.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, posexplode, rint

from sidewatch.analytics.disproportionality import symptom_counts, with_marginal_totals

PRIOR_STRENGTH_RANGE = (0.01, 100.0)

# Histogram bins per natural-log unit, which gives about 22,000 bins for any product of two bigints.
_GRID_RESOLUTION = 256


def compute_shrunk_ratios(reports: DataFrame) -> DataFrame:
    """Compute the observed-to-expected ratio per drug and symptom, shrinking low-evidence pairs towards 1."""
    counts = symptom_counts(reports)
    drug_totals = counts.groupBy("drug_id").agg(
        F.sum("observed").cast("double").alias("drug_total")
    )
    symptom_totals = counts.groupBy("symptom").agg(
        F.sum("observed").cast("double").alias("symptom_total")
    )
    cells = with_marginal_totals(counts, drug_totals, symptom_totals)

    observed = col("observed")
    marginal_product = col("drug_total") * col("symptom_total")
    unit_weight = lit(1)
    histograms = _build_log_histograms(
        (drug_totals, col("drug_total"), unit_weight),
        (symptom_totals, col("symptom_total"), unit_weight),
        (counts, observed, unit_weight),
        (cells, marginal_product, observed),
    )
    total = counts.agg(F.sum("observed")).first()[0] or 1
    prior_strength = _maximise(
        _make_log_likelihood(*histograms, total), *PRIOR_STRENGTH_RANGE
    )

    expected = marginal_product / total
    return cells.select(
        "drug_id",
        "symptom",
        "observed",
        expected.alias("expected"),
        lit(prior_strength).alias("prior_strength"),
        ((observed + prior_strength) / (expected + prior_strength)).alias(
            "shrunk_ratio"
        ),
    )


def _build_log_histograms(
    *sources: tuple[DataFrame, Column, Column]
) -> list[np.ndarray]:
    """Build a weighted log-scale histogram for each (df, value, weight) source.

    Bins are centred on exp(-1 / _GRID_RESOLUTION), 1, exp(1 / _GRID_RESOLUTION), ...
    Each weight is split across the value's three nearest bins by quadratic interpolation, which keeps sums of
    smooth functions accurate to about eight digits. All values must be at least 1.
    """

    def assign_bins(
        source_id: int, df: DataFrame, value: Column, weight: Column
    ) -> DataFrame:
        position = log(value) * _GRID_RESOLUTION
        offset = position - rint(position)
        coefficients = array(
            offset * (offset - 1) / 2, 1 - offset * offset, offset * (offset + 1) / 2
        )
        exploded = df.select(
            rint(position).alias("nearest"),
            weight.alias("weight"),
            posexplode(coefficients),
        )
        bin_id = (col("nearest") + col("pos")).cast("int")
        return exploded.select(lit(source_id), bin_id, col("weight") * col("col")).toDF(
            "source", "point", "weight"
        )

    binned = reduce(
        DataFrame.union, (assign_bins(i, *source) for i, source in enumerate(sources))
    )
    bin_totals = binned.groupBy("source", "point").agg(F.sum("weight")).collect()
    histograms = np.zeros(
        (len(sources), 1 + max((row.point for row in bin_totals), default=0))
    )
    for source_id, bin_id, weight in bin_totals:
        histograms[source_id, bin_id] = weight
    return list(histograms)


def _make_log_likelihood(
    drugs: np.ndarray,
    symptoms: np.ndarray,
    cells_by_count: np.ndarray,
    reports_by_margins: np.ndarray,
    total: int,
) -> Callable[[float], float]:
    def get_bin_values(histogram: np.ndarray, first_bin: int = -1) -> np.ndarray:
        return np.exp((np.arange(len(histogram)) + first_bin) / _GRID_RESOLUTION)

    all_cells = np.convolve(drugs, symptoms)
    expected_all_cells = get_bin_values(all_cells, first_bin=-2) / total
    expected_nonzero_cells = get_bin_values(reports_by_margins) / total
    counts = [
        (count, num_cells)
        for count, num_cells in zip(get_bin_values(cells_by_count), cells_by_count)
        if num_cells
    ]

    def log_likelihood(strength: float) -> float:
        return (
            sum(
                num_cells * (math.lgamma(count + strength) - math.lgamma(strength))
                for count, num_cells in counts
            )
            - np.sum(reports_by_margins * np.log(expected_nonzero_cells + strength))
            - np.sum(all_cells * np.log1p(expected_all_cells / strength)) * strength
        )

    return log_likelihood


def _maximise(objective: Callable[[float], float], low: float, high: float) -> float:
    """Find the argmax of `objective` by log-spaced grid search, repeatedly narrowing around the best point."""
    while True:
        grid = np.geomspace(low, high, 17)
        best_idx = int(np.argmax([objective(point) for point in grid]))
        if high / low < 1 + 1e-7:
            return float(grid[best_idx])
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, len(grid) - 1)]
