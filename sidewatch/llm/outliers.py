"""Minimum covariance determinant (MCD) estimation for any number of groups at once, in pure Spark SQL.

The concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) run on all rows: select the rows closest to a
group's current estimate, then refit on them. Each step is one aggregation by group and distance bin, so large groups
are never sorted or collected. As in the regularised estimator of Boudt et al. (2020), a given diagonal is added to
each covariance matrix, since features that are zero for most rows would make it singular.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    median,
    rint,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from sidewatch.operators.joins import skew_aware_join
from sidewatch.sources.scratch import materialize

SUPPORT = 0.5
REWEIGHTED_SUPPORT = 0.975
MAX_STEPS = 20
MIN_IMPROVEMENT = 0.01

_BINS_PER_OCTAVE = 8
_MEDIAN_GRID = 100
_SPREAD_GRID = 10_000
# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def robust_estimates(
    points: DataFrame, min_stddevs: Sequence[float], support_fraction: float = SUPPORT
) -> DataFrame:
    """Return `n_rows` and the reweighted `center` and `precision` of `vector` for each `scope` in `points`.

    `precision` is the inverse covariance matrix in row-major order. `min_stddevs` gives a standard deviation per
    feature, whose square is added to the observed variance. `support_fraction` is the fraction of a scope's rows used
    for the raw estimate. Iteration starts from the medians and stops once no log determinant decreases by at least
    `MIN_IMPROVEMENT`.
    """
    n_features = len(min_stddevs)
    inlier_threshold = chi_square_quantile(REWEIGHTED_SUPPORT, n_features)
    distance_bin = floor(
        _BINS_PER_OCTAVE
        * log2(
            greatest(
                squared_mahalanobis_distance(n_features) / inlier_threshold, lit(1e-4)
            )
        )
    )
    moments = {
        "n": "1D",
        **{f"s{i}": f"vector[{i}]" for i in range(n_features)},
        **{
            f"s{i}_{j}": f"vector[{i}] * vector[{j}]"
            for i, j in combinations_with_replacement(range(n_features), 2)
        },
    }
    bin_sums = [expr(f"sum({term}) AS {name}") for name, term in moments.items()]
    weighted_means = [
        expr(f"sum(weight * {name}) / sum(weight * n) AS {name}") for name in moments
    ]

    def update_estimates(
        estimates: DataFrame, weight: Column, fraction: float
    ) -> DataFrame:
        binned = skew_aware_join(points, estimates, ["scope"], "inner").withColumn(
            "bin", distance_bin
        )
        bins = binned.groupBy("scope", "n_rows", "log_det", "bin").agg(*bin_sums)
        weighted = bins.withColumn("weight", weight).where("weight > 0")
        means = weighted.groupBy(
            "scope", "n_rows", col("log_det").alias("previous")
        ).agg(*weighted_means)
        return materialize(
            _estimates_from_moments(means, min_stddevs, fraction), "estimates"
        )

    distance_window = Window.partitionBy("scope").orderBy("bin")
    remaining_support = support_fraction * col("n_rows") - (
        F.sum("n").over(distance_window) - col("n")
    )
    estimates = materialize(_median_estimates(points, min_stddevs), "estimates")
    for _ in range(MAX_STEPS):
        estimates = update_estimates(
            estimates, least(remaining_support / col("n"), lit(1.0)), support_fraction
        )
        if estimates.where(
            col("previous") - col("log_det") >= MIN_IMPROVEMENT
        ).isEmpty():
            break
    is_inlier = (col("bin") < 0) | (row_number().over(distance_window) == 1)
    return update_estimates(
        estimates, is_inlier.cast("double"), REWEIGHTED_SUPPORT
    ).select("scope", "n_rows", "center", "precision")


def robust_spreads(points: DataFrame, n_features: int) -> list[float]:
    """Estimate each feature's standard deviation from the pooled MAD of `vector` around its `scope` median.

    The result is 0 if most rows equal the median or there are no rows. Quantising keeps the aggregation state small.
    """
    quantised = points.select(
        "scope",
        transform("vector", lambda value: rint(value * _SPREAD_GRID)).alias("vector"),
    )
    vector, center = col("vector"), col("center")
    centers = quantised.groupBy("scope").agg(
        array(*[median(vector[i]) for i in range(n_features)]).alias("center")
    )
    joined = skew_aware_join(
        quantised, materialize(centers, "centers"), ["scope"], "inner"
    )
    deviations = joined.agg(
        *[median(F.abs(vector[i] - center[i])) for i in range(n_features)]
    ).first()
    return [
        _MAD_SCALE_FACTOR * (deviation or 0) / _SPREAD_GRID for deviation in deviations
    ]


def squared_mahalanobis_distance(
    n_features: int, damped_features: Collection[int] = ()
) -> Column:
    """Return the squared Mahalanobis distance of `vector` from `center` under `precision`.

    Deviations at the indices in `damped_features` are multiplied by the row's `damping`.
    """
    deviations = [f"(vector[{i}] - center[{i}])" for i in range(n_features)]
    terms_by_power = defaultdict(list)
    for i, j in combinations_with_replacement(range(n_features), 2):
        term = f"{1 if i == j else 2} * precision[{i * n_features + j}] * {deviations[i]} * {deviations[j]}"
        terms_by_power[(i in damped_features) + (j in damped_features)].append(term)
    return expr(
        " + ".join(
            f"{'damping * ' * power}({' + '.join(terms)})"
            for power, terms in terms_by_power.items()
        )
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing `probability` of a multivariate normal."""
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    powers = (dof / 2 + k for k in range(100 + 2 * int(x)))
    return sum(
        math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _median_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Build initial estimates from medians. Quantising keeps state small and results independent of partitioning."""
    axes = range(len(min_stddevs))
    medians = [
        median(rint(col("vector")[i] * _MEDIAN_GRID)) / _MEDIAN_GRID for i in axes
    ]
    precision = [
        min_stddevs[i] ** -2 if i == j else 0.0 for i, j in product(axes, axes)
    ]
    return points.groupBy("scope").agg(
        count("*").alias("n_rows"),
        array(*medians).alias("center"),
        lit(precision).alias("precision"),
        lit(math.inf).alias("log_det"),
    )


def _estimates_from_moments(
    means: DataFrame, min_stddevs: Sequence[float], support_fraction: float
) -> DataFrame:
    """Build estimates from the moments of the closest `support_fraction` of rows, corrected for normal consistency."""
    n_features = len(min_stddevs)
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )
    covariance_exprs = [
        f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j}) + {min_stddevs[i] ** 2 if i == j else 0}D"
        for i, j in product(range(n_features), repeat=2)
    ]
    center = array(*[f"s{i}" for i in range(n_features)]).alias("center")
    inverse = _invert_matrix(
        expr(f"array({', '.join(covariance_exprs)})"), n_features
    ).alias("inverse")
    return (
        means.select("scope", "n_rows", "previous", center, inverse)
        .select("*", "inverse.*")
        .drop("inverse")
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Compute the inverse (`precision`) and `log_det` of a positive definite matrix by Gauss-Jordan elimination."""

    def apply_pivot(acc: Column, k: Column) -> Column:
        entries = acc.precision
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            return (
                when((row == k) & (column == k), 1 / pivot)
                .when(row == k, value / pivot)
                .when(column == k, -value / pivot)
                .otherwise(
                    value - entries[row * size + k] * entries[k * size + column] / pivot
                )
            )

        log_det = acc.log_det + log(pivot)
        return struct(
            transform(entries, update_entry).alias("precision"),
            log_det.alias("log_det"),
        )

    initial_state = struct(matrix.alias("precision"), lit(0.0).alias("log_det"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, apply_pivot)
