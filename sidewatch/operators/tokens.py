"""Token arrays as model features. Data collected to the driver scales with vocabulary size, not row count."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_remove,
    col,
    desc,
    exp,
    explode,
    lit,
    posexplode,
    sort_array,
    transform,
    zip_with,
)

from sidewatch.functions.literals import collection_literal, label_position


def get_top_tokens(
    df: DataFrame, tokens_col: str, weight_col: str, vocab_size: int
) -> list[str]:
    """Return up to `vocab_size` tokens from the array column `tokens_col`, by descending sum of `weight_col`."""
    totals_df = (
        df.select(explode(tokens_col).alias("token"), weight_col)
        .groupBy("token")
        .agg(F.sum(weight_col).alias("total"))
    )
    return [
        row.token for row in totals_df.orderBy(desc("total"), "token").take(vocab_size)
    ]


def vocabulary_indices(vocabulary: Sequence[str], tokens: Column) -> Column:
    """Map `tokens` to sorted, distinct, zero-based `vocabulary` indices, dropping out-of-vocabulary tokens."""
    indices = transform(tokens, lambda token: label_position(vocabulary, token) - 1)
    return sort_array(array_distinct(array_remove(indices, -1)))


def compute_gram_matrices(
    df: DataFrame, indices_col: str, num_features: int, *weights: Column
) -> np.ndarray:
    """Return one Gram matrix per weight. Entry (i, j) sums that weight over rows with both i and j in `indices_col`.

    Each task partially aggregates its rows into at most num_features * num_features counters before the shuffle.
    """
    upper_triangle_df = (
        df.select("*", posexplode(indices_col).alias("_offset", "_i"))
        .withColumn(
            "_j", explode(F.slice(indices_col, col("_offset") + 1, num_features))
        )
        .groupBy("_i", "_j")
        .agg(
            *[
                F.sum(weight).cast("double").alias(f"_sum_{index}")
                for index, weight in enumerate(weights)
            ]
        )
    )
    matrices = np.zeros((len(weights), num_features, num_features))
    for i, j, *sums in upper_triangle_df.collect():
        matrices[:, i, j] = matrices[:, j, i] = sums
    return matrices


def with_probabilities(
    df: DataFrame, indices: Column, bias: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Add `probabilities`: the softmax over classes of `bias[class]` plus `weights[class, i]` for each i in `indices`."""
    feature_weights = collection_literal(weights.T.tolist(), "array<array<double>>")

    def add_feature_weights(logits: Column, index: Column) -> Column:
        return zip_with(
            logits, feature_weights[index], lambda logit, weight: logit + weight
        )

    return with_softmax(
        df,
        aggregate(
            indices,
            collection_literal(bias.tolist(), "array<double>"),
            add_feature_weights,
        ),
    )


def with_softmax(df: DataFrame, logits: Column) -> DataFrame:
    """Add `probabilities`, the softmax of the `logits` array."""

    def normalize(total: Column) -> Column:
        return transform("_odds", lambda exp_logit: exp_logit / total)

    return (
        df.withColumn("_evidence", logits)
        .withColumn(
            "_odds",
            transform("_evidence", lambda logit: exp(logit - array_max("_evidence"))),
        )
        .withColumn(
            "probabilities",
            aggregate(
                "_odds", lit(0.0), lambda acc, exp_logit: acc + exp_logit, normalize
            ),
        )
        .drop("_evidence", "_odds")
    )
