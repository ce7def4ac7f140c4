"""Logistic regression on sets of tokens, such as a report's symptoms and patient attributes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unwrap_udt

from sidewatch.operators.tokens import with_probabilities
from sidewatch.sources.scratch import materialize

NUM_FEATURES = 2**15
MAX_ITERATIONS = 50

# Precision of the Gaussian prior on each coefficient. It regularizes small samples and has little effect on large ones.
PRIOR_PRECISION = 8.0


@dataclass(frozen=True, eq=False)
class TokenClassifier:
    """A fitted model over hashed token features, with a `bias` per class and `weights` per class and feature."""

    bias: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, classes: int, num_features: int = NUM_FEATURES
    ) -> TokenClassifier:
        """Fit a model that predicts `label` (0 to `classes` - 1) from `tokens`. Duplicates become one weighted row.

        With fewer than two distinct labels, the model falls back to the smoothed label frequencies.
        """
        weighted_examples = materialize(
            examples.groupBy("tokens", "label").agg(count("*").alias("weight")),
            "examples",
        )
        label_counts = dict(
            weighted_examples.groupBy("label").agg(F.sum("weight")).collect()
        )
        if len(label_counts) < 2:
            return cls(
                np.log([label_counts.get(label, 0) + 1 for label in range(classes)]),
                np.zeros((classes, 1)),
            )

        model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=PRIOR_PRECISION / sum(label_counts.values()),
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-5,
        ).fit(_with_features(weighted_examples, num_features))
        return cls(model.interceptVector.toArray(), model.coefficientMatrix.toArray())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `probabilities` array column indexed by label. It may end at the highest label seen in training."""
        hashed = _with_features(df, self.weights.shape[1])
        return with_probabilities(
            hashed, unwrap_udt("features")["indices"], self.bias, self.weights
        ).drop("features")


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        numFeatures=num_features, binary=True, inputCol="tokens", outputCol="features"
    ).transform(df)
