"""Cluster words into classes with similar spelling by recursively bisecting a vocabulary.

Each split follows the principal axis of the word-by-byte-pair matrix (Boley, 1998), so scripts and languages separate
early. Every word is assigned a class, including out-of-vocabulary words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sidewatch.llm.arrays import RaggedArray

NUM_SPLITS = 5
NUM_CLASSES = 2**NUM_SPLITS

_NUM_BYTE_PAIRS = 2**16
_POWER_ITERATIONS = 15
_CHUNK_WORDS = 2**15


@dataclass(frozen=True, eq=False)
class SpellingClasses:
    """A fitted model that assigns words to spelling classes.

    `columns` maps each byte pair to its column index (0 if unseen). For each split, `axes` holds the weight of each
    byte pair in each class.
    """

    columns: np.ndarray
    axes: list[np.ndarray]

    @classmethod
    def learn(cls, words: pa.Array, seed: int = 0) -> SpellingClasses:
        """Fit the model on all `words`. Empty input produces a single class."""
        rng = np.random.default_rng(seed)
        chunks = list(_byte_pairs(words))
        is_seen = np.zeros(_NUM_BYTE_PAIRS, bool)
        for pairs in chunks:
            is_seen[pairs.values] = True
        model = cls((np.cumsum(is_seen) * is_seen).astype(np.int32), [])
        for split in range(NUM_SPLITS if chunks else 0):
            initial_axes = rng.normal(size=(2**split, is_seen.sum() + 1))
            index_chunks = [
                model._cells(pairs, model._classes(pairs), initial_axes.shape[1])
                for pairs in chunks
            ]
            model.axes.append(_principal_axes(index_chunks, initial_axes))
        return model

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the class of each word."""
        return np.concatenate(
            [np.zeros(0, np.int32), *map(self._classes, _byte_pairs(words))]
        )

    def _classes(self, pairs: RaggedArray) -> np.ndarray:
        classes = np.zeros(len(pairs), np.int32)
        for axes in self.axes:
            classes = 2 * classes + (
                pairs.sums(axes.take(self._cells(pairs, classes, axes.shape[1]).values))
                > 0
            )
        return classes

    def _cells(
        self, pairs: RaggedArray, classes: np.ndarray, n_columns: int
    ) -> RaggedArray:
        return RaggedArray(
            np.repeat(classes * n_columns, pairs.lengths) + self.columns[pairs.values],
            pairs.offsets,
        )


def _byte_pairs(words: pa.Array) -> Iterator[RaggedArray]:
    """Yield the byte bigrams of each word, padded with a space on both sides, one chunk of words at a time."""
    for start in range(0, len(words), _CHUNK_WORDS):
        word_bytes = RaggedArray.of_bytes(words[start : start + _CHUNK_WORDS])
        padded = np.insert(word_bytes.values, word_bytes.offsets, ord(" ")).astype(
            np.uint16
        )
        yield RaggedArray.of_lengths(
            padded[:-1] << 8 | padded[1:], word_bytes.lengths + 1
        )


def _principal_axes(index_chunks: list[RaggedArray], axes: np.ndarray) -> np.ndarray:
    """Run power iteration for all classes at once. Pair counts are smoothed so that outliers cannot dominate a split."""
    counts = sum(
        np.bincount(indices.values, minlength=axes.size) for indices in index_chunks
    ).reshape(axes.shape)
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed_counts = counts + totals / np.maximum(
        np.count_nonzero(counts, axis=1, keepdims=True), 1
    )
    for _ in range(_POWER_ITERATIONS):
        score_sums = np.zeros(axes.size)
        for indices in index_chunks:
            word_scores = indices.sums(axes.take(indices.values)) / indices.lengths
            score_sums += np.bincount(
                indices.values, np.repeat(word_scores, indices.lengths), axes.size
            )
        axes = score_sums.reshape(axes.shape) / smoothed_counts
        axes -= (counts > 0) * (axes * counts).sum(axis=1, keepdims=True) / totals
        axes /= np.maximum(np.abs(axes).max(axis=1, keepdims=True), 1e-12)
    return axes
