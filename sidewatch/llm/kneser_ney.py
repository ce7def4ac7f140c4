"""Interpolated Kneser-Ney character n-gram models (Chen and Goodman, 1998), stored as sorted arrays of hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from sidewatch.llm.arrays import GOLDEN_GAMMA, RaggedArray, concat_ranges

# Unseen characters back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16

_SPACE = ord(" ")


@dataclass(frozen=True, eq=False)
class _SortedLookupTable:
    """Numeric values keyed by hash and looked up by binary search."""

    hashes: np.ndarray
    numbers: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == keys, self.numbers[indices], default)


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting with unigrams."""

    grams: Sequence[_SortedLookupTable]
    contexts: Sequence[_SortedLookupTable]

    @classmethod
    def fit(
        cls, ngram_strings: pa.Array, counts: np.ndarray, order: int
    ) -> CharacterModel:
        """Fit a model on distinct highest-order n-grams and their counts. Lower orders use continuation counts."""
        ngrams = _code_points(ngram_strings).values.reshape(-1, order)
        prob_tables = []
        backoff_tables = []
        for _ in range(order):
            hashes, first_idx = np.unique(_hash_ngrams(ngrams), return_index=True)
            contexts, context_idx, n_successors = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts)
            discount = estimate_discount(counts)
            prob_tables.append(
                _SortedLookupTable(
                    hashes,
                    ((counts - discount) / totals[context_idx])[first_idx].astype(
                        np.float32
                    ),
                )
            )
            backoff_tables.append(
                _SortedLookupTable(
                    contexts, (discount * n_successors / totals).astype(np.float32)
                )
            )
            _, first_idx, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(prob_tables[::-1], backoff_tables[::-1])

    @staticmethod
    def costs(
        models: Sequence[CharacterModel], ngrams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield, for each model, the negative log2 probability of each n-gram's last character given its context."""
        suffixes = [ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1)]
        lookup_keys = [
            (
                *np.unique(_hash_ngrams(suffix), return_inverse=True),
                *np.unique(_hash_ngrams(suffix[:, :-1]), return_inverse=True),
            )
            for suffix in suffixes
        ]
        for model in models:
            probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for (
                prob_table,
                backoff_table,
                (hashes, hash_idx, contexts, context_idx),
            ) in zip(model.grams, model.contexts, lookup_keys):
                probs = (
                    prob_table.get(hashes, 0)[hash_idx]
                    + backoff_table.get(contexts, 1)[context_idx] * probs
                )
            yield -np.log2(probs)


def estimate_discount(counts: np.ndarray) -> float:
    """Estimate the discount from the n-grams seen once and twice, with add-one smoothing to keep it between 0 and 1."""
    n1 = np.count_nonzero(counts == 1) + 1
    n2 = np.count_nonzero(counts == 2) + 1
    return n1 / (n1 + 2 * n2)


def extract_char_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Return distinct n-grams as rows of code points and, per text, the index of the n-gram ending at each character.

    Letters are lowercased, combining marks are kept, and each run of other characters collapses to one space. Each
    text is left-padded with spaces and ends in a space. Texts without letters produce no n-grams.
    """
    letters = _normalize_letters(texts)
    pad_width = order - 1
    padded = np.insert(
        letters.values, np.repeat(letters.offsets[:-1], pad_width), _SPACE
    )
    if not len(letters.values):
        return np.empty((0, order), np.uint32), RaggedArray(
            np.empty(0, np.int64), letters.offsets
        )
    windows = sliding_window_view(padded, order)
    starts = concat_ranges(
        letters.offsets[:-1] + pad_width * np.arange(len(letters)), letters.lengths
    )
    encoded = pa.array(_hash_ngrams(windows)[starts]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy().astype(np.int64)
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[ngram_ids] = starts
    return windows[distinct_starts], RaggedArray(ngram_ids, letters.offsets)


def _normalize_letters(texts: pa.Array) -> RaggedArray:
    texts = texts.cast(pa.string())
    terminated = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"),
        pc.binary_join_element_wise(texts, "", " "),
        "",
    )
    code_points = _code_points(terminated)
    char_map = np.full(code_points.values.max(initial=0) + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points.values)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    values = char_map[code_points.values]
    keep_mask = values != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return RaggedArray.of_lengths(
        values[keep_mask], code_points.sums(keep_mask, np.int64)
    )


def _code_points(texts: pa.Array) -> RaggedArray:
    code_points = np.frombuffer(
        RaggedArray.of_bytes(texts).values.tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    return RaggedArray.of_lengths(
        code_points, pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes
