"""Union-find clustering of a bounded number of sets by exact Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from sidewatch.llm.arrays import RaggedArray

_PROBE_GROWTH = 8


def min_required_overlap(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum intersection size for two sets of these sizes to reach the Jaccard `threshold`."""
    return -(
        -threshold.numerator
        * (size + other_size)
        // (threshold.numerator + threshold.denominator)
    )


def group_similar(
    sets: RaggedArray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the lowest index in each set's connected component, linking sets by similarity or equal `labels`.

    Sets that are already connected are not compared, so large groups of near-duplicates cost about one comparison per set.
    """
    _, first_idx, label_idx = np.unique(labels, return_index=True, return_inverse=True)
    union_find = _UnionFind(first_idx[label_idx])
    shared, n_elements = _drop_singleton_elements(sets)
    sizes = sets.lengths
    min_match_size = np.maximum(
        sizes.min(), threshold.numerator * sizes // threshold.denominator
    )
    candidates = np.flatnonzero(
        shared.lengths >= min_required_overlap(sizes, min_match_size, threshold)
    )

    in_current = np.zeros(n_elements, bool)
    for position, current in enumerate(candidates[1:], start=1):
        previous = candidates[:position]
        max_overlap = np.minimum(shared.lengths[previous], shared.lengths[current])
        pending = previous[
            max_overlap
            >= min_required_overlap(sizes[previous], sizes[current], threshold)
        ]
        batch_size = 1
        in_current[shared[current]] = True
        while len(
            pending := pending[union_find.roots(pending) != union_find.roots(current)]
        ):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * _PROBE_GROWTH
            batch_sets = shared.take(batch)
            overlaps = batch_sets.sums(in_current[batch_sets.values], np.int32)
            matches = batch[
                overlaps
                >= min_required_overlap(sizes[batch], sizes[current], threshold)
            ]
            union_find.unite(np.append(matches, current))
        in_current[shared[current]] = False
    return union_find.roots(np.arange(len(sets)))


def _drop_singleton_elements(sets: RaggedArray) -> tuple[RaggedArray, int]:
    """Drop elements that occur in only one set. Return the sets as zero-based ids, and the size of the id space."""
    _, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    return RaggedArray(element_ids, sets.offsets).where(counts[element_ids] > 1), len(
        counts
    )


class _UnionFind:
    """Disjoint sets whose roots are their lowest members."""

    def __init__(self, parents: np.ndarray) -> None:
        self._parents = parents

    def roots(self, members: np.ndarray) -> np.ndarray:
        parents = self._parents[members]
        while ((grandparents := self._parents[parents]) != parents).any():
            self._parents[members] = parents = grandparents
        return parents

    def unite(self, members: np.ndarray) -> None:
        roots = self.roots(members)
        self._parents[roots] = roots.min()
