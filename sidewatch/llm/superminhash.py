"""Shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding for finding similar sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from sidewatch.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from sidewatch.llm.words import WHITESPACE, hash_shingles, split_words

NUM_SLOTS = 256

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 32
_FRACTION_MASK = np.uint64(2**_FRACTION_BITS - 1)
_SWAP_HISTORY_SIZE = 16


def shingle_sets(texts: pa.Array, size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `size`-word shingles. A shorter text forms a single shingle."""
    words = split_words(texts, WHITESPACE).hashes
    is_complete = words.remaining >= np.repeat(
        np.minimum(words.lengths, size), words.lengths
    )
    shingles = RaggedArray(hash_shingles(words, size), words.offsets).where(is_complete)
    for i in range(len(shingles)):
        shingles[i].sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = (shingles.values[1:] != shingles.values[:-1]) | (
        shingles.remaining[:-1] == 1
    )
    return shingles.where(is_first_occurrence)


def compute_signatures(sets: RaggedArray) -> np.ndarray:
    """Compute a signature of `NUM_SLOTS` values per set. The probability that a slot matches is the Jaccard similarity.

    Each element generates its own permutation of the slots and gives the slot at rank j the candidate value j plus a
    random fraction; each slot keeps its minimum. An element never uses a rank twice, which reduces the variance.
    Ranks are processed in ascending order, so a set can stop early once all of its slots are filled.
    """
    signatures = np.full((len(sets), NUM_SLOTS), _EMPTY_SLOT)
    unfinished = np.flatnonzero(sets.lengths)
    rng_states = sets.values.copy()
    row_offsets = sets.owners * NUM_SLOTS
    permutations = _IncrementalPermutations()
    for rank in range(NUM_SLOTS):
        rng_states += GOLDEN_GAMMA
        draws = mix64(rng_states)
        swap_indices = rank + (
            (draws >> np.uint64(32)) * np.uint64(NUM_SLOTS - rank) >> np.uint64(32)
        ).astype(np.uint8)
        candidates = draws & _FRACTION_MASK | np.uint64(rank << _FRACTION_BITS)
        np.minimum.at(
            signatures.reshape(-1),
            row_offsets + permutations.swap(rank, swap_indices),
            candidates,
        )

        has_empty_slots = signatures[unfinished].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            active = np.repeat(has_empty_slots, sets.lengths[unfinished])
            unfinished = unfinished[has_empty_slots]
            rng_states = rng_states[active]
            row_offsets = row_offsets[active]
            permutations.keep(active)
    return signatures


def rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band size whose false negative rate at similarity `threshold` is at most `max_miss_rate`."""
    valid_sizes = [
        size
        for size in range(1, NUM_SLOTS + 1)
        if (1 - threshold**size) ** (NUM_SLOTS // size) <= max_miss_rate
    ]
    return max(valid_sizes, default=1)


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each signature to one signed 64-bit key per band of `band_size` slots. Keys are salted by band index."""
    n_bands = NUM_SLOTS // band_size
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = mix64(keys + signatures[:, row * n_bands : (row + 1) * n_bands])
    return keys.view(np.int64)


class _IncrementalPermutations:
    """One Fisher-Yates shuffle of the slots per element, advanced one swap at a time.

    Most elements finish within a few swaps, so tracing back the swap history is cheaper than materializing permutations.
    """

    def __init__(self) -> None:
        self._swaps: list[np.ndarray] = []
        self._permutations: np.ndarray | None = None

    def swap(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        """Swap position `rank` with each element's position in `swap_indices`, and return the slots now at `rank`."""
        if rank < _SWAP_HISTORY_SIZE:
            slots = swap_indices.copy()
            for prev_rank in reversed(range(rank)):
                slots[slots == self._swaps[prev_rank]] = prev_rank
            self._swaps.append(swap_indices)
            return slots
        if self._permutations is None:
            self._permutations = np.tile(
                np.arange(NUM_SLOTS, dtype=np.uint8), (len(swap_indices), 1)
            )
            for prev_rank, prev_indices in enumerate(self._swaps):
                self._exchange(prev_rank, prev_indices)
            self._swaps = []
        return self._exchange(rank, swap_indices)

    def keep(self, active: np.ndarray) -> None:
        """Keep state only for the elements selected by the `active` mask."""
        self._swaps = [swap_indices[active] for swap_indices in self._swaps]
        if self._permutations is not None:
            self._permutations = self._permutations[active]

    def _exchange(self, rank: int, swap_indices: np.ndarray) -> np.ndarray:
        positions = np.arange(len(swap_indices)), swap_indices
        slots = self._permutations[positions]
        self._permutations[positions] = self._permutations[:, rank]
        return slots
