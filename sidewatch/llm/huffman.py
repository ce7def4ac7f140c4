"""Length-limited canonical Huffman coding, vectorized across blocks of ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from sidewatch.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

MAX_CODE_LENGTH = 24

_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990).

    An id with a zero count gets no code. If only one id occurs, it gets one bit. On ties, lower ids get longer codes.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"Cannot code {len(used_ids)} ids within {max_bits} bits; the limit is {MAX_CODE_LENGTH} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned by length, then id, and written MSB first."""

    def __init__(self, lengths: np.ndarray, block_ids: int) -> None:
        self.lengths = np.asarray(lengths, np.uint8)
        self.block_ids = block_ids
        self._bits = int(self.lengths.max(initial=1))
        self._ranked = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        self._spans = 1 << (self._bits - self.lengths[self._ranked].astype(np.int64))
        self._top_aligned = np.zeros(len(self.lengths), np.uint64)
        self._top_aligned[self._ranked] = lengths_to_offsets(self._spans)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._bits)

    def encode(self, ids: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return each row's encoded bytes and the bit offsets of its blocks within them. Rows must be non-empty."""
        widths = self.lengths.take(ids.values)
        padding = -ids.sums(widths, np.int64) % 8
        widths[ids.offsets[1:] - 1] += padding.astype(np.uint8)
        bit_offsets = lengths_to_offsets(widths)
        code_starts = bit_offsets[:-1]
        row_starts = bit_offsets[ids.offsets]

        # Align each code in a 64-bit window beginning at its 32-bit word. At least one code starts in every such word.
        aligned_codes = self._top_aligned.take(ids.values)
        shifts = code_starts.astype(np.uint8) & 31
        aligned_codes >>= shifts
        word_pairs = np.add.reduceat(
            aligned_codes, np.flatnonzero(np.append(True, shifts[1:] < shifts[:-1]))
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs
        payloads = RaggedArray(
            words.astype(">u4").view(np.uint8)[: row_starts[-1] // 8], row_starts // 8
        )

        n_blocks, block_starts = self._blocks(ids.lengths)
        return payloads, RaggedArray.of_lengths(
            bit_offsets[block_starts] - np.repeat(row_starts[:-1], n_blocks), n_blocks
        )

    def decode(
        self, payloads: RaggedArray, checkpoints: RaggedArray, lengths: np.ndarray
    ) -> RaggedArray:
        """Decode rows of `lengths` ids. Blocks are read in lockstep from their checkpoints, one table lookup per id."""
        data = np.append(payloads.values, np.zeros(4, np.uint8))
        windows = np.ndarray(len(data) - 3, ">u4", data, strides=(1,)).astype(np.uint32)
        bit_offsets = checkpoints.values + 8 * payloads.offsets[checkpoints.owners]
        entries = np.empty((self.block_ids, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = windows.take(bit_offsets >> 3, mode="clip") << (
                bit_offsets.astype(np.uint8) & 7
            )
            self._table.take(
                lookahead >> np.uint32(32 - self._bits), out=step_entries, mode="clip"
            )
            bit_offsets += step_entries & (2**_LENGTH_BITS - 1)
        _, block_starts = self._blocks(lengths)
        is_valid = (
            np.arange(self.block_ids)
            < np.diff(block_starts, append=lengths.sum())[:, None]
        )
        return RaggedArray.of_lengths(
            np.ascontiguousarray(entries.T)[is_valid] >> _LENGTH_BITS, lengths
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each lookahead bit pattern to the next id and its code length."""
        return np.repeat(
            (self._ranked << _LENGTH_BITS | self.lengths[self._ranked]).astype(
                np.uint32
            ),
            self._spans,
        )

    def _blocks(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of blocks per row and the start index of each block in the flattened ids."""
        n_blocks = -(-lengths // self.block_ids)
        offsets_in_row = self.block_ids * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        return (
            n_blocks,
            np.repeat(lengths_to_offsets(lengths)[:-1], n_blocks) + offsets_in_row,
        )
