"""Word tokenization for batches of texts, with word and shingle hashing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sidewatch.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITESPACE = b"\t\n\v\f\r "
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True, eq=False)
class TokenizedBatch:
    """Tokenized texts. Word `i` is `data[starts[i]:ends[i]]`, and `hashes` has one row of word hashes per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray

    def passages(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the word spans from `first` to `last` inclusive as strings, with one or more spaces between words."""
        lengths = self.ends[last] - self.starts[first]
        passages = RaggedArray.of_lengths(
            self.data[concat_ranges(self.starts[first], lengths)], lengths
        )
        return passages.to_binary().view(pa.string())


def split_words(texts: pa.Array, separators: bytes) -> TokenizedBatch:
    """Lowercase ASCII letters and split on runs of `separators`. Null texts produce no words."""
    prefixed = RaggedArray.of_bytes(
        pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
    )
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    data = np.frombuffer(
        prefixed.values.tobytes().translate(translation_table.lower()) + b" " * 8,
        np.uint8,
    )
    in_word = data != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedBatch(
        data,
        starts,
        ends,
        RaggedArray(
            _hash_words(data, starts, ends), np.searchsorted(starts, prefixed.offsets)
        ),
    )


def hash_shingles(word_hashes: RaggedArray, size: int) -> np.ndarray:
    """Hash the shingle of `size` words starting at each word. Shingles are truncated at the end of their text."""
    hashes = word_hashes.values.copy()
    for offset in range(1, min(size, len(hashes))):
        extended = hashes[:-offset] * GOLDEN_GAMMA + word_hashes.values[offset:]
        np.copyto(
            hashes[:-offset], extended, where=word_hashes.remaining[:-offset] > offset
        )
    return mix64(hashes)


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte chunks, each mixed with its distance from the word's end."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = chunks[positions] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(mix64(content) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    hashes[long_words] += np.add.reduceat(
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
        lengths_to_offsets(extra_chunks)[:-1],
    )
    return hashes
