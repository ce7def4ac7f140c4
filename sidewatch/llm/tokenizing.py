"""Tokenization with the `tokenizers` library, using a per-word cache to avoid re-encoding repeated words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sidewatch.llm.arrays import RaggedArray, lengths_to_offsets
from sidewatch.llm.words import WHITESPACE

REMEMBERED_WORDS = 2**20

_WORDS_PER_CALL = 128
_PROBE_WORDS = (
    "The",
    "quick,",
    "'s",
    "42",
    "7",
    "́e",
    "(naïve)",
    "語",
    "-",
    "-",
    "e.g.",
    "so...",
    "no.)",
    "x",
)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the encoder for a JSON tokenizer definition. Each process reuses it, and its word cache, across tasks."""
    return TextEncoder(Tokenizer.from_str(definition))


class TextEncoder:
    """Encodes texts to the same ids the tokenizer produces for the full text, without adding special tokens.

    A probe checks whether the tokenizer drops whitespace and splits words from trailing periods and commas. If so,
    words encode independently of context, so only uncached words are passed to the tokenizer. The cache holds the ids
    of the first `REMEMBERED_WORDS` distinct words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        probes = [
            sep + sep.join(_PROBE_WORDS) + sep
            for sep in [*WHITESPACE.decode(), WHITESPACE.decode()]
        ]
        self.by_word = self._encode_by_word(
            pa.array(probes)
        ).to_lists().to_pylist() == list(map(self._ids, probes))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text produces no ids."""
        if self.by_word:
            return self._encode_by_word(texts)
        ids = (self._ids(text or "") for text in texts.to_pylist())
        return RaggedArray.of_lists(pa.array(ids, self._word_ids.type, size=len(texts)))

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        n_cached = len(self._words)
        boundaries = _word_starts(text_bytes)
        words = RaggedArray(text_bytes.values, boundaries).to_binary().view(pa.string())
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[n_cached:]
        new_ids = [
            self._encode_words(new_words[start:][:_WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words, self._word_ids = (
            dict_array.dictionary[:REMEMBERED_WORDS],
            word_ids[:REMEMBERED_WORDS],
        )
        return RaggedArray.of_lists(
            word_ids.take(dict_array.indices[n_cached:])
        ).merged(np.searchsorted(boundaries, text_bytes.offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode a batch of words in one call, which is twice as fast, and map ids back to words by their offsets."""
        word_strings = words.to_numpy(zero_copy_only=False)
        encoding = self._tokenizer.encode(
            " ".join(word_strings), add_special_tokens=False
        )
        word_starts = lengths_to_offsets([len(word) + 1 for word in word_strings])
        token_offsets = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return RaggedArray(np.array(encoding.ids, np.uint32), token_offsets).to_lists()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _word_starts(texts: RaggedArray) -> np.ndarray:
    """Return word boundary offsets: at each text's start and end, before whitespace, and between a-z and `.` or `,`."""
    data = texts.values
    is_boundary = np.append(
        np.logical_or.reduce([data == byte for byte in WHITESPACE]), True
    )
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
