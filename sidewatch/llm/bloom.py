"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_WORDS = 2**21
# Number of hashes at which the largest filter has a false positive rate of about 50%.
CAPACITY = 32 * MAX_WORDS

# Each hash sets three bits in one 64-bit word. Its low bits select the word, and the six bits at each of
# these offsets select a bit within that word.
_BIT_CHOICES = (40, 46, 52)


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter of at most 16 MiB.

    Exceeding its capacity increases false positives but never causes false negatives. Follow it with an exact join.
    """

    words: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, hash_col: Column) -> BloomFilter:
        """Build a filter from a bigint hash column. `rows` is scanned twice."""
        n_words = min(1 << rows.count().bit_length(), MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_CHOICES
        )
        by_word = rows.select(hash_col.alias("hash")).groupBy(
            col("hash").bitwiseAND(n_words - 1).alias("word")
        )
        nonzero_words = by_word.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        words = np.zeros(n_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test int64 hashes for membership. False positives are possible, but false negatives are not."""
        masks = np.bitwise_or.reduce(
            [1 << ((hashes >> shift) & 63) for shift in _BIT_CHOICES]
        )
        return self.words[hashes & (len(self.words) - 1)] & masks == masks
