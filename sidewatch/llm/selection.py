"""Joins against a key table too large to broadcast, using a Bloom filter to avoid shuffling non-matching rows."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from sidewatch.llm.bloom import CAPACITY, BloomFilter
from sidewatch.llm.tasks import Columns, compute_struct
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.sizing import fits_broadcast


def join_selected_rows(
    rows: DataFrame, keys_df: DataFrame, key: str, typical: DataFrame
) -> DataFrame:
    """Inner join `rows` to the materialized table `keys_df`. Hot keys are detected from `typical`."""
    candidates = (
        rows.where(_bloom_might_contain(keys_df, key))
        if _should_use_bloom_filter(keys_df)
        else rows
    )
    return skew_aware_join(candidates, keys_df, [key], "inner", typical=typical)


def anti_join_rows(
    rows: DataFrame, keys_df: DataFrame, key: str, typical: DataFrame
) -> DataFrame:
    """Return the rows whose `key` is not in the materialized table `keys_df`.

    The Bloom filter path scans `rows` twice, which is cheaper than shuffling all of them.
    """
    if not _should_use_bloom_filter(keys_df):
        return skew_aware_join(rows, keys_df, [key], "left_anti", typical=typical)
    is_candidate = _bloom_might_contain(keys_df, key)
    false_positives = skew_aware_join(
        rows.where(is_candidate), keys_df, [key], "left_anti", typical=typical
    )
    return rows.where(~is_candidate).unionByName(false_positives)


def _should_use_bloom_filter(keys_df: DataFrame) -> bool:
    """Check that `keys_df` is too large to broadcast but fits the filter. A saturated filter would prune few rows."""
    return not fits_broadcast(keys_df) and keys_df.count() <= CAPACITY


def _bloom_might_contain(keys_df: DataFrame, key: str) -> Column:
    bloom_filter = BloomFilter.of(keys_df, xxhash64(key))

    def check_membership(hashes: pa.Array) -> Columns:
        return {"passed": bloom_filter.might_hold(hashes.to_numpy())}

    return compute_struct(
        keys_df.sparkSession, xxhash64(key), check_membership, "passed boolean"
    ).passed
