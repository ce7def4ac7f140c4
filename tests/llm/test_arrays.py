"""Tests for the shared array utilities."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from sidewatch.llm import bloom
from sidewatch.llm.arrays import RaggedArray, distinct_hashes
from sidewatch.llm.selection import join_selected_rows, anti_join_rows
from sidewatch.llm.tasks import map_slices, iter_complete_groups
from sidewatch.llm.words import NON_ALPHANUMERIC, split_words
from tests.support import assert_rows_equal, make_df, collect_tuples


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00 .\n", max_size=40), min_size=1, max_size=6)
)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    tokens = split_words(
        pa.array(["skipped", *texts], pa.string())[1:], NON_ALPHANUMERIC
    )
    expected = [re.findall("[abé]+", (text or "").replace("A", "a")) for text in texts]
    flat_words = sum(expected, [])
    indices = np.arange(len(tokens.starts))
    assert list(tokens.hashes.lengths) == list(map(len, expected))
    assert tokens.passages(indices, indices).to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, tokens.hashes.values)))
        == len(set(flat_words))
        == len(set(tokens.hashes.values))
    )


def test_long_word_hash_depends_on_chunk_order():
    tokens = split_words(
        pa.array(["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]),
        NON_ALPHANUMERIC,
    )
    assert len(set(tokens.hashes.values)) == 2


def test_ragged_array_preserves_empty_rows():
    ragged = RaggedArray.of_lists(pa.array([None, [1, 2], [], [3, None], []]))
    assert list(ragged.sums(ragged.values)) == [0, 3, 0, 3, 0]
    assert ragged.where(ragged.values > 1).take(
        np.array([3, 0, 1, 1])
    ).to_lists().to_pylist() == [[3], [], [2], [2]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=20).map(sorted), st.integers(1, 6))
def test_groups_are_not_split_across_batches(keys, slice_size):
    batch = pa.record_batch({"key": pa.array(keys, pa.int64())})
    slices = [
        batch[start : start + slice_size] for start in range(0, len(keys), slice_size)
    ]
    groups = [
        list(group)
        for rows, offsets in iter_complete_groups(slices, "key")
        for group in np.split(rows["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_map_slices_limits_slice_size(spark):
    texts_df = make_df(
        spark, "text string", [("x" * 99,)] * 10 + [("y" * 1000,), (None,)]
    ).coalesce(1)
    sizes_df = map_slices(
        texts_df, lambda batch: {"rows": [len(batch)]}, "rows int", slice_size=500
    )
    assert collect_tuples(sizes_df) == [(5,), (5,), (1,), (1,)]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    hashes = spark.range(4000).select(xxhash64("id")).toArrow()[0].to_numpy()
    default_filter = bloom.BloomFilter.of(spark.range(2000), xxhash64("id"))
    assert (
        default_filter.might_hold(hashes[:2000]).all()
        and default_filter.might_hold(hashes[2000:]).mean() < 0.01
    )
    monkeypatch.setattr(bloom, "MAX_WORDS", 4)
    saturated_filter = bloom.BloomFilter.of(spark.range(2000), xxhash64("id"))
    assert (
        len(saturated_filter.words) == 4
        and saturated_filter.might_hold(hashes[:2000]).all()
    )


@pytest.mark.usefixtures("as_if_large")
def test_joins_handle_bloom_filter_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 4)
    keys = [*range(300), *[3, 4, None] * 20]
    df = make_df(spark, "id bigint", [(key,) for key in keys])
    selected_df = spark.range(0, 300, 3)
    assert_rows_equal(
        join_selected_rows(df, selected_df, "id", df),
        [(key,) for key in keys if key in range(0, 300, 3)],
    )
    assert_rows_equal(
        anti_join_rows(df, selected_df, "id", df),
        [(key,) for key in keys if key not in range(0, 300, 3)],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 2, 2**40, 2**63, 2**64 - 2, 2**64 - 1])
        | st.integers(0, 2**64 - 1)
    )
)
def test_distinct_hashes_compares_all_64_bits(values):
    hashes = np.array(values, np.uint64)
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert [list(part) for part in distinct_hashes(hashes)] == [
        list(part) for part in expected
    ]
