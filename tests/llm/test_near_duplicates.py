"""Test signatures against the published SuperMinHash algorithm and grouping against all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sidewatch.llm import near_duplicates
from sidewatch.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from sidewatch.llm.linking import group_similar
from sidewatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from sidewatch.llm.superminhash import NUM_SLOTS, rows_per_band, compute_signatures
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, collect_tuples


def as_ragged(sets) -> RaggedArray:
    return RaggedArray.of_lists(
        pa.array([sorted(elements) for elements in sets], pa.list_(pa.uint64()))
    )


def find_components_brute_force(sets: list[set], threshold: Fraction) -> list[int]:
    component_ids = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        intersection_size = len(sets[i] & sets[j])
        if intersection_size and intersection_size >= threshold * (
            len(sets[i]) + len(sets[j]) - intersection_size
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def assert_matches_brute_force(
    spark, texts: list[str | None], config: SimilarityConfig
) -> list[int]:
    shingle_size = config.shingle_words
    tokenized_texts = [tuple((text or "").encode().lower().split()) for text in texts]
    shingle_sets = [
        {
            tokens[start : start + shingle_size]
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]
    component_ids = find_components_brute_force(shingle_sets, config.ratio)
    expected = [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_id,
            component_ids.count(component_id),
            doc_id == component_id,
        )
        for doc_id, component_id in enumerate(component_ids)
    ]
    assert_rows_equal(
        group_near_duplicates(documents(spark, enumerate(texts)), config).drop("key"),
        expected,
    )
    return component_ids


def replace_random_words(
    rng: Random, original: list[str], num_replacements: int
) -> list[str]:
    replaced_indices = set(rng.sample(range(len(original)), num_replacements))
    return [
        f"new{rng.randrange(10**6)}" if i in replaced_indices else word
        for i, word in enumerate(original)
    ]


@pytest.fixture
def tile_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of texts per tile for each call to `_link`."""
    sizes, original_link = [], near_duplicates._link

    def link_spy(tiles_df, *args):
        sizes.append(
            [count for _, count in collect_tuples(tiles_df.groupBy("tile").count())]
        )
        return original_link(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    return sizes


def test_early_stopping_matches_full_shuffle_signatures():
    rng = Random(1)
    sets = [
        {rng.getrandbits(64) for _ in range(size)} for size in (1, 2, 0, 30, 150, 2_000)
    ]
    for elements, signature in zip(sets, compute_signatures(as_ragged(sets))):
        min_hashes = [2**64 - 1] * NUM_SLOTS
        for element in elements:
            slots = list(range(NUM_SLOTS))
            draws = mix64(
                np.uint64(element)
                + np.arange(1, NUM_SLOTS + 1, dtype=np.uint64) * GOLDEN_GAMMA
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw >> 32) * (NUM_SLOTS - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                min_hashes[slots[rank]] = min(
                    min_hashes[slots[rank]], rank << 32 | draw % 2**32
                )
        assert signature.tolist() == min_hashes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    rng = Random(2)
    unions = [[rng.getrandbits(64) for _ in range(100)] for _ in range(400)]
    left_signatures, right_signatures = (
        compute_signatures(as_ragged(union[subset] for union in unions))
        for subset in (slice(90), slice(10, 100))
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / NUM_SLOTS


def test_lower_thresholds_use_fewer_rows_per_band():
    assert [rows_per_band(threshold, 1e-5) for threshold in (1, 0.85, 0.8, 0.01)] == [
        NUM_SLOTS,
        7,
        6,
        1,
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(5, 10),
)
def test_tile_grouping_matches_brute_force(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    assert list(
        group_similar(as_ragged(sets), np.arange(len(sets)), threshold)
    ) == find_components_brute_force(sets, threshold)


def test_handles_transitive_matches_threshold_boundary_and_edge_case_texts(spark):
    rng = Random(3)
    chain = [words(rng, 200)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 4))
    unique_words = [f"w{i}" for i in range(102)]
    boundary_cases = [unique_words, unique_words[:87], unique_words[16:]]
    texts = [" ".join(text) for text in boundary_cases + rng.sample(chain, len(chain))]
    texts += [
        *make_edge_case_texts(),
        *make_edge_case_texts(),
        make_edge_case_texts()[-1] + " more",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
    ]
    component_ids = assert_matches_brute_force(spark, texts, SimilarityConfig(3, 0.85))
    assert component_ids[:29] == [0, 0, 2] + [3] * 26


@pytest.mark.usefixtures("as_if_large")
def test_tiling_preserves_matches_among_many_near_threshold_texts(spark, tile_sizes):
    rng = Random(4)
    base_words = words(rng, 100)
    variants = [replace_random_words(rng, base_words, 2) for _ in range(70)]
    texts = [
        " ".join(text)
        for text in variants
        + [replace_random_words(rng, variant, 2) for variant in variants]
    ]
    component_ids = assert_matches_brute_force(
        spark, texts, SimilarityConfig(block_shingles=3_000)
    )
    assert 20 < len(set(component_ids)) <= 70
    assert len(tile_sizes) == 2 and max(map(max, tile_sizes)) < 40


def test_work_stays_linear_with_many_near_duplicates_or_shared_quotes(
    spark, tile_sizes
):
    rng = Random(5)
    base_words = words(rng, 200)
    quote = words(rng, 140)
    texts = [" ".join(replace_random_words(rng, base_words, 1)) for _ in range(200)]
    texts += [" ".join(quote + words(rng, 40)) for _ in range(200)]
    assert (
        len(
            set(
                assert_matches_brute_force(
                    spark, texts, SimilarityConfig(block_shingles=10_000)
                )
            )
        )
        == 201
    )
    assert max(tile_sizes[0]) < 45 and tile_sizes[1] == []


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (" ".join(words(Random(seed), 100)) for seed in (6, 7, 8))
    retained_rows = [
        (2, text_a),
        (2, text_b),
        (None, text_c),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicate_rows = [
        (2, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (5, text_b.upper()),
        (None, text_c),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + retained_rows))
    )
    assert_rows_equal(
        deduplicated_df,
        [(*row, None, None, *CONFLICTING_COLUMNS) for row in retained_rows],
    )


def test_handles_empty_and_single_row_input(spark):
    assert collect_tuples(drop_near_duplicates(documents(spark, []))) == []
    single_row_df = documents(spark, [(1, "alone")]).withColumn(
        "doc_id", col("doc_id").cast("int")
    )
    assert collect_tuples(group_near_duplicates(single_row_df).drop("key")) == [
        (1, 1, 1, 1, True)
    ]
