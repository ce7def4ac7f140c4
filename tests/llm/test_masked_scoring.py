"""Test the window network's numerical correctness and the trained model's scores on unseen texts."""

from __future__ import annotations

import math
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sidewatch.llm.arrays import RaggedArray
from sidewatch.llm.masked_scoring import (
    TOKEN_SPACE_SIZE,
    TrainingConfig,
    score_documents,
    tokens_to_symbols,
    train_masked_model,
)
from sidewatch.llm.window_network import (
    SymbolTree,
    WindowNetwork,
    sample_masked_examples,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_tuples

TRAINING_CONFIG = TrainingConfig(
    epochs=2, syncs=2, mask_rate=0.5, shard_tokens=8_000, batch_size=64
)
NUM_SYMBOLS = 4096
TREE = SymbolTree.of(1.0 + np.arange(NUM_SYMBOLS) % 7, np.arange(NUM_SYMBOLS) % 5)


def generate_paired_words(rng: Random, num_pairs: int = 100) -> list[str]:
    """Generate synthetic word pairs in which each word determines the other."""
    return [
        f"{side}{pair_id}"
        for pair_id in rng.choices(range(20), k=num_pairs)
        for side in ("left", "right")
    ]


def make_random_network() -> WindowNetwork:
    num_weights = len(WindowNetwork.untrained(TREE).weights)
    return WindowNetwork(TREE, np.random.default_rng(0).normal(0, 0.3, num_weights))


def compute_perplexities(model, *texts: list[str]) -> list[float]:
    return model.score(pa.array([" ".join(text) for text in texts]))[
        "pseudo_perplexity"
    ].to_pylist()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    rows = [(doc_id, " ".join(generate_paired_words(rng))) for doc_id in range(200)]
    return with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, None), (None, "")])
    )


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, TRAINING_CONFIG)


def test_masked_position_probabilities_sum_to_one():
    texts = np.tile([5, 9, 0, 70, 4000], (NUM_SYMBOLS, 1))
    texts[:, 2] = np.arange(NUM_SYMBOLS)
    log_probs = make_random_network().log_probabilities(
        RaggedArray.of_lengths(texts.reshape(-1), np.full(NUM_SYMBOLS, 5))
    )
    assert np.exp(log_probs[2::5]).sum() == pytest.approx(1)


def test_context_window_spans_two_symbols_per_side_within_one_text():
    def score_with_change_at(position: int) -> np.ndarray:
        return make_random_network().log_probabilities(
            RaggedArray.of_lengths(np.where(np.arange(10) == position, 99, 1), [7, 3])
        )

    assert list(
        np.flatnonzero(~np.isclose(score_with_change_at(3), score_with_change_at(-1)))
    ) == [1, 2, 3, 4, 5]
    assert list(
        np.flatnonzero(~np.isclose(score_with_change_at(6), score_with_change_at(-1)))
    ) == [4, 5, 6]


def test_gradient_matches_finite_differences():
    network = make_random_network()
    rng = np.random.default_rng(1)
    texts = RaggedArray.of_lengths(rng.integers(0, 200, 60), np.array([25, 35]))
    gradient = network.gradient(*sample_masked_examples(texts, 1.0, rng))
    for _ in range(5):
        step = rng.normal(0, 1e-6, len(gradient))
        perturbed_networks = (
            WindowNetwork(TREE, network.weights + sign * step) for sign in (1, -1)
        )
        log_prob_plus, log_prob_minus = (
            perturbed.log_probabilities(texts).mean()
            for perturbed in perturbed_networks
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        )


def test_batches_reuse_buffers_without_leaking_state():
    network = make_random_network()
    rng = np.random.default_rng(1)
    texts, longer_texts = (
        RaggedArray.of_lengths(rng.integers(0, NUM_SYMBOLS, size), np.array([size]))
        for size in (600, 900)
    )
    first_log_probs = network.log_probabilities(texts)
    network.gradient(*sample_masked_examples(longer_texts, 1.0, rng))
    tracemalloc.start()
    second_log_probs = network.log_probabilities(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert list(second_log_probs) == list(first_log_probs)
    assert peak_bytes < 300_000


def test_tree_paths_are_cached_and_match_symbol_codes():
    nodes, branches = TREE.paths(np.arange(NUM_SYMBOLS))
    assert list(TREE.width ** np.arange(len(branches)) @ branches) == list(TREE.codes)
    assert TREE.priors[nodes, branches].prod(axis=0).sum() == pytest.approx(1, rel=1e-5)
    assert TREE._ways is TREE._ways


def test_every_position_is_a_target_by_default():
    texts = RaggedArray.of_lengths(np.arange(100), np.full(20, 5))
    _, targets = sample_masked_examples(
        texts, TrainingConfig().mask_rate, np.random.default_rng(0)
    )
    assert sorted(targets) == list(range(100))


def test_token_shares_sum_to_one_per_symbol(model):
    share_totals = np.bincount(
        tokens_to_symbols(np.arange(len(model.log_shares))), np.exp(model.log_shares)
    )
    assert share_totals == pytest.approx(np.ones(len(model.tree.codes)), rel=1e-4)


def test_words_at_min_count_get_distinct_symbols_in_large_vocabulary(spark):
    rng = Random(3)
    words = [f"w{i}" for i in range(10_000)]
    model = train_masked_model(
        documents(
            spark,
            [(doc_id, " ".join(rng.sample(words, len(words)))) for doc_id in range(5)],
        )
    )
    assert (
        len(set(compute_perplexities(model, *(["w1", word, "w2"] for word in words))))
        > 9_000
    )
    assert len(
        set(tokens_to_symbols(model.vocabulary.tokens_of(pa.array(words)).values))
    ) == len(words)


def test_unseen_words_have_lower_perplexity_in_same_language_context(spark):
    rng = Random(4)

    def generate_words(
        language: str, count: int, syllable_counts: list[int]
    ) -> list[str]:
        """Generate synthetic words, each with a number of syllables drawn from `syllable_counts`."""
        return [
            "".join(rng.choices(SYLLABLES[language], k=rng.choice(syllable_counts)))
            for _ in range(count)
        ]

    texts = [
        " ".join(generate_words(language, 200, [2, 8]))
        for language in ["aa", "bb"] * 100
    ]
    model = train_masked_model(documents(spark, enumerate(texts)), TRAINING_CONFIG)
    aa_words = generate_words("aa", 300, [9])
    bb_words = generate_words("bb", 300, [9])
    grouped_perplexity, mixed_perplexity = compute_perplexities(
        model, aa_words + bb_words, rng.sample(aa_words + bb_words, 600)
    )
    assert 1.5 * grouped_perplexity < mixed_perplexity


def test_unseen_fluent_text_beats_unigram_baseline_shuffled_text_and_gibberish(model):
    rng = Random(2)
    fluent_words = generate_paired_words(rng, 500)
    fluent_perplexity, shuffled_perplexity, gibberish_perplexity = compute_perplexities(
        model, fluent_words, rng.sample(fluent_words, 1000), ["never", "seen"] * 9
    )
    assert fluent_perplexity < 2 < 40 < shuffled_perplexity < gibberish_perplexity


def test_model_is_independent_of_partitioning(corpus, model):
    assert train_masked_model(
        corpus.repartition(7), TRAINING_CONFIG
    ).weights == pytest.approx(model.weights, abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(make_edge_case_texts()),
        (9, "left1 right1"),
        (9, "LEFT1\nright1"),
    ]
    result = collect_records(
        score_documents(
            with_conflicting_columns(documents(spark, rows)), model
        ).orderBy("doc_id")
    )
    assert [row["n_tokens"] for row in result] == [
        len((text or "").encode().split()) for _, text in rows
    ]
    assert [
        (row["pseudo_log_likelihood"], row["pseudo_perplexity"]) for row in result[:3]
    ] == [(0, None)] * 3
    for row in result[3:]:
        assert row["pseudo_perplexity"] == pytest.approx(
            math.exp(-row["pseudo_log_likelihood"] / row["n_tokens"])
        )
        assert tuple(row[name] for name in CONFLICTING_COLUMNS) == CONFLICTING_COLUMNS
    assert result[-1]["pseudo_perplexity"] == pytest.approx(
        result[-2]["pseudo_perplexity"]
    )


def test_empty_corpus_yields_uniform_token_distribution(spark):
    empty_model = train_masked_model(documents(spark, []))
    assert compute_perplexities(empty_model, ["any", "words"]) == pytest.approx(
        [TOKEN_SPACE_SIZE], rel=1e-3
    )
    assert collect_tuples(score_documents(documents(spark, []), empty_model)) == []
