"""Test character models against the Kneser-Ney formula and language identification on unseen texts."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last

from sidewatch.llm import language
from sidewatch.llm.kneser_ney import (
    ALPHABET_SIZE,
    CharacterModel,
    extract_char_ngrams,
    estimate_discount,
)
from sidewatch.llm.language import (
    drop_unidentified,
    identify_language,
    train_identifier,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, collect_records, collect_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    rows = [
        (doc_id, generate_prose(rng, 60, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 40)
    ]
    rows += [
        (None, generate_prose(rng, 60, "cc"), None),
        (None, None, "dd"),
        (None, "123", "ee"),
        *[rows[0]] * 50,
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled)


def compute_reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = compute_reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    discount = estimate_discount(np.array(list(counts.values())))
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = "  " + " ".join(words(Random(2), 200, "bb"))
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = CharacterModel.fit(
        pa.array(counts.keys(), pa.string()), np.array(list(counts.values())), 3
    )
    known_chars = sorted(set(text))
    for context in ("sc", " ü", "xe", "xx"):
        ngrams = [context + char for char in [*known_chars, "語"]]
        (bits,) = CharacterModel.costs(
            [model], np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
        )
        assert list(bits) == pytest.approx(
            [
                -math.log2(compute_reference_probability(counts, ngram))
                for ngram in ngrams
            ],
            abs=1e-5,
        )
        assert np.exp2(-bits) @ (
            [1] * len(known_chars) + [ALPHABET_SIZE - len(known_chars)]
        ) == pytest.approx(1)


def test_ngrams_ignore_case_and_punctuation_and_respect_text_boundaries():
    ngrams, ngram_indices = extract_char_ngrams(
        pa.array(["¡ÉA, 1 b", None, "42", "c"]), 2
    )
    decoded = [
        ["".join(map(chr, ngrams[i])) for i in ngram_indices[text_index]]
        for text_index in range(4)
    ]
    assert decoded == [[" é", "éa", "a ", " b", "b "], [], [], [" c", "c "]]


def test_identifies_known_languages_and_rejects_unknown_ones(spark, identifier):
    rng = Random(3)
    rows = [
        (None, generate_prose(rng, size, lang), lang)
        for lang in ("aa", "bb", "cc")
        for size in (10, 50, 400) * 10
    ]
    rows += [(None, "xq wjy qqfg " * 20, "noise")]
    assert identifier.languages == ["aa", "bb"]
    for row in collect_records(identify_language(documents(spark, rows), identifier)):
        assert row["rejected"] == (row["lang"] not in identifier.languages)
        assert row["rejected"] or row["lang_pred"] == row["lang"] and row["score"] > 0.9


def test_prediction_uses_full_text_not_just_prefix(identifier):
    text = generate_prose(Random(4), 2_000, "bb") + generate_prose(
        Random(4), 30_000, "aa"
    )
    assert identifier.identify(pa.array([text]))["lang_pred"].to_pylist() == ["aa"]


def test_confidence_is_low_for_indistinguishable_languages(spark):
    rng = Random(5)
    ambiguous_identifier = train_identifier(
        documents(
            spark,
            [
                (doc_id, generate_prose(rng, 40), "xy"[doc_id % 2])
                for doc_id in range(300)
            ],
        )
    )
    predictions = ambiguous_identifier.identify(
        pa.array([generate_prose(rng, 40) for _ in range(300)])
    )
    assert predictions["score"].mean() < 0.6 and not predictions["rejected"].any()


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, identifier
):
    single_partition, multi_partition = (
        train_identifier(labelled.repartition(num_partitions), training_bytes=3_000)
        for num_partitions in (1, 7)
    )
    for model, repartitioned_model, full_model in zip(
        single_partition.models, multi_partition.models, identifier.models, strict=True
    ):
        assert (
            0
            < len(model.grams[-1].hashes)
            < min(2_100, len(full_model.grams[-1].hashes))
        )
        assert np.array_equal(
            model.grams[-1].numbers, repartitioned_model.grams[-1].numbers
        )


def test_handles_edge_case_rows(spark, identifier):
    rows = [*enumerate(make_edge_case_texts()), *[(None, "kaki mona", "bb")] * 2]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result = collect_records(
        identify_language(docs_df, identifier).orderBy(asc_nulls_last("doc_id"))
    )
    assert [
        (row["lang_pred"], row["score"], row["rejected"]) for row in result[:4]
    ] == [("und", 0.0, True)] * 4
    assert all(
        row["lang_pred"] in ("aa", "bb") and 0 <= row["score"] <= 1
        for row in result[4:]
    )
    assert_rows_equal(
        drop_unidentified(docs_df, identifier),
        [(*(*row, None, None)[:4], *CONFLICTING_COLUMNS) for row in rows[-3:]],
    )


def test_training_with_zero_one_or_too_many_languages(spark, labelled, monkeypatch):
    empty_identifier = train_identifier(documents(spark, []))
    undetermined_df = identify_language(
        documents(spark, [(1, "kaki"), (2, None)]), empty_identifier
    )
    assert_rows_equal(
        undetermined_df.select("doc_id", "lang_pred", "rejected"),
        [(1, "und", False), (2, "und", True)],
    )
    monolingual_identifier = train_identifier(documents(spark, [(1, "a", "aa")]))
    assert collect_tuples(
        identify_language(documents(spark, [(1, "да")]), monolingual_identifier).select(
            "lang_pred", "score"
        )
    ) == [("aa", 1.0)]
    assert (
        collect_tuples(identify_language(documents(spark, []), monolingual_identifier))
        == []
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 values"):
        train_identifier(labelled)
