"""Test counts against a Python reference, estimates against known distributions, and filtering on synthetic junk."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from sidewatch.llm.outliers import chi_square_quantile, robust_estimates
from sidewatch.llm.quality import COUNT_COLUMNS, assess_quality, drop_low_quality
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    make_df,
    get_physical_plan,
    collect_records,
    collect_tuples,
)


def compute_reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return *counts, len(words) < 50 or 2 * num_repeated_words > len(words)


def test_counts_and_base_rules_match_reference(spark):
    rng = Random(1)
    unique_words = [f"w{i}" for i in range(50)]
    texts = [
        *make_edge_case_texts(),
        "a a a a",
        "x\n\n \n \nx\nx \nx\r\nx",
        "#*$%&|<> " * 60,
    ]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [" ".join(unique_words[:size] + unique_words[:15]) for size in (44, 45)]
    texts += [
        "".join(rng.choices(["a", "B", "é#", " ", " ", "\n", "\t"], k=400))
        for _ in range(30)
    ]
    assessed_df = assess_quality(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *compute_reference_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        assessed_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected
    )
    assert assessed_df.where(
        "kept IS NULL OR base_failed AND kept OR base_failed != (distance IS NULL)"
    ).isEmpty()
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hashpartitioning", get_physical_plan(assessed_df)
    )


def test_chi_square_quantiles_match_published_tables():
    quantiles = [
        chi_square_quantile(*case) for case in [(0.5, 1), (0.975, 3), (0.9999, 6)]
    ]
    assert quantiles == pytest.approx([0.4549, 9.3484, 27.8563], abs=1e-3)


@pytest.mark.usefixtures("as_if_large")
def test_estimates_are_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(2)
    true_params = {
        "tilted": ([1, 5], [[1, 0.8], [0.8, 1]]),
        "flat": ([-3, 0], [[4, 0], [0, 0.25]]),
    }
    rows = [
        (scope, point.tolist())
        for scope, (center, covariance) in true_params.items()
        for point in [
            *rng.multivariate_normal(center, covariance, 4_000),
            *rng.normal([9, -6], 0.5, (2_000, 2)),
        ]
    ]
    points_df = make_df(
        spark,
        "scope string, vector array<double>",
        [*rows, *[("tied", [1.0, 2.0])] * 9],
    ).repartition(5)
    estimates = {
        row["scope"]: row
        for row in collect_records(robust_estimates(points_df, [0.01, 0.01]))
    }
    for scope, (center, covariance) in {
        **true_params,
        "tied": ([1, 2], np.eye(2) * 1e-4),
    }.items():
        assert estimates[scope]["center"] == pytest.approx(center, abs=0.1)
        variance_ratios = np.linalg.eigvals(
            np.reshape(estimates[scope]["precision"], (2, 2)) @ covariance
        )
        assert list(variance_ratios) == pytest.approx([1, 1], abs=0.15)


def test_drops_low_quality_documents_using_per_source_baselines(spark):
    rng = Random(3)

    def generate_tabular_text() -> str:
        return generate_prose(rng).replace(" ", " | ", 60)

    good_rows = [
        (None, generate_prose(rng, rng.choice([60, 200, 3_000])), "aa", source)
        for source in ["news", None] * 40
    ]
    good_rows += [(None, generate_tabular_text(), "aa", "tables") for _ in range(35)]
    good_rows += [
        good_rows[0],
        (1, generate_prose(rng), "aa", "tiny"),
        (2, generate_prose(rng), None, None),
    ]
    junk_texts = [
        generate_tabular_text(),
        generate_prose(rng).upper(),
        generate_prose(rng).replace(" ", "### "),
        generate_prose(rng, 600).replace("a ", "a"),
    ]
    junk_texts[-1] = " ".join(word * 5 for word in junk_texts[-1].split())
    bad_rows = [
        (3, text, "aa", source) for text in junk_texts for source in ("news", "lone")
    ] + [(4, None, None, None)]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, good_rows + bad_rows))
    )
    assert_rows_equal(filtered_df, [(*row, *CONFLICTING_COLUMNS) for row in good_rows])


def test_outlier_threshold_adapts_to_corpus_variance_and_document_length(spark):
    rng = Random(4)

    def generate_prose_with_numbers(num_words: int, num_numbers: int) -> str:
        """Generate synthetic prose followed by random numbers."""
        return " ".join(
            [
                generate_prose(rng, num_words),
                *(str(rng.randrange(10_000, 100_000)) for _ in range(num_numbers)),
            ]
        )

    texts = [
        generate_prose_with_numbers(600, 60),
        generate_prose_with_numbers(60, 1),
        *(generate_prose_with_numbers(600, i % 5) for i in range(60)),
    ]
    assessed_df = assess_quality(documents(spark, enumerate(texts)))
    assert collect_tuples(assessed_df.where("NOT kept").select("doc_id")) == [(0,)]


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    assessed_df = assess_quality(with_conflicting_columns(documents(spark, [])))
    assert (
        [name.lower() for name in assessed_df.columns].count("n_words")
        == assessed_df.columns.count("kept")
        == 1
    )
    assert collect_tuples(assessed_df) == []
