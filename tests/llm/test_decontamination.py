"""Tests that winnowing finds the same overlaps as a brute-force comparison of every window."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest

from sidewatch.llm.decontamination import drop_contaminated, find_overlap, winnow
from sidewatch.llm.words import NON_ALPHANUMERIC, split_words
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_texts,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df, collect_records, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def find_contamination_brute_force(
    docs: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        item_tokens = tokenize(text)
        for start in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            item_ids_by_ngram.setdefault(
                item_tokens[start : start + window], set()
            ).add(item_id)
    rows = []
    for doc_id, text in docs:
        doc_tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(doc_tokens) - size + 1):
                if item_ids := item_ids_by_ngram.get(doc_tokens[start : start + size]):
                    matched_positions |= set(range(start, start + size))
                    matched_ids |= item_ids - {None}
        rows.append(
            (
                doc_id,
                len(doc_tokens),
                len(matched_positions),
                sorted(matched_positions),
                sorted(matched_ids),
                20 * len(matched_positions) >= max(len(doc_tokens), 1),
            )
        )
    return rows


def assert_matches_brute_force(
    spark, docs: list[tuple], items: list[tuple], window: int = 13, gram: int = 8
) -> None:
    result = collect_records(
        find_overlap(
            documents(spark, docs), make_df(spark, ITEM_SCHEMA, items), window, gram
        ).drop("key")
    )
    for row in result:
        assert all(
            span["end"] < next_span["start"]
            for span, next_span in zip(row["spans"], row["spans"][1:])
        )
        row["spans"] = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
    actual = [tuple(row.values()) for row in result]
    assert sorted(actual, key=repr) == sorted(
        find_contamination_brute_force(docs, items, window), key=repr
    )


def test_fingerprints_cover_every_window_at_expected_density():
    hashes = split_words(
        pa.array([" ".join(words(Random(1), 5000))]), NON_ALPHANUMERIC
    ).hashes
    positions = set(winnow(hashes, 13, 8)[0])
    assert all(positions & set(range(start, start + 6)) for start in range(5000 - 12))
    assert len(positions) / 5000 == pytest.approx(2 / 7, abs=0.02)


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_for_injected_passages_and_edge_cases(spark):
    random = Random(2)
    passages = [words(random, size) for size in (1, 3, 8, 12, 13, 14, 40, 40)]
    items = [(item_id, " ".join(passage)) for item_id, passage in enumerate(passages)]
    items += [
        items[6],
        (10, items[6][1]),
        (None, " ".join(passages[7][:9])),
        (11, None),
        (12, "?!"),
        (13, "語"),
    ]
    docs = list(enumerate(make_edge_case_texts(), start=1000))
    for doc_id in range(150):
        passage = random.choice(passages)[random.choice([0, 0, 1]) :][
            : random.choice([12, 13, 14, 50])
        ]
        padding = [words(random, random.choice([0, 5, 300])) for _ in range(2)]
        docs.append(
            (doc_id, " ".join([*padding[0], ",\n".join(passage).upper(), *padding[1]]))
        )
    docs += [(7, items[4][1]), (None, items[5][1]), (None, "clean")] + [
        (500, items[6][1])
    ] * 40
    assert_matches_brute_force(spark, docs, items)


@pytest.mark.parametrize(("window", "gram"), [(9, 1), (9, 4), (9, 9)])
def test_hash_ties_do_not_drop_matches(spark, window, gram):
    random = Random(gram)
    texts = [
        (i, " ".join(random.choices("ab", [4, 1], k=random.randint(6, 40))))
        for i in range(60)
    ]
    assert_matches_brute_force(spark, texts[6:], texts[:6], window, gram)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_tokens = [f"w{i}" for i in range(13)]
    docs = [
        (size, " ".join(item_tokens + ["x"] * (size - 13))) for size in (259, 260, 261)
    ] + [(None, None)] * 2
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, docs)),
        make_df(spark, ITEM_SCHEMA, [(1, " ".join(item_tokens))]),
    )
    assert_rows_equal(
        clean_df, [(*row, None, None, *CONFLICTING_COLUMNS) for row in docs[2:]]
    )


def test_handles_empty_documents_or_items(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert (
        collect_tuples(
            find_overlap(
                documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "some words")])
            )
        )
        == []
    )
