"""Test joins and anti-joins against key lists that fit within or exceed the filter capacity."""

from __future__ import annotations

import pytest

from sidewatch.llm import selection
from sidewatch.sources.scratch import materialize
from tests.support import assert_rows_equal, make_df, get_physical_plan

SKEWED_ROWS = [
    (key, i) for i, key in enumerate([*range(60), *[3] * 30, *[4] * 30, None])
]
LOOKUP_KEYS = range(0, 90, 3)


@pytest.mark.parametrize(
    "capacity",
    [len(LOOKUP_KEYS), len(LOOKUP_KEYS) - 1],
    ids=["filtered", "too long to filter"],
)
def test_join_and_anti_join_return_complementary_rows(
    spark, as_if_large, monkeypatch, capacity
):
    monkeypatch.setattr(selection, "CAPACITY", capacity)
    source_df = make_df(spark, "key bigint, no bigint", SKEWED_ROWS)
    keys_df = materialize(
        make_df(spark, "key bigint", [(key,) for key in LOOKUP_KEYS]), "test"
    )
    matched_df = selection.join_selected_rows(source_df, keys_df, "key", source_df)
    unmatched_df = selection.anti_join_rows(source_df, keys_df, "key", source_df)
    assert ("Union" in get_physical_plan(unmatched_df)) == (
        capacity >= len(LOOKUP_KEYS)
    )
    assert_rows_equal(matched_df, [row for row in SKEWED_ROWS if row[0] in LOOKUP_KEYS])
    assert_rows_equal(
        unmatched_df, [row for row in SKEWED_ROWS if row[0] not in LOOKUP_KEYS]
    )
