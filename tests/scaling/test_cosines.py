"""Tests for exact cosine similarity on short and long vectors."""

from __future__ import annotations

import pytest

from sidewatch.operators.vectors import compute_cosine_similarities
from tests.support import assert_rows_equal, make_df


@pytest.mark.usefixtures("as_if_large")
def test_only_pairs_with_long_vectors_are_shuffled_per_feature(
    spark, shuffles, tmp_path
):
    sizes = {1: 4, 2: 9, 3: 1600, 4: 2500}
    rows = [
        (vector_id, str(i), 1) for vector_id, size in sizes.items() for i in range(size)
    ]
    entries = make_df(spark, "id bigint, feature string, weight bigint", rows)
    pairs = make_df(spark, "id bigint, other bigint", [(1, 2), (3, 1), (3, 4)])
    compute_cosine_similarities(pairs.where("id = 1"), entries).write.parquet(
        f"{tmp_path}/short"
    )
    assert shuffles and not any({"other", "feature"} <= columns for columns in shuffles)
    assert_rows_equal(
        compute_cosine_similarities(pairs, entries),
        [(1, 2, 2 / 3), (3, 1, 2 / 40), (3, 4, 40 / 50)],
    )
