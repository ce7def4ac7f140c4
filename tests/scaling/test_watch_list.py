"""Shuffle tests for nearest-neighbour search and the watch list."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from sidewatch.cli import snapshot_queries
from sidewatch.operators import neighbours
from tests.support import make_df, collect_tuples


def test_vectors_are_shuffled_in_sparse_form_with_bounded_replication(
    spark, monkeypatch
):
    captured, build_tiles = [], neighbours._tiles
    monkeypatch.setattr(
        neighbours,
        "_tiles",
        lambda *args: captured.append(build_tiles(*args)) or captured[-1],
    )
    points = np.pad(
        np.random.default_rng(0).normal(size=(1600, 4)), [(0, 0), (0, 60)]
    ).astype(np.float32)
    vectors = make_df(
        spark, "id bigint, vector array<float>", enumerate(points.tolist())
    )
    similarities = points @ points.T
    np.fill_diagonal(similarities, -np.inf)
    nearest = neighbours.find_nearest_neighbours(vectors, 1, probes=40).orderBy("id")
    assert [value for *_, value in collect_tuples(nearest)] == pytest.approx(
        similarities.max(axis=1), rel=1e-5
    )
    copy_count, max_bytes = captured[0].agg(count("*"), F.max(length("filled"))).first()
    assert copy_count <= 1600 * (neighbours.MIN_SHELVES + 1) and max_bytes == 4 * 5


@pytest.mark.usefixtures("as_if_large")
def test_votes_are_aggregated_within_drug_partitions(
    spark, small_snapshot, shuffles, tmp_path
):
    snapshot_queries()["likely_unreported_reactions"](
        spark, small_snapshot
    ).write.parquet(f"{tmp_path}/list")
    assert any("symptoms" in columns for columns in shuffles)
    assert not any(
        {"drug_id", "symptom", "sum", "count"} <= columns for columns in shuffles
    )
