"""Approximate nearest neighbour search by dot product, using an inverted file (IVF) index.

About sqrt(n) vectors are sampled as pivots. Each vector is indexed in the cell of its nearest
pivot and probes the cells of its few nearest pivots. Cells are searched exhaustively with matrix products
over tiles of bounded size, and each tile emits only its top matches.

Nearby cells are grouped, and the `shelf` column identifies the group. Each query vector is shuffled in
sparse form, once per cell group that it probes rather than once per cell.

The functions that run on executors are closures that depend only on numpy and pandas, so the executors do
not need this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    pandas_udf,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from sidewatch.functions.literals import collection_literal
from sidewatch.functions.measures import sum_if
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.schemas import BIGINT, DOUBLE, build_schema
from sidewatch.sources.scratch import materialize
from sidewatch.sources.tables import create_small_dataframe

MATCH = build_schema(id=BIGINT, other=BIGINT, closeness=DOUBLE)

MAX_CELLS = 16_384
MIN_PROBES = 8
MIN_SHELVES = 16
TILE_ROWS = 2**17
TILE_BYTES = 2**25
PRODUCT_ROWS = 2_048


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int,
    candidate_filter: Column | None = None,
    probes: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find up to `count` neighbours for each bigint `id` and `vector`, as rows of an `other` id and its `closeness`.

    Only rows matching `candidate_filter` can be returned as neighbours. `vectors` is scanned several times.
    `probes` is the number of cells searched per vector; by default it grows as the square root of the cell count.
    """
    vectors = vectors.select(
        "id",
        "vector",
        (lit(True) if candidate_filter is None else candidate_filter).alias("findable"),
    )
    pivots = _sample_pivots(vectors.where("findable"))
    if not len(pivots):
        return create_small_dataframe(vectors.sparkSession, [], MATCH)
    probes = probes or max(MIN_PROBES, math.ceil(math.sqrt(len(pivots))))
    assignments = vectors.select(
        "id", "findable", _assign_cells(vectors, pivots, probes).alias("route")
    )
    routed = materialize(
        assignments.select("id", "findable", "route.*"), "cells", compression="zstd"
    )
    cell_groups = _group_cells(
        pivots, max(MIN_SHELVES, 2 * len(pivots) ** 2 // tile_rows)
    )
    matches = (
        _tiles(routed, cell_groups, tile_rows)
        .groupBy("shelf", "asker_tile", "member_tile")
        .applyInPandas(_make_tile_search(count, pivots.shape[1]), MATCH)
    )
    return top_n_per_group(
        matches, ["id"], [desc("closeness"), asc("other")], count
    ).drop("rank_no")


def _make_tile_search(
    count: int, dimensions: int
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build a function that finds the top `count` matches for each query in a tile, within the cells it probes."""
    entry_dtype = _sparse_entry_dtype(dimensions)
    batch_size = PRODUCT_ROWS

    def to_dense(sparse_rows: np.ndarray) -> np.ndarray:
        entries = np.frombuffer(b"".join(sparse_rows), entry_dtype)
        matrix = np.zeros((len(sparse_rows), dimensions), np.float32)
        entry_counts = (
            np.fromiter(map(len, sparse_rows), np.int64) // entry_dtype.itemsize
        )
        matrix[np.arange(len(sparse_rows)).repeat(entry_counts), entries["slot"]] = (
            entries["value"]
        )
        return matrix

    def split_batches(rows: np.ndarray) -> list[np.ndarray]:
        return [
            rows[start : start + batch_size]
            for start in range(0, len(rows), batch_size)
        ]

    def search_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id")
        ids, sparse_rows, is_query, cells = (
            tile[name].to_numpy() for name in ("id", "filled", "asks", "cells")
        )
        row_indices = np.arange(len(tile)).repeat(
            np.fromiter(map(len, cells), np.int64)
        )
        top_ids = np.zeros((len(tile), count), np.int64)
        top_scores = np.full((len(tile), count), -np.inf, np.float32)

        def update_top_matches(
            queries: np.ndarray, candidates: np.ndarray, matrix: np.ndarray
        ) -> None:
            scores = to_dense(sparse_rows[queries]) @ matrix.T
            # Keep one extra match, since a vector matches itself in its own cell.
            k = min(count + 1, len(candidates))
            top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
            match_ids, scores = ids[candidates][top_indices], np.take_along_axis(
                scores, top_indices, axis=1
            )
            scores[match_ids == ids[queries, None]] = -np.inf
            match_ids, scores = np.hstack([top_ids[queries], match_ids]), np.hstack(
                [top_scores[queries], scores]
            )
            order = np.lexsort((match_ids, -scores))[:, :count]
            top_ids[queries], top_scores[queries] = (
                np.take_along_axis(arr, order, axis=1) for arr in (match_ids, scores)
            )

        for positions in (
            pd.Series(row_indices).groupby(np.concatenate(cells)).indices.values()
        ):
            cell_rows = row_indices[positions]
            for candidates in split_batches(cell_rows[~is_query[cell_rows]]):
                matrix = to_dense(sparse_rows[candidates])
                for queries in split_batches(cell_rows[is_query[cell_rows]]):
                    update_top_matches(queries, candidates, matrix)
        matched = np.nonzero(top_scores != -np.inf)
        return pd.DataFrame(
            {
                "id": ids[matched[0]],
                "other": top_ids[matched],
                "closeness": top_scores[matched].astype(float),
            }
        )

    return search_tile


def _sample_pivots(vectors: DataFrame) -> np.ndarray:
    """Sample pivots deterministically by id hash. Dense regions get more, and therefore smaller, cells."""
    num_vectors = vectors.count()
    if num_vectors == 0:
        return np.empty(0)
    num_cells = min(math.ceil(math.sqrt(num_vectors)), MAX_CELLS)
    sampled = vectors.where(pmod(xxhash64("id"), lit(num_vectors)) < 2 * num_cells + 32)
    return np.array(
        [row.vector for row in sampled.orderBy(xxhash64("id")).take(num_cells)],
        dtype=np.float32,
    )


def _sparse_entry_dtype(dimensions: int) -> np.dtype:
    return np.dtype([("slot", np.min_scalar_type(dimensions)), ("value", np.float32)])


def _assign_cells(vectors: DataFrame, pivots: np.ndarray, probes: int) -> Column:
    """Return a struct of each vector's nearest `cells`, nearest first, and its packed non-zero entries (`filled`)."""
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    entry_dtype = _sparse_entry_dtype(pivots.shape[1])

    @pandas_udf("cells array<int>, filled binary")
    def assign_batch(batch: pd.Series) -> pd.DataFrame:
        matrix = np.stack(batch)
        chunks = np.array_split(matrix, 1 + len(matrix) // 512)
        cells = [
            np.argsort(-chunk @ broadcast_pivots.value.T, kind="stable")[
                :, :probes
            ].copy()
            for chunk in chunks
        ]
        row_indices, col_indices = np.nonzero(matrix)
        entries = np.empty(len(col_indices), entry_dtype)
        entries["slot"], entries["value"] = (
            col_indices,
            matrix[row_indices, col_indices],
        )
        sparse_rows = [
            row.tobytes()
            for row in np.split(
                entries, np.searchsorted(row_indices, np.arange(1, len(matrix)))
            )
        ]
        return pd.DataFrame(
            {
                "cells": list(np.concatenate(cells).astype(np.int32)),
                "filled": sparse_rows,
            }
        )

    return assign_batch("vector")


def _group_cells(pivots: np.ndarray, count: int) -> list[int]:
    """Assign each cell a group id by repeatedly bisecting the largest group of pivots along its principal axis."""
    groups = [np.arange(len(pivots))]
    while len(groups) < min(count, len(pivots)):
        cells = groups.pop(0)
        centred = pivots[cells] - pivots[cells].mean(axis=0)
        projections = centred @ centred[0]
        for _ in range(8):
            projections = centred @ (
                projections / (np.abs(projections).max() or 1) @ centred
            )
        groups += np.array_split(cells[np.argsort(projections, kind="stable")], 2)
    group_ids = np.empty(len(pivots), np.int64)
    for group_id, cells in enumerate(groups):
        group_ids[cells] = group_id
    return group_ids.tolist()


def _tiles(routed: DataFrame, shelves: list[int], tile_rows: int) -> DataFrame:
    """Split each cell group into query and candidate tiles, replicating rows to form each such tile pair once."""
    queries = routed.select("id", "filled", "cells", lit(True).alias("asks"))
    candidates = routed.where("findable").select(
        "id", "filled", F.slice("cells", 1, 1), lit(False)
    )
    cell_to_group = collection_literal(shelves, "array<int>")
    df = (
        queries.union(candidates)
        .withColumn(
            "shelf",
            explode(
                array_distinct(transform("cells", lambda cell: cell_to_group[cell]))
            ),
        )
        .withColumn(
            "cells", F.filter("cells", lambda cell: cell_to_group[cell] == col("shelf"))
        )
    )

    roles = {"asker": col("asks"), "member": ~col("asks")}
    row_size = greatest(octet_length("filled"), lit(TILE_BYTES // tile_rows))
    tile_count_exprs = [
        (floor(sum_if(has_role, row_size) / TILE_BYTES) + 1)
        for has_role in roles.values()
    ]
    tile_counts_df = (
        df.groupBy("shelf")
        .agg(*tile_count_exprs)
        .toDF("shelf", "asker_tiles", "member_tiles")
    )
    # Safe to collect: there are at most MAX_CELLS cell groups.
    tile_counts = tile_counts_df.collect()
    df = df.join(
        broadcast(
            create_small_dataframe(df.sparkSession, tile_counts, tile_counts_df.schema)
        ),
        "shelf",
    )
    for role, has_role in roles.items():
        num_tiles = col(f"{role}_tiles")
        assigned_tile = array(pmod(F.hash("id"), num_tiles))
        all_tiles = sequence(lit(0), num_tiles - 1)
        df = df.withColumn(
            f"{role}_tile", explode(when(has_role, assigned_tile).otherwise(all_tiles))
        ).drop(f"{role}_tiles")
    num_partitions = sum(row.asker_tiles * row.member_tiles for row in tile_counts)
    return df.repartition(num_partitions, "shelf", "asker_tile", "member_tile")
