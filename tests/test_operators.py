"""Test the generic operators against brute-force results and under data skew."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    floor,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from sidewatch.operators import asof, overlap, sizing
from sidewatch.operators.components import connected_components
from sidewatch.operators.itemsets import mine_frequent_itemsets
from sidewatch.operators.joins import skew_aware_join, input_split_id
from sidewatch.operators.neighbours import find_nearest_neighbours
from sidewatch.operators.ranking import salted_sort
from sidewatch.operators.running import (
    max_before,
    min_after,
    assign_quantile_blocks,
    sum_before,
    with_running_aggregates,
)
from sidewatch.operators.sampling import stratified_sample
from sidewatch.operators.sizing import (
    decoded_bytes,
    estimated_bytes,
    fits_broadcast,
    sample_files,
)
from sidewatch.operators.vectors import compute_cosine_similarities, embed
from tests.support import (
    assert_rows_equal,
    parse_utc,
    make_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


def get_max_partition_fraction(df) -> float:
    sizes = Counter(df.select(spark_partition_id()).toArrow().column(0).to_pylist())
    return max(sizes.values()) / sum(sizes.values())


@pytest.mark.parametrize("hot", [7, None])
def test_skew_aware_join_distributes_hot_key_across_partitions(spark, hot):
    facts = spark.range(0, 64_000, 1, 16).select(
        when(col("id") % 2 == 0, hot).otherwise(col("id")).alias("key")
    )
    lookup = spark.range(64_000).select(col("id").alias("key"), lit("x").alias("value"))
    with settings(spark, FIXED_PARTITIONS_CONF):
        assert get_max_partition_fraction(facts.join(lookup, "key", "left")) > 0.5
        assert get_max_partition_fraction(skew_aware_join(facts, lookup, ["key"])) < 0.3


def test_skew_aware_join_broadcasts_only_within_size_limit(spark):
    facts = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_aware_join(facts, spark.range(1000), ["id"])
    )
    assert "Broadcast" not in get_physical_plan(
        skew_aware_join(facts, spark.range(10**8), ["id"], hot_keys=[])
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_skips_broadcast_when_decoded_size_exceeds_limit(
    spark, tmp_path, how
):
    spark.range(4_000).withColumn("note", repeat(lit("x"), 10_000)).write.parquet(
        f"{tmp_path}/table"
    )
    facts = spark.range(10**6)
    lookup = spark.read.parquet(f"{tmp_path}/table")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert "BroadcastHashJoin" in get_physical_plan(facts.join(lookup, "id", how))
        assert fits_broadcast(lookup.select("id"))
        total = skew_aware_join(facts, lookup, ["id"], how).agg(F.sum(F.length("note")))
        assert total.collect()[0][0] == 4_000 * 10_000
        assert "Broadcast" not in get_physical_plan(total)


def test_decoded_bytes_counts_nested_and_null_values(spark):
    schema = "`a.b` string, list array<struct<raw binary, no int>>, pairs map<string, array<int>>"
    df = spark.createDataFrame([("é", [(b"abc", 1), None], {"key": [1, 2]})], schema)
    string_bytes = 8 + 2
    array_bytes = 8 + (24 + 3) + 24
    map_bytes = (8 + 8 + 3) + (8 + 8 + 16)
    assert decoded_bytes(df) == 8 + string_bytes + array_bytes + map_bytes
    assert (
        decoded_bytes(spark.createDataFrame([(None, None, None)], schema))
        == 8 + 8 + 8 + 16
    )
    assert decoded_bytes(df.limit(0)) == 0


def test_fits_broadcast_caches_measurements_and_skips_large_tables(
    spark, tmp_path, monkeypatch
):
    measured_dfs = []
    monkeypatch.setattr(
        sizing, "decoded_bytes", lambda df: measured_dfs.append(df) or 0
    )
    assert not fits_broadcast(spark.range(10**9))
    for write_count in (1, 2):
        spark.range(10).write.mode("append").parquet(f"{tmp_path}/table")
        assert all(
            fits_broadcast(spark.read.parquet(f"{tmp_path}/table")) for _ in range(2)
        )
        assert len(measured_dfs) == write_count


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    facts = make_df(
        spark,
        "key bigint",
        [(key,) for key in [1] * 40 + [None] * 30 + [9] * 20 + [2, 3, 4]],
    ).repartition(5)
    lookup = make_df(
        spark,
        "key bigint, value string",
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (5, "e")],
    )
    assert "_salt" in get_physical_plan(skew_aware_join(facts, lookup, ["key"], how))
    assert_rows_equal(
        skew_aware_join(facts, lookup, ["key"], how),
        collect_tuples(facts.join(lookup, "key", how)),
    )


def test_duplicate_rows_are_salted_by_input_split(spark, tmp_path):
    spark.range(0, 64_000, 1, 64).select(
        lit(7).cast("bigint").alias("id")
    ).write.parquet(f"{tmp_path}/facts")
    facts = spark.read.parquet(f"{tmp_path}/facts")
    with settings(spark, FIXED_PARTITIONS_CONF):
        joined = skew_aware_join(
            facts.withColumn("origin", input_split_id(facts)),
            spark.range(9),
            ["id"],
            origin="origin",
        )
        assert get_max_partition_fraction(joined) < 0.45


def test_sample_files_selects_at_least_one_file(spark, tmp_path):
    spark.range(0, 1000, 1, 2).write.json(f"{tmp_path}/huge")
    assert (
        sample_files(spark.read.json(f"{tmp_path}/huge"), about_bytes=1).count() == 500
    )


def test_sample_files_does_not_read_unsampled_files(spark, tmp_path):
    for file_id in range(40):
        (tmp_path / f"{file_id}.json").write_text(f'{{"no": {file_id}}}')
    scan = spark.read.schema("no int").option("mode", "FAILFAST").json(str(tmp_path))
    assert sample_files(scan) is scan
    sample = sample_files(scan, estimated_bytes(scan) // 4)
    sampled_ids = {file_id for (file_id,) in collect_tuples(sample)}
    assert 4 <= len(sampled_ids) <= 20

    for file_id in set(range(40)) - sampled_ids:
        # Corrupt the unsampled files so the scan fails if it reads any of them.
        (tmp_path / f"{file_id}.json").write_text("{broken")
    assert {row.no for row in sample.select("no").collect()} == sampled_ids


def test_salted_sort_distributes_hot_key_across_partitions(spark):
    df = spark.range(0, 16_000, 1, 16).select(
        when(col("id") % 2 == 1, col("id")).alias("value")
    )
    sorted_df = salted_sort(df, asc_nulls_first("value"))
    assert get_max_partition_fraction(sorted_df) < 0.25
    assert [value for (value,) in collect_tuples(sorted_df)] == [None] * 8000 + list(
        range(1, 16_000, 2)
    )


@pytest.mark.parametrize("by_quantiles", [False, True])
def test_running_aggregates_cross_block_boundaries(spark, by_quantiles):
    rng = Random(1)
    rows = [
        (key, step, rng.choice([None, *range(9)]))
        for key in (1, 2)
        for step in rng.sample(range(200), 40)
    ]
    value = col("value")
    result = with_running_aggregates(
        make_df(spark, "key int, step int, value int", rows),
        ["key"],
        ["step"],
        None if by_quantiles else floor(col("step") / 10),
        total=sum_before(value),
        highest=max_before(value),
        lowest=min_after(value),
    )
    expected = []
    for key, step, row_value in rows:
        preceding = [v for k, s, v in rows if k == key and s < step and v is not None]
        following = [v for k, s, v in rows if k == key and s > step and v is not None]
        expected.append(
            (
                key,
                step,
                row_value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_rows_equal(result, expected)


def test_quantile_blocks_split_hot_key_with_identical_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    changes = spark.range(30_000).select(
        key.alias("key"), lit(parse_utc("2024-01-01")).alias("time"), "id"
    )
    blocks = (
        assign_quantile_blocks(changes, ["key"], ["time", "id"], "block")
        .groupBy("key", "block")
        .count()
    )
    assert blocks.agg(F.max("count")).first()[0] < 5_000


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_for_short_and_long_histories(spark):
    rng = Random(2)
    times = [parse_utc("2024-01-01") + timedelta(hours=7 * step) for step in range(80)]
    lengths = {
        1: 1,
        2: asof.MAX_INLINE_VERSIONS,
        3: asof.MAX_INLINE_VERSIONS + 1,
        4: 60,
    }
    history = [(1, None, -1), (4, None, -4)] + [
        (key, time, rng.choice([None, *range(5)]))
        for key, length in lengths.items()
        for time in sorted(rng.sample(times, length))
    ]
    facts = [(key, time) for key in (*lengths, 4, 5, None) for time in times]

    def get_value_as_of(key, as_of):
        values = [
            value
            for row_key, time, value in history
            if row_key == key and (time is None or time <= as_of)
        ]
        return values[-1] if values else None

    facts_df = make_df(spark, "key int, time timestamp", facts)
    result = asof.join_as_of(
        facts_df,
        make_df(spark, "key int, time timestamp, value int", history),
        "key",
        "time",
        "value",
    )
    assert_rows_equal(result, [(*fact, get_value_as_of(*fact)) for fact in facts])


def test_connected_components_for_chain_star_and_small_graphs(spark):
    expected = [
        set(range(300)),
        set(range(1000, 1400)),
        {-5, 2**62},
        {7000},
        {8000, 8001, 8002},
    ]
    edges = [(node, node + 1) for node in range(299)] + [
        (1200, leaf) for leaf in range(1000, 1400)
    ]
    edges += [
        (-5, 2**62),
        (2**62, -5),
        (7000, 7000),
        (8000, 8001),
        (8001, 8002),
        (8002, 8000),
    ]
    components = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        components[component].add(node)
    assert sorted(components.values(), key=min) == sorted(expected, key=min)
    assert all(component in nodes for component, nodes in components.items())


def make_group_members_df(spark, groups):
    rows = [
        (group_id, item, len(items), group_id % 3 == 0)
        for group_id, items in enumerate(groups)
        for item in items
    ]
    return make_df(
        spark, "group bigint, item bigint, group_size bigint, flag boolean", rows
    )


def find_overlaps_brute_force(groups, min_shared):
    incidence = np.zeros((max(map(max, groups)) + 1, len(groups)), np.float32)
    for group_id, items in enumerate(groups):
        incidence[items, group_id] = 1
    pairs = []
    for item, membership in enumerate(incidence):
        shared_groups = incidence[:, membership > 0]
        shared_counts, flagged_counts = shared_groups.sum(axis=1), shared_groups[
            :, np.flatnonzero(membership) % 3 == 0
        ].sum(axis=1)
        matches = [
            other
            for other in np.flatnonzero(shared_counts >= min_shared).tolist()
            if other > item
        ]
        pairs += [
            (item, other, int(shared_counts[other]), int(flagged_counts[other]))
            for other in matches
        ]
    return pairs


@pytest.mark.parametrize("min_shared", [2, 3])
def test_overlapping_pairs_match_brute_force(spark, monkeypatch, min_shared):
    monkeypatch.setattr(overlap, "TILE_ITEMS", 4)
    rng = Random(min_shared)
    groups = [rng.sample(range(40), rng.choice([1, 2, 2, 3, 5, 25])) for _ in range(50)]
    groups += [rng.sample(range(30, 90), 40) for _ in range(6)]
    assert_rows_equal(
        overlap.find_overlapping_pairs(
            make_group_members_df(spark, groups), min_shared
        ),
        find_overlaps_brute_force(groups, min_shared),
    )


def test_overlap_bounds_materialized_rows_for_many_large_groups(spark, monkeypatch):
    rng = Random(4)
    materialized_dfs = []
    original_materialize = overlap.materialize

    def materialize_spy(df, purpose):
        materialized_dfs.append(original_materialize(df, purpose))
        return materialized_dfs[-1]

    monkeypatch.setattr(overlap, "materialize", materialize_spy)
    groups = [rng.sample(range(10_000), 600) for _ in range(100)]
    expected = find_overlaps_brute_force(groups, 3)
    assert_rows_equal(
        overlap.find_overlapping_pairs(make_group_members_df(spark, groups), 3),
        expected,
    )
    assert sum(df.count() for df in materialized_dfs) < 100 * 600 + len(expected)


def test_overlap_counts_large_groups_without_enumerating_pairs(spark):
    groups = [range(60_000), range(60_000), [5, 6], [6, 7]]
    assert_rows_equal(
        overlap.find_overlapping_pairs(make_group_members_df(spark, groups), 3),
        [(5, 6, 3, 1), (6, 7, 3, 2)],
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(3)
    baskets = [
        (sorted(rng.sample("abcdefgh", rng.randint(1, 7))), rng.randint(1, 4))
        for _ in range(40)
    ]
    support = Counter()
    for items, weight in baskets:
        for size in range(1, len(items) + 1):
            support.update(dict.fromkeys(combinations(items, size), weight))
    expected = [
        (",".join(items), weight, len(items))
        for items, weight in support.items()
        if weight >= 15
    ]
    assert max(size for *_, size in expected) >= 4
    df = make_df(spark, "items array<string>, weight bigint", baskets)
    assert_rows_equal(mine_frequent_itemsets(df, ["weight"], 15), expected)


def test_stratified_sample_ignores_order_and_treats_duplicates_as_separate_rows(spark):
    rows = (
        [("big", None)] * 3000
        + [("big", value) for value in range(6000)]
        + [(None, 1), (None, 1), (None, 2)]
    )
    df = make_df(spark, "stratum string, value int", rows)
    sample = collect_tuples(stratified_sample(df, "stratum", 600))
    assert_rows_equal(
        stratified_sample(
            make_df(spark, df.schema, rows[::-1]).repartition(7), "stratum", 600
        ),
        sample,
    )

    big_stratum = [row for row in sample if row[0] == "big"]
    assert sorted(row[2:] for row in big_stratum) == [
        (rank, 9000) for rank in range(1, 601)
    ]
    non_null_values = [value for _, value, *_ in big_stratum if value is not None]
    assert len(non_null_values) == len(set(non_null_values))
    assert 360 < len(non_null_values) < 440
    assert 2700 < np.mean(non_null_values) < 3300
    assert sorted(value for stratum, value, *_ in sample if stratum is None) == [
        1,
        1,
        2,
    ]
    assert set(collect_tuples(stratified_sample(df, "stratum", 600, seed=1))) != set(
        sample
    )


def test_embedding_preserves_top_features_without_dropping_rare_features(spark):
    entries = [
        (1, "common", 3.0),
        (1, "usual", 2.0),
        (2, "common", 1.0),
        (3, "rare", 0.5),
    ]
    features = make_df(spark, "id bigint, feature string, weight double", entries)
    vectors = dict(collect_tuples(embed(features, dimensions=4)))
    assert vectors[1] == [3, 2, 0, 0] and vectors[2] == [1, 0, 0, 0]
    assert vectors[3][:2] == [0, 0] and np.linalg.norm(vectors[3]) == 0.5
    pairs = make_df(spark, "id bigint, other bigint", [(1, 2), (2, 1), (1, 3)])
    assert_rows_equal(
        compute_cosine_similarities(pairs, features),
        [(1, 2, 3 / 13**0.5), (2, 1, 3 / 13**0.5), (1, 3, 0.0)],
    )


def test_tiled_nearest_neighbour_search_is_exact_when_probing_all_cells(spark):
    points = np.random.default_rng(0).normal(size=(80, 6)).astype(np.float32)
    vectors = make_df(
        spark, "id bigint, vector array<float>", enumerate(points.tolist())
    )
    similarities = points @ points.T
    np.fill_diagonal(similarities, -np.inf)
    expected = {
        (i, j): similarities[i, j]
        for i in range(80)
        for j in np.argsort(-similarities[i])[:3]
    }
    result = collect_tuples(find_nearest_neighbours(vectors, 3, probes=80, tile_rows=9))
    assert len(result) == len(expected)
    assert {(i, j): similarity for i, j, similarity in result} == pytest.approx(
        expected, rel=1e-5
    )
