"""Find item pairs that share several groups without enumerating every pair in every group.

This is an exact, size-aware overlap join (Deng, Tao and Li, 2018). Given an overlap threshold t, each item uses the
cheaper of two strategies:

- An item in a few large groups emits every t-combination of its groups as a join key. Items with a common key match.
- Any other item counts co-occurrences per group, with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).
  Two items that share t groups must share one outside the t - 1 largest of either. Those suffix groups are skipped
  in candidate generation and checked afterwards. The threshold is applied before anything is materialized.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.sizing import get_shuffle_partitions
from sidewatch.sources.scratch import materialize

TILE_ITEMS = 256
# Items with more group combinations than this fall back to co-occurrence counting, which gives the same pairs.
MAX_CHOICES = 1_000


def find_overlapping_pairs(members_df: DataFrame, min_shared: int) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that share at least `min_shared` groups, which must be 2 or more.

    `members_df` has one row per `group` and `item`, with the `group_size` and the group's boolean
    `flag`; it is read several times. The result counts the `shared` groups and how many of them are `flagged`.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2, or every pair in every group would qualify"
        )
    # The size is the first struct field so that groups sort from smallest to largest.
    group_struct = struct("group_size", "group", "flag").alias("place")
    members_df = members_df.where(col("group_size") > 1).select("item", group_struct)

    group_count = count("*").cast("double")
    combination_count = math.prod(
        group_count - i for i in range(min_shared)
    ) / math.factorial(min_shared)
    is_keyed = (combination_count <= MAX_CHOICES) & (
        combination_count * group_count <= F.sum("place.group_size")
    )
    strategy_df = members_df.groupBy("item").agg(
        group_count.alias("groups"), is_keyed.alias("is_keyed")
    )
    strategy_df = materialize(
        strategy_df.where(col("groups") >= min_shared).drop("groups"), "overlap"
    )
    members_df = materialize(
        skew_aware_join(members_df, strategy_df, ["item"], "inner"), "overlap"
    )
    return _pairs_by_keys(members_df.where("is_keyed"), min_shared).unionByName(
        _pairs_by_counting(members_df, min_shared)
    )


def _pairs_by_keys(members_df: DataFrame, min_shared: int) -> DataFrame:
    """Self-join on group combinations, emitting each pair once, under the key of its first shared groups."""
    keyed_df = members_df.groupBy("item").agg(
        sort_array(collect_list("place")).alias("places"), lit(-1).alias("last")
    )
    combination_cols = [f"chosen_{i}" for i in range(min_shared)]
    for i, name in enumerate(combination_cols):
        next_indices = sequence(col("last") + 1, size("places") - min_shared + i)
        keyed_df = keyed_df.withColumn("last", explode(next_indices)).withColumn(
            name, col("places")[col("last")]
        )
    keyed_df = keyed_df.select("item", "places", array(*combination_cols).alias("key"))
    key_counts_df = (
        keyed_df.groupBy("key").agg(count("*").alias("size")).where("size > 1")
    )
    keyed_df = skew_aware_join(
        keyed_df, materialize(key_counts_df, "overlap"), ["key"], "inner"
    )

    shared_groups = array_intersect("places_a", "places_b")
    return (
        _tiled_join(keyed_df, keyed_df)
        .where(
            (col("item_a") < col("item_b"))
            & (F.slice(shared_groups, 1, min_shared) == col("key"))
        )
        .select(
            "item_a",
            "item_b",
            size(shared_groups).cast("bigint").alias("shared"),
            size(F.filter(shared_groups, lambda group: group.flag))
            .cast("bigint")
            .alias("flagged"),
        )
    )


def _pairs_by_counting(members_df: DataFrame, min_shared: int) -> DataFrame:
    """Find the pairs with at least one non-keyed item by counting co-occurrences with prefix filtering."""
    largest_groups_df = top_n_per_group(
        members_df, ["item"], [desc("place")], min_shared - 1
    )
    suffixes_df = largest_groups_df.groupBy("item").agg(
        sort_array(collect_list("place")).alias("withheld")
    )
    suffixes_df = materialize(suffixes_df, "overlap")
    prefixes_df = skew_aware_join(members_df, suffixes_df, ["item"], "inner").where(
        col("place") < col("withheld")[0]
    )
    prefixes_df = prefixes_df.select(
        "item",
        "is_keyed",
        col("place").alias("key"),
        col("place.group_size").alias("size"),
    )
    candidates_df = (
        _tiled_join(prefixes_df.where("NOT is_keyed"), prefixes_df)
        .where(col("is_keyed_b") | (col("item_a") < col("item_b")))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("shared"), count_if("key.flag").alias("flagged"))
    )
    for side in ("a", "b"):
        item_col = f"item_{side}"
        skew_reference_df = members_df.withColumnRenamed("item", item_col)
        candidates_df = skew_aware_join(
            candidates_df,
            suffixes_df.toDF(item_col, f"withheld_{side}"),
            [item_col],
            "inner",
            typical=skew_reference_df,
        )

    # Any shared group not counted in the prefixes is in the suffix of the item whose prefix ends first.
    a_prefix_ends_first = col("withheld_a")[0] <= col("withheld_b")[0]
    candidates_df = candidates_df.select(
        least("item_a", "item_b").alias("item_a"),
        greatest("item_a", "item_b").alias("item_b"),
        "shared",
        "flagged",
        when(a_prefix_ends_first, col("item_b")).otherwise(col("item_a")).alias("item"),
        explode(
            when(a_prefix_ends_first, col("withheld_a")).otherwise(col("withheld_b"))
        ).alias("place"),
    )
    is_matched = col("is_keyed").isNotNull()
    return (
        candidates_df.join(members_df, ["item", "place"], "left")
        .groupBy("item_a", "item_b")
        .agg(
            (F.max("shared") + count_if(is_matched)).alias("shared"),
            (F.max("flagged") + count_if(is_matched & col("place.flag"))).alias(
                "flagged"
            ),
        )
        .where(col("shared") >= min_shared)
    )


def _tiled_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join on `key`, suffixing columns with a and b. Keys with a large `size` are salted to span several tasks."""
    num_tiles = ceil(col("size") / TILE_ITEMS)

    def prepare_side(df: DataFrame, suffix: str, tile: Column) -> DataFrame:
        suffixed_cols = [
            col(name).alias(f"{name}_{suffix}")
            for name in df.columns
            if name not in ("key", "size")
        ]
        # The join output is far larger than its input, so AQE must not coalesce the small input partitions.
        tiled_df = df.select("key", *suffixed_cols, tile.alias("tile"))
        return tiled_df.repartition(get_shuffle_partitions(df), "key", "tile").hint(
            "merge"
        )

    replicated_df = prepare_side(left_df, "a", explode(sequence(lit(0), num_tiles - 1)))
    return replicated_df.join(
        prepare_side(right_df, "b", pmod(xxhash64("item"), num_tiles)), ["key", "tile"]
    )
