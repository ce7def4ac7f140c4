"""Level-wise (Apriori) frequent itemset mining (Agrawal and Srikant, 1994)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    md5,
    sequence,
    sort_array,
    to_json,
    try_element_at,
)

from sidewatch.operators.joins import skew_aware_join
from sidewatch.sources.scratch import materialize, release

SEPARATOR = ","


def mine_frequent_itemsets(
    baskets: DataFrame, weight_cols: Sequence[str], min_weight: int
) -> DataFrame:
    """Return every `itemset`, with its `set_size`, whose sum of the first of `weight_cols` is at least `min_weight`.

    `baskets` must contain the weight columns and `items`, a sorted array of distinct strings without commas;
    it is scanned several times. An itemset is a comma-separated string of items. All weight columns are summed.

    Infrequent items are pruned from the baskets, and only frequent itemsets are extended, with each level
    materialized in turn. Unlike with per-item prefix trees (FP-growth), nothing that grows with the data is
    held in memory.
    """
    weight_sums = [F.sum(weight_col).alias(weight_col) for weight_col in weight_cols]

    def find_frequent(candidates: DataFrame, size: int) -> DataFrame:
        frequent = (
            candidates.groupBy("itemset")
            .agg(*weight_sums)
            .where(col(weight_cols[0]) >= min_weight)
        )
        return materialize(frequent.withColumn("set_size", lit(size)), "itemsets")

    distinct_baskets = baskets.groupBy("items").agg(*weight_sums)
    singletons = distinct_baskets.select(
        md5(to_json("items")).alias("basket"), "*"
    ).withColumn("itemset", explode("items"))
    levels = [find_frequent(singletons, 1)]
    frequent_items = skew_aware_join(
        singletons.drop("items"), levels[0].select("itemset"), ["itemset"], "left_semi"
    )
    pruned = frequent_items.groupBy("basket", *weight_cols).agg(
        sort_array(collect_list("itemset")).alias("items")
    )
    pruned = materialize(
        pruned.where(F.size("items") > 1).groupBy("items").agg(*weight_sums), "baskets"
    )

    materialized = pruned
    candidates = _extend_itemsets(
        _extend_itemsets(
            pruned.withColumns({"itemset": lit(None).cast("string"), "_used": lit(0)})
        )
    )
    while not (level := find_frequent(candidates, len(levels) + 1)).isEmpty():
        levels.append(level)
        extendable = candidates.where(col("_used") < F.size("items"))
        prefixes = materialize(
            skew_aware_join(
                extendable, level.select("itemset"), ["itemset"], "left_semi"
            ),
            "baskets",
        )
        release(materialized)
        materialized, candidates = prefixes, _extend_itemsets(prefixes)
    return reduce(DataFrame.unionByName, levels)


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset by one item, emitting a row for every item after its last one in the basket."""
    position = col("_used")
    basket_size = F.size("items")
    return (
        prefixes.where(position < basket_size)
        .withColumn("_used", explode(sequence(position + 1, basket_size)))
        .withColumn(
            "itemset",
            concat_ws(SEPARATOR, "itemset", try_element_at("items", position)),
        )
    )
