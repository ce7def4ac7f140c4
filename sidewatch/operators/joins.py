"""Joins between a large fact table with potentially skewed keys and a dimension table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from sidewatch.operators.sizing import (
    broadcast_budget,
    fits_broadcast,
    estimate_fits_broadcast,
    row_bytes,
    get_shuffle_partitions,
)
from sidewatch.sources.scratch import materialize

SAMPLE_FRACTION = 0.01
HOT_KEY_MIN_ROWS = 5_000
HOT_KEYS_MAX = 1_000

_SALT = "_salt"
_USE = "_use"


def find_hot_keys(facts: DataFrame, *key_lists: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent values for each list of key columns, using one sampled pass over `facts`.

    The result only affects partitioning, never which rows match.
    """
    hashes = explode(array(*[_key_hash(keys) for keys in key_lists])).alias("key")
    counts = facts.sample(SAMPLE_FRACTION, seed=0).select(hashes).groupBy("key").count()
    hot_key_counts = counts.where(
        col("count") >= HOT_KEY_MIN_ROWS * SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return [row.key for row in hot_key_counts.take(HOT_KEYS_MAX * len(key_lists))]


def is_hot_key(keys: Sequence[str], hot_keys: Sequence[int]) -> Column:
    """Check whether a row's `keys` are among those returned by `find_hot_keys`. The result is never null."""
    return _key_hash(keys).isin(list(hot_keys))


def filter_to_frequent_keys(table: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Filter `table` to the most frequent keys in `facts`, keeping as many keys as fit the broadcast budget."""
    # Bucket counts on a log scale in steps of 20%, so there are only a few dozen buckets.
    key_buckets = facts.groupBy(key).agg(floor(log(1.2, count("*"))).alias(_USE))
    matched = materialize(table.join(key_buckets.hint("merge"), key), "used")
    bucket_bytes = dict(
        matched.groupBy(_USE).agg(F.sum(row_bytes(table.schema))).collect()
    )
    buckets = sorted(bucket_bytes, reverse=True)
    budget = broadcast_budget(table)
    selected_buckets = [
        bucket
        for bucket, size in zip(buckets, accumulate(map(bucket_bytes.get, buckets)))
        if size <= budget
    ]
    return matched.where(col(_USE).isin(selected_buckets)).drop(_USE)


def input_split_id(scan: DataFrame) -> Column:
    """Return an id for each row's input file split, falling back to its partition id.

    Spark cannot push filters down past a partition id, whereas file metadata does not block predicate pushdown.
    """
    try:
        metadata = scan.metadataColumn("_metadata")
    except AnalysisException:
        return spark_partition_id()
    return F.hash(metadata.file_path, metadata.file_block_start)


def skew_aware_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    typical: DataFrame | None = None,
    hot_keys: Sequence[int] | None = None,
    origin: str | None = None,
    broadcast: bool | None = None,
    partitions: int = 0,
) -> DataFrame:
    """Join `facts` to `table` without sending all rows of a hot key to one task.

    `table` is broadcast if its measured size allows. Otherwise the fact rows of each hot key, including null,
    are salted across all shuffle partitions and the matching `table` rows are replicated for each salt value.
    The salt comes from the source partition id, which also separates identical rows and
    is stable across task retries. To allow predicate pushdown of later filters, set `origin` to
    the name of a column holding the facts' `input_split_id`, which is then used for the salt instead.

    `how` is left, inner, left_semi or left_anti. The join keys must have the same types on both sides.
    Detecting hot keys takes a pass over `facts`. If that is expensive, pass a cheaper DataFrame with the same keys
    as `typical`, or pass `hot_keys` directly. Set `broadcast` explicitly if the size of `table` is already known.
    If the row count is known, set `partitions` above the session's shuffle partition count to avoid sort spills.
    """
    if fits_broadcast(table) if broadcast is None else broadcast:
        return facts.join(F.broadcast(table), list(keys), how)
    if estimate_fits_broadcast(table):
        # Force a sort-merge join; otherwise the planner would broadcast the table based on its compressed size.
        table = table.hint("merge")
    if hot_keys is None:
        hot_keys = find_hot_keys(facts if typical is None else typical, keys)

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if partitions > get_shuffle_partitions(facts):
            left = left.repartition(partitions, *on)
            right = right.repartition(partitions, *on)
        return left.join(right, on, how)

    if not hot_keys:
        return shuffle_join(facts, table, list(keys))

    num_salts = when(
        is_hot_key(keys, hot_keys), max(partitions, get_shuffle_partitions(facts))
    ).otherwise(1)
    salted_facts = facts.withColumn(
        _SALT, pmod(col(origin) if origin else spark_partition_id(), num_salts)
    )
    replicated_table = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return shuffle_join(salted_facts, replicated_table, [*keys, _SALT]).drop(_SALT)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Intended for inputs with few rows per key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(",".join(keys)), *keys)
