"""As-of (point-in-time) join: look up the latest value of a key at a given time.

Most keys have only a few versions, which are collected into a short array and attached with an equi-join.
For keys with more, the versions and lookup times are unioned into one timeline and forward-filled
in a single pass. Either way, the cost does not grow with the product of a key's lookups and versions, as it
would in a range join.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
)

from sidewatch.operators.joins import find_hot_keys, skew_aware_join
from sidewatch.operators.ranking import top_n_per_group
from sidewatch.operators.running import max_before, with_running_aggregates
from sidewatch.operators.sizing import fits_broadcast
from sidewatch.sources.scratch import materialize

MAX_INLINE_VERSIONS = 16


def join_as_of(
    facts: DataFrame,
    history: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Add `value_col` from the latest `history` row for each fact's key at or before its time, or null if none exists.

    `history` must have at most one row per key and time; a row with a null time is effective from the beginning.
    If `facts` is expensive to compute, pass a cheaper DataFrame with the same keys and times as `moments`.
    """
    moments = (facts if moments is None else moments).select(key_col, time_col)
    get_hot_keys = cache(lambda: find_hot_keys(moments, [key_col], [key_col, time_col]))

    def join_lookup(
        df: DataFrame, table: DataFrame, keys: list[str], how: str = "left"
    ) -> DataFrame:
        return skew_aware_join(
            df,
            table,
            keys,
            how,
            hot_keys=[] if fits_broadcast(table) else get_hot_keys(),
        )

    earliest = top_n_per_group(history, [key_col], [asc(time_col)], MAX_INLINE_VERSIONS)
    inline_versions = earliest.groupBy(key_col).agg(
        sort_array(collect_list(struct(time_col, value_col))).alias("_versions")
    )
    inline_versions = materialize(inline_versions, "versions")
    eligible_versions = F.filter(
        "_versions",
        lambda version: version[time_col].isNull()
        | (version[time_col] <= col(time_col)),
    )
    result = join_lookup(facts, inline_versions, [key_col])
    result = result.withColumn(
        value_col, try_element_at(eligible_versions, lit(-1))[value_col]
    )

    last_inline_time = get("_versions", MAX_INLINE_VERSIONS - 1)[time_col].alias(
        "_inline_until"
    )
    overflow_keys = inline_versions.select(key_col, last_inline_time).dropna()
    if not overflow_keys.isEmpty():
        overflow_lookups = join_lookup(
            moments, overflow_keys, [key_col], "inner"
        ).where(col(time_col) > col("_inline_until"))
        filled = _forward_fill_history(
            overflow_lookups,
            skew_aware_join(history, overflow_keys, [key_col], "left_semi"),
            key_col,
            time_col,
            value_col,
        )
        latest = when(col("_latest").isNull(), col(value_col)).otherwise(
            col("_latest")[value_col]
        )
        result = join_lookup(
            result, materialize(filled, "versions"), [key_col, time_col]
        ).withColumn(value_col, latest)
    return result.select(*facts.columns, value_col)


def _forward_fill_history(
    moments: DataFrame, history: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return each distinct key and time in `moments` with the `_latest` time and value in `history` as of that time."""
    lookups = (
        moments.select(key_col, time_col)
        .distinct()
        .withColumn("_is_question", lit(True))
    )
    versions = history.select(
        key_col,
        time_col,
        lit(False).alias("_is_question"),
        struct(time_col, value_col).alias("_answer"),
    )
    timeline = versions.unionByName(lookups, allowMissingColumns=True)
    latest = max_before(col("_answer"))
    filled = with_running_aggregates(
        timeline, [key_col], [time_col, "_is_question"], _latest=latest
    )
    return filled.where("_is_question").select(key_col, time_col, "_latest")
