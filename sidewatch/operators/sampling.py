"""Deterministic random sampling with an exact sample size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from sidewatch.operators.joins import null_safe_join
from sidewatch.operators.ranking import top_n_per_group

_FRACTION_BITS = 53


def stratified_sample(
    df: DataFrame, stratum_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per stratum without replacement, adding `sample_no` and `stratum_rows`.

    Each row gets an exponentially distributed sort key from a hash of its content, and the smallest
    keys are selected, so the result is independent of input order and partitioning. Duplicate rows
    are separate candidates but need not be fully expanded: the j-th smallest of n keys equals the
    previous one plus another exponential variate divided by n - j + 1 (Renyi, 1953).
    """
    row_counts_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    stratum_sizes_df = row_counts_df.groupBy(stratum_col).agg(
        F.sum("_copies").alias("stratum_rows")
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    candidates_df = row_counts_df.withColumn(
        "_content", xxhash64(*df.columns, *map(isnull, df.columns))
    )

    def draw_exponential_spacing(copy_no: Column) -> Column:
        random_bits = shiftrightunsigned(
            xxhash64(lit(seed), "_content", copy_no), 64 - _FRACTION_BITS
        )
        return -log((random_bits + 1) / 2**_FRACTION_BITS) / (
            col("_copies") - copy_no + 1
        )

    def select_smallest_keys(keyed_df: DataFrame) -> DataFrame:
        return top_n_per_group(
            keyed_df, [stratum_col], [col("_wait"), col("_content")], sample_size
        )

    top_candidates_df = select_smallest_keys(
        candidates_df.withColumn("_wait", draw_exponential_spacing(lit(1)))
    )
    max_copies = least("_copies", lit(sample_size)).cast("int")
    exploded_df = top_candidates_df.withColumn(
        "_copy_no", explode(sequence(lit(1), max_copies))
    )
    duplicates_window = Window.partitionBy(*df.columns).orderBy("_copy_no")
    sample_df = select_smallest_keys(
        exploded_df.withColumn(
            "_wait",
            F.sum(draw_exponential_spacing(col("_copy_no"))).over(duplicates_window),
        )
    )
    return null_safe_join(
        sample_df.select(*df.columns, col("rank_no").alias("sample_no")),
        stratum_sizes_df,
        [stratum_col],
    )
