"""Size estimates for broadcasting and partitioning. Only tables whose files are small enough to broadcast are decoded."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

TYPICAL_BYTES = 256 * 2**30
# The broadcast threshold is in compressed bytes. Decoded rows may take this multiple of it: 160 MiB by default.
MAX_EXPANSION = 16
# This many reports take about 100 MB in a sort or aggregation task.
TASK_ROWS = 500_000

# Above this partition count Spark also buffers, and may spill, on the map side.
# Tasks grow by up to the slack factor before more partitions are added.
_UNBUFFERED_PARTITIONS, _TASK_SLACK = 200, 4
_SLOT_BYTES = 8
_MAX_REMEMBERED = 4_096

_plan_size_cache: dict[tuple[int, int], int] = {}


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. For a plain scan, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def decoded_bytes(rows: DataFrame) -> int:
    """Measure the in-memory size of `rows` in one pass: a fixed-width slot per row and value, plus string bytes."""
    return rows.agg(F.sum(row_bytes(rows.schema))).collect()[0][0] or 0


def row_bytes(schema: StructType) -> Column:
    """Return an expression for the per-row size of the columns in `schema`, as summed by `decoded_bytes`."""
    return _value_bytes(
        struct(*["`" + name.replace("`", "``") + "`" for name in schema.names]), schema
    )


def estimate_fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner would broadcast `table`: its estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimated_bytes(table) <= _broadcast_threshold(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` is small enough to broadcast, by both estimated and decoded size.

    The decoded size may be up to `MAX_EXPANSION` times the broadcast threshold. It is measured because a few compressed
    kilobytes can expand to gigabytes of repeated values. Measurements are cached by plan and estimated size.
    """
    return estimate_fits_broadcast(table) and fits_size_limit(
        table, broadcast_budget(table)
    )


def fits_size_limit(table: DataFrame, max_bytes: int) -> bool:
    """Return whether both the estimated and decoded sizes of `table` are within `max_bytes`."""
    if (estimated_size := estimated_bytes(table)) > max_bytes:
        return False
    cache_key = table.semanticHash(), estimated_size
    if (decoded_size := _plan_size_cache.get(cache_key)) is None:
        if len(_plan_size_cache) >= _MAX_REMEMBERED:
            _plan_size_cache.clear()
        decoded_size = _plan_size_cache[cache_key] = decoded_bytes(table)
    return decoded_size <= max_bytes


def broadcast_budget(table: DataFrame, expansion: int = MAX_EXPANSION) -> int:
    """Return the broadcast limit in decoded bytes for the session of `table`; negative if broadcasts are disabled."""
    return expansion * _broadcast_threshold(table)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial shuffle partition count for the session of `rows`."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(*tables: DataFrame) -> int:
    """Count the rows of `tables` and return a shuffle partition count that keeps rows per task bounded."""
    num_tasks = math.ceil(sum(table.count() for table in tables) / TASK_ROWS)
    return max(
        get_shuffle_partitions(tables[0]),
        min(num_tasks, _UNBUFFERED_PARTITIONS),
        math.ceil(num_tasks / _TASK_SLACK),
    )


def sample_files(scan_df: DataFrame, about_bytes: int = TYPICAL_BYTES) -> DataFrame:
    """Sample one or more of a scan's files for statistics. Unlike `DataFrame.sample`, this skips all other files."""
    num_buckets = estimated_bytes(scan_df) // about_bytes
    if num_buckets < 2:
        return scan_df
    file_bucket = pmod(xxhash64("_metadata.file_name"), lit(num_buckets))
    first_row = scan_df.select(file_bucket).first()
    return scan_df.where(file_bucket == first_row[0]) if first_row else scan_df


def _broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        return slot_bytes + zeroifnull(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, element: acc + _value_bytes(element, kind.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    if isinstance(kind, MapType):
        key_bytes = _value_bytes(map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _value_bytes(map_values(value), ArrayType(kind.valueType))
    return slot_bytes
