"""Helpers for running vectorized code in Spark tasks on size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidewatch.sources import files
from sidewatch.sources.scratch import create_scratch_folder

Columns = Mapping[str, object]

# Intermediate arrays use a few dozen bytes per byte of text, and are fastest when they fit in the CPU cache.
SLICE_SIZE = 2**19

_ARCHIVE = "sidewatch-modules.zip"


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns that `compute` derives from `input_col`, replacing any of the same name.

    Only `input_col` is serialized to the Python workers.
    """
    result = compute_struct(df.sparkSession, input_col, compute, schema, slice_size)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def compute_struct(
    spark: SparkSession,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `compute` to `input_col` as an Arrow UDF and return the results as a struct column."""
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for bounds in _plan_slices(batch, slice_size):
                yield pa.record_batch(
                    dict(compute(batch[bounds])), arrow_schema
                ).to_struct_array()

    _ship_package(spark)
    return arrow_udf(process_batches, return_type)(input_col)


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `compute` to each slice of `df`. It may return any number of rows."""
    return map_partitions(df, lambda slices: map(compute, slices), schema, slice_size)


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `compute` to each partition of `df`, passing the partition as an iterator of slices."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[bounds]
            for batch in batches
            for bounds in _plan_slices(batch.to_struct_array(), slice_size)
        )
        for columns in compute(slices):
            yield pa.record_batch(dict(columns), arrow_schema)

    _ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def iter_complete_groups(
    slices: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch slices sorted by a numeric `key` so that no group spans batches. Yield each batch with its group offsets."""

    def concat_with_offsets(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.concat_batches(parts)
        return batch, np.append(
            np.unique(batch[key].to_numpy(), return_index=True)[1], len(batch)
        )

    buffered = []
    for part in slices:
        keys = part[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or buffered and buffered[-1][key][0].as_py() != keys[0]:
            yield concat_with_offsets([*buffered, part[:last_group_start]])
            buffered = []
        buffered.append(part[last_group_start:])
    if buffered:
        yield concat_with_offsets(buffered)


def _plan_slices(rows: pa.Array, slice_size: int) -> list[slice]:
    """Return row ranges of about `slice_size` bytes or list elements each. A row is never split."""
    sizes = _estimate_sizes(rows)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_size, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def _estimate_sizes(values: pa.Array) -> np.ndarray:
    base_sizes = np.ones(len(values), np.int64)
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_sizes, values.flatten()), base_sizes)
    if pa.types.is_list(values.type):
        return base_sizes + values.value_lengths().fill_null(0).to_numpy()
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return base_sizes + pc.binary_length(values).fill_null(0).to_numpy()
    return base_sizes


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so they can import it without installing it."""
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(
        spark, files.join_path(create_scratch_folder(spark, "modules"), _ARCHIVE)
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
