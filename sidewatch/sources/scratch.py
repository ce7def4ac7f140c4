"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sidewatch.sources import files
from sidewatch.sources.tables import store

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders_by_table: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_open_scopes: ContextVar[tuple[set[DataFrame], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    path = files.join_path(
        _get_scratch_root(spark), f"sidewatch-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame backed by the written files.

    This truncates the lineage, survives executor loss, enables downstream column pruning, and
    gives the planner accurate size statistics.
    """
    folder = create_scratch_folder(rows.sparkSession, purpose)
    materialized = store(rows, files.join_path(folder, "rows"), compression=compression)
    _folders_by_table[materialized] = folder
    for scope in _open_scopes.get():
        scope.add(materialized)
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if folder := _folders_by_table.pop(table, None):
            file_system, hadoop_path = files.resolve_hadoop_path(
                table.sparkSession, folder
            )
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit or failure, release every table this thread materialized in the block or decorated function.

    Yields a function that excludes a table from cleanup and returns it. That table lives until the outer scope exits.
    """
    tables: set[DataFrame] = set()

    def retain(table: DataFrame) -> DataFrame:
        tables.remove(table)
        return table

    token = _open_scopes.set((*_open_scopes.get(), tables))
    try:
        yield retain
    finally:
        _open_scopes.reset(token)
        release(*tables)


def checkpoint_preserving_order(rows: DataFrame) -> DataFrame:
    """Lazily checkpoint `rows`. Unlike writing a table and reading it back, this preserves the sort order."""
    spark_context = rows.sparkSession.sparkContext
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(
            create_scratch_folder(rows.sparkSession, "checkpoints")
        )
    return rows.checkpoint(eager=False)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_SETTING} to a folder that all executors of the cluster share"
    )
