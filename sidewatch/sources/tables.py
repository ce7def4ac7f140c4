"""Incrementally updated Parquet tables that stay consistent when a batch fails or is retried."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidewatch.sources import files

COMPRESSION = "zstd"

_SWAP_FOLDERS = ("a", "b")
_VERSION_FILE = "_version.json"


def store(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return a DataFrame backed by the written files."""
    output = rows.hint("rebalance", partition_by) if partition_by else rows
    output.write.mode("overwrite").parquet(
        path, partitionBy=partition_by, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def hash_bucket(key: str, buckets: int) -> Column:
    """Return the hash bucket ID of the `key` column, in the range [0, `buckets`)."""
    return pmod(F.hash(key), lit(buckets))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few Python rows, such as fitted coefficients."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by batch ID. Appends are idempotent: a retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    partition_by: str | None = None

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        return store(
            rows, files.join_path(self.path, f"batch_id={batch_id}"), self.partition_by
        )

    def read_batches(self, batch_ids: Iterable[int], schema: StructType) -> DataFrame:
        """Read the given batches without listing any other partitions."""
        folders = [
            files.join_path(self.path, f"batch_id={batch_id}") for batch_id in batch_ids
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .drop("batch_id")
        )

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.spark.read.parquet(self.path).drop("batch_id")


@dataclass(frozen=True)
class SwapTable:
    """A double-buffered table whose next version is computed from its current one.

    Spark cannot overwrite files it is reading, so writes alternate between two folders. A metadata
    file written after the data commits the version and lists the batches it includes; if a job fails
    before the commit, the previous version stays current. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current()[1]["version"] > 0

    def batches(self) -> list[int]:
        """Return the batch IDs included in the current version."""
        return self._current()[1]["batches"]

    def read(self) -> DataFrame:
        """Read the current version. The result stays valid until the table has been replaced twice."""
        slot, metadata = self._current()
        if metadata["version"] == 0:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            files.join_path(self.path, slot)
        )

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Commit `rows` as the new version, recording `batch_id` as included if given."""
        slot, metadata = self._current()
        folder = files.join_path(
            self.path, _SWAP_FOLDERS[1 - _SWAP_FOLDERS.index(slot)]
        )
        rows.write.mode("overwrite").parquet(folder)
        batch_ids = (
            metadata["batches"]
            if batch_id is None
            else [*metadata["batches"], batch_id]
        )
        metadata = {
            "version": metadata["version"] + 1,
            "batches": batch_ids,
            "schema": rows.schema.jsonValue(),
        }
        files.write_metadata(
            self.spark, files.join_path(folder, _VERSION_FILE), metadata
        )

    def _current(self) -> tuple[str, dict]:
        default = {"version": 0, "batches": []}
        commits = [
            files.read_metadata(
                self.spark, files.join_path(self.path, slot, _VERSION_FILE)
            )
            for slot in _SWAP_FOLDERS
        ]
        return max(
            zip(_SWAP_FOLDERS, (commit or default for commit in commits)),
            key=lambda entry: entry[1]["version"],
        )


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-bucketed by `key`, so that an update rewrites only the affected buckets.

    As in `SwapTable`, each bucket alternates between two folders, and a metadata file written after the data records
    each bucket's committed write ID. Concurrent writers are not supported, and `buckets` must not change.
    """

    spark: SparkSession
    path: str
    key: str
    buckets: int = 32

    def bucket(self) -> Column:
        """Return the expression for a row's bucket ID."""
        return hash_bucket(self.key, self.buckets)

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given buckets (default: all). The result stays valid until they have been replaced twice."""
        metadata = self._note()
        if metadata["version"] == 0:
            raise FileNotFoundError(f"No table is stored at {self.path}")
        bucket_ids = range(self.buckets) if buckets is None else buckets
        schema = (
            StructType.fromJson(metadata["schema"])
            .add("_write", "string")
            .add("slot", "integer")
        )
        rows = self.spark.read.schema(schema).parquet(self.path)
        # Filter by write ID, because a bucket that became empty leaves stale files in its partition.
        is_committed = (
            col("_write") == lit(metadata["writes"])[col("slot") % self.buckets]
        )
        is_active_slot = col("slot").isin(
            [metadata["slots"][bucket] for bucket in bucket_ids]
        )
        return rows.where(is_active_slot & is_committed).drop("_write", "slot")

    def replace(
        self,
        rows: DataFrame,
        buckets: Iterable[int] | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Overwrite the given buckets (default: all) with `rows`, which must all belong to those buckets.

        If `gather` is true, rebalance to minimize the file count. Otherwise, each task writes one file per bucket.
        """
        metadata, write_id = self._note(), uuid.uuid4().hex
        inactive_slots = [
            (slot + self.buckets) % (2 * self.buckets) for slot in metadata["slots"]
        ]
        output = rows.withColumns(
            {"_write": lit(write_id), "slot": lit(inactive_slots)[self.bucket()]}
        )
        output = output.hint("rebalance", "slot") if gather else output
        writer = output.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, partitionBy="slot", compression=COMPRESSION)
        for bucket in range(self.buckets) if buckets is None else buckets:
            metadata["slots"][bucket], metadata["writes"][bucket] = (
                inactive_slots[bucket],
                write_id,
            )
        metadata |= {
            "version": metadata["version"] + 1,
            "schema": rows.schema.jsonValue(),
        }
        files.write_metadata(self.spark, self._note_path(metadata["version"]), metadata)

    def _note(self) -> dict:
        default = {
            "version": 0,
            "slots": list(range(self.buckets)),
            "writes": [""] * self.buckets,
        }
        commits = [
            files.read_metadata(self.spark, self._note_path(version)) or default
            for version in (0, 1)
        ]
        return max(commits, key=lambda commit: commit["version"])

    def _note_path(self, version: int) -> str:
        return files.join_path(
            self.path, f"_{_SWAP_FOLDERS[version % 2]}{_VERSION_FILE}"
        )
