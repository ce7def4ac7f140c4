"""Queries that parse a snapshot's uploaded files with the bronze reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sidewatch.sources.bronze import append_uploads, read_bronze_table
from sidewatch.sources.scratch import create_scratch_folder
from sidewatch.sources.snapshot import load_table


def read_events(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the uploaded report files as typed rows, tolerating malformed lines."""
    return _read_uploaded(spark, snapshot, "adverse_events")


def read_patients(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the uploaded patient files as typed rows, tolerating malformed lines and flags of the wrong type."""
    return _read_uploaded(spark, snapshot, "patients")


def read_drugs(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the uploaded drug files as typed rows, tolerating malformed lines and values of the wrong type."""
    return _read_uploaded(spark, snapshot, "drugs")


def _read_uploaded(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    root = create_scratch_folder(spark, "uploads")
    append_uploads(load_table(spark, snapshot, "upload_lines"), root, [name])
    return read_bronze_table(spark, root, name)
