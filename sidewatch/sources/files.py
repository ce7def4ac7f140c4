"""Helpers for paths and small metadata files on any file system Spark is configured for."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join `parts` onto `base_path` with forward slashes."""
    return "/".join([base_path.rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a small file at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write `metadata` as JSON. Spark's readers skip the file if its name starts with an underscore."""
    write_bytes(spark, path, json.dumps(metadata).encode())


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON metadata at `path`. Return None if the file is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
