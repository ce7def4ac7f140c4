"""Helpers for loading corpus tables and joining results back to their source rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from sidewatch.sources import files


def load_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `corpus_dir`, where `name` is documents, benchmark, pages or conversations."""
    return spark.read.parquet(files.join_path(corpus_dir, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def document_key() -> Column:
    """Build a composite key that identifies a document even if `doc_id` is null or reused. Duplicate rows share a key."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("key")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct alongside its `key`, avoiding name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), document_key())


def unpack_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of the `row` struct followed by `result_cols`, which replace any fields of the same name."""
    source_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in source_cols], *result_cols
    )
