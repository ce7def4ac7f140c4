"""Checks on uploaded JSON lines before bronze ingestion: invalid lines, schema drift and duplicate files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    from_json,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    try_element_at,
    when,
)

from sidewatch.functions import json_lines
from sidewatch.functions.literals import collection_literal
from sidewatch.operators.joins import skew_aware_join
from sidewatch.operators.running import sum_before, with_running_aggregates
from sidewatch.schemas import BRONZE
from sidewatch.session import run_in_parallel
from sidewatch.sources import files
from sidewatch.sources.scratch import materialize
from sidewatch.sources.tables import AppendTable

QUARANTINE = "quarantine"
LINES_PER_BLOCK = 10_000

# SHA-256 digests are summed in chunks of 15 hex digits so that each chunk fits in a bigint.
_HASH_CHUNK_DIGITS = 15
_NUM_HASH_CHUNKS = 3


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate the non-blank lines in the bronze folders, adding a rejection `reason` that is null for valid lines."""
    folder, line = col("folder"), col("line_text")
    parsed = lines.where(folder.isin(*BRONZE) & ~json_lines.is_blank(line)).withColumn(
        "record", json_lines.parse_object(line)
    )
    reasons = [
        when(folder == name, json_lines.validation_error(col("record"), schema))
        for name, schema in BRONZE.items()
    ]
    return parsed.select(
        "file_name",
        "line_no",
        "folder",
        coalesce(*reasons).alias("reason"),
        "line_text",
    )


class UploadStore:
    """Stores accepted records in one typed table per bronze folder and rejected lines in a quarantine table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._tables = {
            name: AppendTable(spark, files.join_path(path, name))
            for name in (*BRONZE, QUARANTINE)
        }

    def ingest(self, lines: DataFrame, batch_id: int) -> None:
        """Route each non-blank line to exactly one table. Re-ingesting a batch overwrites its rows."""
        validated = validate_lines(lines).persist()
        rows_by_table = {QUARANTINE: validated.where(col("reason").isNotNull())}
        for name, schema in BRONZE.items():
            valid_lines = validated.where(
                col("reason").isNull() & (col("folder") == name)
            )
            parsed = valid_lines.withColumn("record", from_json("line_text", schema))
            rows_by_table[name] = parsed.select("record.*", "file_name", "line_no")
        try:
            run_in_parallel(
                lines.sparkSession,
                lambda name: self._tables[name].append(rows_by_table[name], batch_id),
                rows_by_table,
            )
        finally:
            validated.unpersist()

    def accepted(self, folder: str) -> DataFrame:
        """Return a folder's typed records with their source `file_name` and `line_no`."""
        return self._tables[folder].read()

    def quarantined(self) -> DataFrame:
        """Return the rejected lines with their source location and rejection reason."""
        return self._tables[QUARANTINE].read()

    def totals(self) -> DataFrame:
        """Count stored lines and files by folder and status (ACCEPTED or the rejection reason)."""
        accepted_dfs = [
            self.accepted(name).select(lit(name), lit("ACCEPTED"), "file_name")
            for name in BRONZE
        ]
        rejected = self.quarantined().select(
            "folder", col("reason").alias("status"), "file_name"
        )
        return (
            reduce(DataFrame.union, accepted_dfs, rejected)
            .groupBy("folder", "status")
            .agg(
                count("*").alias("line_count"),
                count_distinct("file_name").alias("file_count"),
            )
        )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Return each top-level field and JSON type observed per folder.

    Each row shows when the combination was first seen and whether the field is in the bronze schema.
    """
    line = col("line_text")
    field_name = col("field_name")
    fields = explode(json_lines.parse_object(line).cast("map<string,variant>")).alias(
        "field_name", "value"
    )
    known_fields = collection_literal(
        {name: schema.names for name, schema in BRONZE.items()},
        "map<string,array<string>>",
    )
    in_schema = array_contains(try_element_at(known_fields, col("folder")), field_name)
    return (
        lines.select("*", fields)
        .groupBy(
            "folder",
            "field_name",
            json_lines.json_type(line, field_name, col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .withColumn("in_schema", coalesce(in_schema, lit(False)))
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's line counts, with `copy_of` set if it duplicates an earlier file in the same folder.

    A file's fingerprint is the sum of its lines' SHA-256 digests, each hashed with the line's position.
    This makes it order-sensitive without collecting a whole file into a single task.
    """
    file_key = ["folder", "file_name"]
    line = col("line_text")
    hashed = lines.select(
        *file_key,
        "line_no",
        "landed_at",
        json_lines.is_blank(line).alias("blank"),
        sha2(line, 256).alias("hash"),
    )
    block = floor(col("line_no") / LINES_PER_BLOCK)
    with_position = with_running_aggregates(
        hashed, file_key, ["line_no"], block, position=sum_before(lit(1))
    )

    digest = sha2(concat_ws(":", "position", "hash"), 256)
    chunks = [
        substring("digest", 1 + i * _HASH_CHUNK_DIGITS, _HASH_CHUNK_DIGITS)
        for i in range(_NUM_HASH_CHUNKS)
    ]
    per_file = (
        with_position.withColumn("digest", digest)
        .groupBy(*file_key)
        .agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("line_count"),
            count_if("blank").alias("blank_lines"),
            array(
                *[F.sum(conv(chunk, 16, 10).cast("decimal(28,0)")) for chunk in chunks]
            ).alias("fingerprint"),
        )
    )
    per_file = materialize(per_file, "files")

    content_key = ["folder", "line_count", "fingerprint"]
    originals = per_file.groupBy(*content_key).agg(
        F.min(struct("landed_at", "file_name"))["file_name"].alias("original")
    )
    return skew_aware_join(per_file, originals, content_key).select(
        *file_key,
        "landed_at",
        "line_count",
        "blank_lines",
        nullif("original", "file_name").alias("copy_of"),
    )
