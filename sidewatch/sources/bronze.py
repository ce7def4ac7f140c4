"""Bronze layer I/O. Reports, patients and drugs are each stored as a folder of JSON Lines files."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, from_json, lit, substr, when
from pyspark.sql.types import StructType

from sidewatch.functions.json_lines import parse_object
from sidewatch.schemas import BRONZE
from sidewatch.session import run_in_parallel
from sidewatch.sources import files

LINE_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# Gzip files are not splittable, so cap the records per file to bound the work of a single read task.
COMPRESSED_WRITE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "250000"}

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


class Inputs(NamedTuple):
    """The three input tables for a refresh."""

    reports: DataFrame
    patients: DataFrame
    drugs: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by bronze table name."""
        return dict(zip(BRONZE, self))


def bronze_folder(root: str, name: str) -> str:
    """Return the folder path of a bronze table."""
    return files.join_path(root, "bronze", name)


def read_bronze_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read all files of a bronze table without failing on malformed lines.

    A value of the wrong type becomes null without affecting the rest of its record, a line that is
    not a JSON object becomes an all-null row, and blank lines are skipped.
    """
    folder = bronze_folder(root, name)
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"The bronze folder {folder} does not exist")
    return parse_lines(
        spark.read.options(**LINE_READ_OPTIONS).text(folder), BRONZE[name]
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a batch or streaming DataFrame of JSON lines into typed records.

    Spark's parser returns a partial record for a line that is truncated inside a nested value. Lines with nested
    values, which are rare, must therefore also pass the validation used for quarantining.
    """
    line = col("value")
    is_parseable = (
        ~(line.contains("[") | substr(line, lit(2)).contains("{"))
        | parse_object(line).isNotNull()
    )
    record = from_json(when(is_parseable, line), schema, _JSON_OPTIONS)
    return (
        lines.where(btrim(line, lit(" \t\r")) != "")
        .select(record.alias("record"))
        .select("record.*")
    )


def read_bronze(spark: SparkSession, root: str) -> Inputs:
    """Read all three bronze tables."""
    return Inputs(*(read_bronze_table(spark, root, name) for name in BRONZE))


def append_records(records: DataFrame, root: str, name: str) -> None:
    """Append typed records to a bronze table as gzipped JSON, dropping columns that are not in its schema."""
    writer = records.select(*BRONZE[name].names).write.options(
        **COMPRESSED_WRITE_OPTIONS
    )
    writer.mode("append").json(bronze_folder(root, name))


def seed_bronze(inputs: Inputs, root: str) -> None:
    """Append `inputs` to the three bronze tables, e.g. for an initial load or a backfill."""
    tables = inputs.by_name()
    run_in_parallel(
        inputs.reports.sparkSession,
        lambda name: append_records(tables[name], root, name),
        tables,
    )


def append_uploads(
    upload_lines: DataFrame, root: str, table_names: Iterable[str] = tuple(BRONZE)
) -> None:
    """Append raw uploaded lines, unmodified, to their bronze tables."""

    def append_lines(name: str) -> None:
        lines = upload_lines.where(col("folder") == name).select("line_text")
        lines.write.options(**COMPRESSED_WRITE_OPTIONS).mode("append").text(
            bronze_folder(root, name)
        )

    run_in_parallel(upload_lines.sparkSession, append_lines, table_names)
