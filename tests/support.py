"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sidewatch.sources.snapshot import TABLES

Record = Mapping[str, object] | Sequence[object]


def parse_utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: StructType, records: Iterable[Record]) -> pa.Table:
    """Create an Arrow table from dicts or from tuples in column order. Missing columns are null."""
    row_dicts = [
        record if isinstance(record, Mapping) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, records: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame from dicts or from tuples in column order. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_snapshot(directory: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def read_records(snapshot: str, name: str) -> list[dict]:
    """Read a snapshot table as a list of dicts without using Spark."""
    return pq.read_table(Path(snapshot) / f"{name}.parquet").to_pylist()


def run_sql(snapshot: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the snapshot tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                str(Path(snapshot) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, preserving row order."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a relative tolerance."""

    def sort_key(row: Sequence) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    def values_equal(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    actual_rows = sorted(collect_tuples(result), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, snapshot: str, query: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query output."""

    def get_dtypes(table: pa.Table) -> list[tuple]:
        types = [
            "timestamp" if pa.types.is_timestamp(dtype) else dtype
            for dtype in table.schema.types
        ]
        return list(zip(table.column_names, types))

    actual = result.toArrow()
    expected = run_sql(snapshot, query)
    assert get_dtypes(actual) == get_dtypes(
        expected
    ), f"got {get_dtypes(actual)}, expected {get_dtypes(expected)}"
    assert_rows_equal(actual, collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def parse_symptom_terms(symptoms: str | None) -> set[str]:
    """Parse comma-separated symptoms into distinct lowercase terms in plain Python."""
    return {term.strip().lower() for term in (symptoms or "").split(",")} - {""}


def build_symptom_profiles(
    reports: Iterable[Mapping], min_reports: int = 1
) -> dict[int, Counter]:
    """Count reports per symptom term for each drug with at least `min_reports` reports that list symptoms."""
    term_sets_by_drug = defaultdict(list)
    for report in reports:
        if report["drug_id"] is not None and (
            terms := parse_symptom_terms(report["symptoms"])
        ):
            term_sets_by_drug[report["drug_id"]].append(terms)
    return {
        drug_id: Counter(term for terms in term_sets for term in terms)
        for drug_id, term_sets in term_sets_by_drug.items()
        if len(term_sets) >= min_reports
    }


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
