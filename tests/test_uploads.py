"""Tests for parsing and validating upload lines. All lines are synthetic, and most are deliberately invalid."""

from __future__ import annotations

import pytest

from sidewatch import schemas
from sidewatch.functions.json_lines import parse_object
from sidewatch.quality.uploads import UploadStore, audit_files, detect_schema_drift
from sidewatch.sources.bronze import append_uploads, read_bronze_table
from tests.support import assert_rows_equal, parse_utc, make_df

NULL_FIELDS = (None,) * 7

# Maps each patient line to its rejection reason (None if valid) and its bronze row, which is parsed even if rejected.
LINE_CASES = {
    '{"has_diabetes": true, "weight_kg": 70, "gender": " \\u00c9", "patient_id": 1, "x": {"age": 9}}': (
        None,
        (1, None, " É", 70.0, True, None, None),
    ),
    '{"patient_id": 2, "age": null, "Age": "old"}': (None, (2, *NULL_FIELDS[1:])),
    '{"patient_id": 3, "has_diabetes": "false", "age": 40}': (
        "WRONG_TYPE",
        (3, 40, *NULL_FIELDS[2:]),
    ),
    '{"patient_id": 4, "age": 40.0, "gender": 0}': (
        "WRONG_TYPE",
        (4, None, "0", *NULL_FIELDS[3:]),
    ),
    '{"patient_id": 123456789012345678901234567890123456789012, "age": 5}': (
        "WRONG_TYPE",
        (None, 5, *NULL_FIELDS[2:]),
    ),
    '{"age": "6"}': ("WRONG_TYPE", NULL_FIELDS),
    '{"patient_id": null, "age": 7}': ("MISSING_ID", (None, 7, *NULL_FIELDS[2:])),
    '{"patient_id": 8, "gender": "F': ("MALFORMED", NULL_FIELDS),
    "{'patient_id': 9}": ("MALFORMED", NULL_FIELDS),
    "10": ("MALFORMED", NULL_FIELDS),
}


def make_upload_lines_df(spark, lines_by_file: dict[str, list[str]]):
    rows = [
        (file_name, line_no, "patients", parse_utc("2024-11-01"), text)
        for file_name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return make_df(spark, schemas.UPLOAD_LINE, rows)


@pytest.fixture
def lines(spark):
    return make_upload_lines_df(spark, {"a.json": [*LINE_CASES, "", " \t"]})


def test_bronze_parses_lines_permissively(spark, lines, tmp_path):
    append_uploads(lines, str(tmp_path))
    assert_rows_equal(
        read_bronze_table(spark, str(tmp_path), "patients"),
        [record for _, record in LINE_CASES.values()],
    )


def test_ingest_accepts_or_quarantines_each_line_exactly_once(spark, lines, tmp_path):
    store = UploadStore(spark, str(tmp_path))
    store.ingest(lines, batch_id=0)
    store.ingest(lines, batch_id=0)
    numbered_cases = list(enumerate(LINE_CASES.items(), start=1))
    accepted = [
        (*record, "a.json", line_no)
        for line_no, (_, (reason, record)) in numbered_cases
        if not reason
    ]
    rejected = [
        ("a.json", line_no, "patients", reason, text)
        for line_no, (text, (reason, _)) in numbered_cases
        if reason
    ]
    assert_rows_equal(store.accepted("patients"), accepted)
    assert_rows_equal(store.quarantined(), rejected)


def test_schema_drift_infers_integer_type_only_for_integer_literals(spark):
    line = '{"small": -0, "huge": 123456789012345678901234567890123456789012, "point": 60.0, "power": 1e2}'
    types_df = detect_schema_drift(
        make_upload_lines_df(spark, {"a.json": [line]})
    ).select("field_name", "json_type")
    assert_rows_equal(
        types_df,
        [
            ("small", "integer"),
            ("huge", "integer"),
            ("point", "decimal"),
            ("power", "decimal"),
        ],
    )


def test_duplicate_files_require_identical_lines_in_same_order(spark):
    lines_by_file = {
        "a": ["x", "y"],
        "b": ["x", "y"],
        "turned": ["y", "x"],
        "recut": ["xy", ""],
        "padded": ["x", "y "],
    }
    duplicates_df = (
        audit_files(make_upload_lines_df(spark, lines_by_file))
        .select("file_name", "copy_of")
        .dropna()
    )
    assert_rows_equal(duplicates_df, [("b", "a")])


@pytest.mark.parametrize("folder", schemas.BRONZE)
def test_truncated_lines_are_malformed_and_parse_to_null_rows(spark, tmp_path, folder):
    prefix = '{"patient_id": 1, "drug_id": 7, "outcome": "death", "age": "old", "approval_year": 1999'
    nested = '{"a": [1, {"b": "}"}], "c": {}}'
    nested_fields = f'"symptoms": {nested}, "gender": {nested}, "drug_name": [{nested}], "x": {nested}'
    complete = [prefix + "}", f" {prefix}, {nested_fields}}}"]
    truncated = [line[:end] for line in complete for end in range(2, len(line))]
    lines_df = make_df(
        spark,
        schemas.UPLOAD_LINE,
        [{"folder": folder, "line_text": line} for line in truncated + complete],
    )
    append_uploads(lines_df, str(tmp_path), [folder])
    bronze_df = read_bronze_table(spark, str(tmp_path), folder)
    assert (bronze_df.count(), bronze_df.dropna(how="all").count()) == (
        len(truncated + complete),
        len(complete),
    )
    assert bronze_df.dropna(subset=bronze_df.columns[0]).count() == len(complete)
    assert lines_df.where(parse_object(lines_df.line_text).isNull()).count() == len(
        truncated
    )
