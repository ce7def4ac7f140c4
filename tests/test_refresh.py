"""Test the batch job end to end, from JSON input to output tables, including failure cases."""

from __future__ import annotations

import json
import logging
from datetime import date
from pathlib import Path

import pytest

from sidewatch import cli
from sidewatch.sources import outputs
from sidewatch.sources.bronze import seed_bronze
from tests import worked_example as example
from tests.support import parse_utc, collect_tuples

# Synthetic fatal report for the only drug with no events.
DEATH_REPORT_JSON = json.dumps(
    {"patient_id": 1, "drug_id": 7, "event_date": "2024-03-02", "outcome": "death"}
)


@pytest.fixture
def root(spark, tmp_path) -> str:
    seed_bronze(example.inputs(spark), str(tmp_path))
    return str(tmp_path)


def write_upload(root: str, text: str) -> None:
    Path(root, "bronze", "adverse_events", "upload.json").write_text(text)


def read_output_tables(spark, root: str) -> list[list[tuple]]:
    return [
        sorted(collect_tuples(table.read(spark, root)), key=repr)
        for table in outputs.ALL_OUTPUTS
    ]


def list_parquet_files(root: str, table: outputs.OutputTable) -> set[Path]:
    return set(Path(table.path(root)).glob("*.parquet"))


def test_cli_runs_refresh_and_stream_jobs(spark, root, caplog):
    caplog.set_level(logging.INFO, "sidewatch")
    rules_path = Path(root, "rules.json")
    rules_path.write_text('{"reporting_days": 30}')
    cli.main(
        [
            "refresh",
            "--source",
            root,
            "--target",
            root,
            "--as-of",
            "2024-03-06",
            "--rules",
            str(rules_path),
        ]
    )
    assert (
        outputs.WORKLIST.read(spark, root)
        .where("drug_id = 4")
        .first()
        .days_until_deadline
        == 25
    )

    cli.main(["stream", "silver", "--source", root, "--output", f"{root}/live"])
    assert (
        spark.read.parquet(f"{root}/live/table")
        .where("received_at IS NOT NULL")
        .count()
        == 14
    )
