"""Test the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest

from sidewatch.analytics import dashboards
from sidewatch.cli import snapshot_queries
from sidewatch.functions.dates import received_before
from sidewatch.plans.silver import load_silver
from sidewatch.sources.snapshot import MID_YEAR
from tests.support import get_physical_plan

QUERIES = snapshot_queries()


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("event_severity_scores", 0),
        ("reporting_deadline", 0),
        ("monthly_event_stats", 1),
        ("drug_event_stats", 2),
        ("cleaned_safety_signals", 2),
        ("rescore_with_proposals", 1),
        ("trend_restatement", 1),
    ],
)
def test_reports_are_scanned_once_without_python_udfs(
    spark, small_snapshot, name, shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_snapshot))
    assert plan.count("adverse_events.parquet") == 1
    assert count_operators(plan, "Exchange") == shuffles
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_unused_columns_are_pruned(spark, small_snapshot):
    plan = get_physical_plan(QUERIES["trend_restatement"](spark, small_snapshot))
    assert "symptoms" not in plan
    assert "ReadSchema: struct<patient_id:bigint>" in plan


@pytest.mark.usefixtures("as_if_large")
def test_salted_joins_preserve_column_pruning(spark, small_snapshot):
    plan = get_physical_plan(QUERIES["trend_restatement"](spark, small_snapshot))
    assert "_salt" in plan and "Broadcast" not in plan
    assert "symptoms" not in plan


@pytest.mark.parametrize("name", ["review_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_snapshot, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(QUERIES[name](spark, small_snapshot)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_joins_preserve_predicate_pushdown(spark, small_snapshot, monkeypatch):
    monkeypatch.setattr(dashboards, "materialize", lambda df, _: df)
    plan = get_physical_plan(
        load_silver(spark, small_snapshot)
        .where(received_before(MID_YEAR))
        .where("age >= 65")
    )
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert "_salt" in plan and "Join type: Inner" in plan
    assert (
        "GreaterThanOrEqual(age,65)" in pushed_filters
        and "LessThan(received_at" in pushed_filters
    )
    assert "GreaterThanOrEqual(age,65)" in get_physical_plan(
        dashboards.elderly_high_risk(load_silver(spark, small_snapshot))
    )
