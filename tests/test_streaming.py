"""Tests for streaming jobs: state across batches, time boundaries and crash recovery."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from sidewatch import schemas
from sidewatch.definitions import get_definition_sql
from sidewatch.plans.changes import DRUGS
from sidewatch.plans.silver import enrich
from sidewatch.sources.snapshot import load_inputs, load_table
from sidewatch.streaming import alerts, deadlines, tables
from sidewatch.streaming.feeds import Feed, split_by_time
from sidewatch.streaming.job import STREAM_DEFAULTS, LateDataError
from tests import worked_example as example
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_utc,
    make_df,
    collect_tuples,
)

START_TIME = parse_utc("2024-03-04")


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    Path(tmp_path, "inbox").mkdir()
    return Feed(spark, str(tmp_path / "inbox"), schemas.RECEIVED_REPORT)


def make_report(outcome: str, drug_id: int = 3, **time_offset) -> dict:
    return {
        "patient_id": 1,
        "drug_id": drug_id,
        "outcome": outcome,
        "received_at": START_TIME + timedelta(**time_offset),
    }


def run_batch(feed: Feed, job, rows: list[dict], enriched: bool = False):
    feed.deliver(make_df(feed.spark, feed.schema, rows))
    stream = (
        enrich(feed.stream(), *example.inputs(feed.spark)[1:])
        if enriched
        else feed.stream()
    )
    job.run(stream)
    return job.read()


def crash_and_restart(feed: Feed, make_job, history_df, time_col: str, stream):
    """Process half of the history, delete its commit to simulate a crash, then resume and return the restarted job."""
    first_df, second_df = split_by_time(history_df, time_col, 2)
    feed.deliver(first_df)
    make_job().run(stream)
    for commit_file in Path(make_job().path, "checkpoint", "commits").iterdir():
        commit_file.unlink()

    feed.deliver(second_df)
    query = make_job().start(stream)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1]
    return make_job()


@pytest.mark.parametrize("expected", ["stream_upload_ingest", "stream_drug_changes"])
def test_upload_and_cdc_batch_replay_is_idempotent(
    spark, awkward_snapshot, feed, tmp_path, expected
):
    make_drug_sink = partial(
        tables.DimensionCdcSink,
        dimension=DRUGS,
        initial=load_table(spark, awkward_snapshot, "drugs"),
    )
    job_factory, table_name, time_col = {
        "stream_upload_ingest": (tables.UploadIngest, "upload_lines", "landed_at"),
        "stream_drug_changes": (make_drug_sink, "drug_changes", "changed_at"),
    }[expected]
    history_df = load_table(spark, awkward_snapshot, table_name)
    feed = replace(feed, schema=history_df.schema)
    job = crash_and_restart(
        feed,
        partial(job_factory, spark, f"{tmp_path}/job"),
        history_df,
        time_col,
        feed.stream(),
    )
    assert_matches_sql(job.read(), awkward_snapshot, get_definition_sql(expected))


def test_missed_deadlines_batch_replay_is_idempotent(
    spark, awkward_snapshot, feed, tmp_path
):
    reports_df, patients_df, drugs_df = load_inputs(spark, awkward_snapshot)
    submissions_feed = Feed(spark, f"{tmp_path}/sent", schemas.SUBMISSION)
    submissions_feed.deliver(load_table(spark, awkward_snapshot, "submissions"))
    make_job = partial(
        deadlines.MissedDeadlines, spark, f"{tmp_path}/job", patients_df, drugs_df
    )
    stream = deadlines.follow_both(feed.stream(), submissions_feed.stream())
    job = crash_and_restart(feed, make_job, reports_df, "received_at", stream)
    result_df = job.read().where("due_day < DATE '2024-12-31'")
    assert_matches_sql(
        result_df, awkward_snapshot, get_definition_sql("stream_missed_deadlines")
    )


def test_out_of_order_update_does_not_restore_deleted_drug(spark, feed, tmp_path):
    feed = replace(feed, schema=schemas.DRUG_CHANGE)
    job = tables.DimensionCdcSink(
        spark, f"{tmp_path}/job", DRUGS, example.inputs(spark).drugs
    )
    run_batch(feed, job, [(9, "D", START_TIME, 3)])
    result_df = run_batch(
        feed, job, [(8, "U", START_TIME, 3, "Late"), (7, "U", START_TIME, 4, "Renamed")]
    )
    assert_rows_equal(
        result_df.where("drug_id IN (3, 4)").select("drug_id", "drug_name"),
        [(4, "Renamed")],
    )


def test_reports_for_closed_week_raise_late_data_error(spark, feed, tmp_path):
    job = alerts.WeeklySignals(spark, f"{tmp_path}/job", lateness="1 day")
    for days in (30, 31):
        run_batch(feed, job, [make_report("mild", days=days)], enriched=True)
    with pytest.raises(LateDataError):
        run_batch(feed, job, [make_report("death")], enriched=True)


def test_deduplication_keeps_earliest_report_and_never_expires(spark, feed, tmp_path):
    job = tables.FirstArrivals(spark, str(tmp_path / "job"))
    run_batch(
        feed,
        job,
        [
            make_report("mild", hours=5),
            make_report("mild", microseconds=1),
            make_report(None),
        ],
    )
    result_df = run_batch(
        feed,
        job,
        [
            make_report("mild", days=4000),
            make_report(None, days=4000),
            make_report("", days=4000),
        ],
    )
    expected = [
        ("mild", START_TIME + timedelta(microseconds=1)),
        (None, START_TIME),
        ("", START_TIME + timedelta(days=4000)),
    ]
    assert_rows_equal(result_df.select("outcome", "received_at"), expected)
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_investigation_alert_is_emitted_once_in_triggering_batch(spark, feed, tmp_path):
    job = alerts.InvestigationAlerts(spark, str(tmp_path / "job"))
    assert run_batch(
        feed, job, [make_report("mild"), make_report("Death", days=1)], enriched=True
    ).isEmpty()
    expected_alert = (
        3,
        "Gamma",
        "antibiotic",
        START_TIME + timedelta(days=2),
        4,
        0,
        2,
        "MODERATE",
    )
    second_batch = [
        make_report("Death", days=2),
        make_report("mild", days=2),
        make_report("death", days=2, seconds=1),
    ]
    assert collect_tuples(run_batch(feed, job, second_batch, enriched=True)) == [
        expected_alert
    ]
    assert collect_tuples(
        run_batch(feed, job, [make_report("death", days=9)], enriched=True)
    ) == [expected_alert]


def test_escalation_lookback_is_exactly_720_hours(spark, feed, tmp_path):
    job = alerts.OutcomeEscalations(spark, str(tmp_path / "job"))
    run_batch(
        feed,
        job,
        [
            make_report("mild", 1),
            make_report("mild", 2),
            make_report("death", 3),
            make_report("mild", 3, hours=9),
        ],
    )
    second_batch = [
        make_report("severe", 1, hours=720),
        *(
            make_report("severe", drug_id, hours=720, microseconds=1)
            for drug_id in (2, 3)
        ),
    ]
    result_df = run_batch(feed, job, second_batch)
    assert_rows_equal(
        result_df.select("drug_id", "outcome_score", "previous_score"),
        [(1, 6, 1), (3, 6, 1)],
    )


def test_escalation_batch_appends_arrivals_and_prunes_partitions_outside_lookback(
    spark, feed, tmp_path
):
    job = alerts.OutcomeEscalations(spark, str(tmp_path / "job"))
    for days in (0, 20):
        run_batch(feed, job, [make_report("mild", days=days)])
    existing_files = set(tmp_path.glob("job/arrivals/*/*.parquet"))
    for path in tmp_path.glob("job/arrivals/batch_id=0/*.parquet"):
        # Corrupt the file so that the batch fails if it reads this partition.
        path.write_text("broken")
    assert collect_tuples(
        run_batch(feed, job, [make_report("severe", days=40)]).select("previous_score")
    ) == [(1,)]
    assert existing_files < set(tmp_path.glob("job/arrivals/*/*.parquet"))


def test_weekly_signals_emit_and_update_open_window(spark, feed, tmp_path):
    job = alerts.WeeklySignals(spark, str(tmp_path / "job"))
    initial_df = run_batch(
        feed,
        job,
        [make_report("Death", microseconds=-1), make_report("death")],
        enriched=True,
    )
    assert collect_tuples(initial_df) == [(3, date(2024, 3, 4), 1, 1, 1, 21)]
    updated_df = run_batch(
        feed,
        job,
        [make_report("mild", days=7, microseconds=-1), make_report("mild", days=7)],
        enriched=True,
    )
    assert collect_tuples(updated_df) == [(3, date(2024, 3, 4), 2, 1, 1, 21)]


def test_running_query_processes_new_files(spark, feed, tmp_path):
    job = tables.LiveTrends(spark, str(tmp_path / "job"))
    query = job.start(
        enrich(feed.stream(), *example.inputs(spark)[1:]), every="100 milliseconds"
    )
    try:
        for event_date in ("2099-01-01", "1999-01-01"):
            feed.deliver(
                make_df(
                    spark,
                    feed.schema,
                    [{**make_report("mild"), "event_date": event_date}],
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.read().select("year_month", "total_events")) == [
        ("1999-01", 1),
        ("2099-01", 1),
    ]
