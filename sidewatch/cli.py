"""Command-line interface. See `python -m sidewatch --help`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sidewatch import schemas
from sidewatch.analytics import published
from sidewatch.analytics import queries as analytics
from sidewatch.models import queries as models
from sidewatch.plans import queries as plans
from sidewatch.plans import steps
from sidewatch.plans.refresh import run_refresh, write_gold
from sidewatch.plans.silver import enrich
from sidewatch.plans.workflow import run_workflow
from sidewatch.quality import queries as quality
from sidewatch.rules import DEFAULT_RULES, Rules
from sidewatch.session import build_session
from sidewatch.sources import queries as sources
from sidewatch.sources.bronze import bronze_folder, read_bronze, seed_bronze
from sidewatch.sources.snapshot import MID_YEAR, YEAR_END, load_inputs
from sidewatch.streaming import alerts, tables
from sidewatch.streaming import queries as streaming
from sidewatch.streaming.feeds import Feed

REPORT_STREAMS = {
    "first-arrivals": tables.FirstArrivals,
    "escalations": alerts.OutcomeEscalations,
}
SILVER_STREAMS = {
    "silver": tables.SilverLog,
    "signals": tables.LiveSignals,
    "trends": tables.LiveTrends,
    "deadline-alerts": alerts.DeadlineAlerts,
    "investigation-alerts": alerts.InvestigationAlerts,
    "weekly-signals": alerts.WeeklySignals,
}


def snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all snapshot query functions, keyed by name."""
    return {
        name: query
        for module in (sources, plans, steps, quality, analytics, models, streaming)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sidewatch").setLevel(logging.INFO)
    options.command(options)


def _refresh(options: argparse.Namespace) -> None:
    """Run a full refresh of the silver and gold tables from bronze."""
    spark = build_session(options.master)
    run_refresh(
        spark,
        options.source,
        options.target,
        options.as_of,
        rules=options.rules,
        run_id=options.run_id,
    )


def _run(options: argparse.Namespace) -> None:
    """Refresh, register and validate the tables, then check deadlines, with retries and an audit trail."""
    audit_trail = run_workflow(
        build_session(options.master),
        options.source,
        options.target,
        options.as_of,
        rules=options.rules,
        run_id=options.run_id,
        database=options.database,
    )
    audit_trail.show(truncate=False)


def _rebuild_gold(options: argparse.Namespace) -> None:
    """Rebuild the gold tables from the existing silver table."""
    write_gold(build_session(options.master), options.target, options.as_of)


def _backfill(options: argparse.Namespace) -> None:
    """Backfill bronze with the reports, patients and drugs from a snapshot."""
    seed_bronze(
        load_inputs(build_session(options.master), options.snapshot), options.source
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the report files that land in bronze."""
    spark = build_session(options.master)
    feed = Feed(
        spark, bronze_folder(options.source, "adverse_events"), schemas.RECEIVED_REPORT
    )
    stream = feed.stream(options.batch_mb * 2**20)
    if options.job in SILVER_STREAMS:
        bronze_reports, patients, drugs = read_bronze(spark, options.source)
        stream = enrich(
            stream, patients, drugs, options.rules, typical_reports=bronze_reports
        )
    job_class = (REPORT_STREAMS | SILVER_STREAMS)[options.job]
    job_kwargs = {
        alerts.OutcomeEscalations: {"rules": options.rules},
        alerts.WeeklySignals: {"lateness": options.lateness},
    }
    job_class(spark, options.output, **job_kwargs.get(job_class, {})).run(
        stream, options.every
    )


def _query(options: argparse.Namespace) -> None:
    """Run a query against a snapshot or the published tables, and show the first rows or write the full result."""
    if options.target and options.name not in published.PUBLISHED_QUERIES:
        raise SystemExit(
            f"The published tables answer only {', '.join(published.PUBLISHED_QUERIES)}"
        )
    query = (
        partial(published.answer, name=options.name)
        if options.target
        else snapshot_queries()[options.name]
    )
    date_kwargs = {
        name: day for name in ("as_of", "cutoff") if (day := getattr(options, name))
    }
    if (
        unsupported_args := date_kwargs.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"{options.name} has no use for {' or '.join(sorted(unsupported_args))}"
        )
    result = query(
        build_session(options.master), options.target or options.snapshot, **date_kwargs
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _answers(options: argparse.Namespace) -> None:
    """Run all predefined queries against the published tables and write the results."""
    published.write_query_results(
        build_session(options.master), options.target, options.output
    ).show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in snapshot_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _rules(path: str) -> Rules:
    return Rules(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    common_args = {
        "--source": {"required": True, "help": "the folder that holds bronze/"},
        "--target": {
            "required": True,
            "help": "the folder that holds silver/ and gold/",
        },
        "--snapshot": {
            "required": True,
            "help": "a folder with one Parquet table per input",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "help": "the day to count deadlines from (default: today)",
        },
        "--rules": {
            "type": _rules,
            "default": DEFAULT_RULES,
            "help": "a JSON file that overrides fields of Rules",
        },
        "--run-id": {
            "help": "a name for the run; repeat it to resume a failed run or redo a finished one"
        },
        "--database": {"help": "the catalog database to register the tables in"},
        "--every": {
            "help": "time between batches, such as '1 minute' (default: catch up once and stop)"
        },
    }
    parser = argparse.ArgumentParser(
        prog="sidewatch", description="Side-effect monitoring on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None], *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **common_args[flag])
        return subparser

    add_command(
        "refresh", _refresh, "--source", "--target", "--as-of", "--rules", "--run-id"
    )
    add_command(
        "run",
        _run,
        "--source",
        "--target",
        "--as-of",
        "--rules",
        "--run-id",
        "--database",
    )
    add_command("rebuild-gold", _rebuild_gold, "--target", "--as-of")
    add_command("backfill", _backfill, "--snapshot", "--source")
    stream_parser = add_command("stream", _stream, "--source", "--rules", "--every")
    stream_parser.add_argument("job", choices=[*SILVER_STREAMS, *REPORT_STREAMS])
    stream_parser.add_argument(
        "--output", required=True, help="the folder for the job's table and checkpoint"
    )
    stream_parser.add_argument(
        "--batch-mb",
        type=int,
        default=4096,
        help="the most input per batch (default: %(default)s)",
    )
    stream_parser.add_argument(
        "--lateness",
        default="28 days",
        help="how long a week stays open (default: %(default)s)",
    )
    answers_parser = add_command("answers", _answers, "--target")
    answers_parser.add_argument(
        "--output",
        required=True,
        help="a new folder to store the answers in, as Parquet",
    )
    query_parser = add_command("query", _query)
    input_group = query_parser.add_mutually_exclusive_group(required=True)
    for flag in ("--snapshot", "--target"):
        input_group.add_argument(flag, help=common_args[flag]["help"])
    query_parser.add_argument(
        "name", choices=snapshot_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help=f"the day of the snapshot (default: {YEAR_END})",
    )
    query_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help=f"where earlier reports end (default: {MID_YEAR})",
    )
    query_parser.add_argument(
        "--output", help="a new folder to store the result in, as Parquet"
    )
    add_command("list", _list)
    return parser
