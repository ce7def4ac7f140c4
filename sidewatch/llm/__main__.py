"""Command-line entry point. Run `python -m sidewatch.llm --help` for usage."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from sidewatch.llm import queries
from sidewatch.session import build_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a query on a corpus and either preview the result or write it to Parquet."""
    parser = argparse.ArgumentParser(prog="sidewatch.llm", description=main.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--corpus",
                required=True,
                help="a folder with one Parquet table per input",
            )
            subparser.add_argument(
                "--output", help="a new folder to store the result in, as Parquet"
            )

    args = parser.parse_args(arguments)
    result_df = args.query(build_session(args.master), args.corpus)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
