"""Run a predefined corpus job and write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from hushroute.llm import queries
from hushroute.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m hushroute.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            job_parser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            job_parser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            job_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"hushroute {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
