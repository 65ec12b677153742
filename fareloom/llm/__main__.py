"""Run a corpus query on a directory of tables: ``python -m fareloom.llm QUERY --data-dir DIR --output DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from fareloom.llm import queries
from fareloom.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="fareloom.llm", description="Prepare text corpora for training."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not that of the Spark configuration"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data-dir",
                required=True,
                help="the folder with the tables, as <name>.parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(create_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
