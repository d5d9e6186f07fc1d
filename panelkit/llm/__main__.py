"""Run one corpus operator: ``python -m panelkit.llm NAME --input FOLDER --target NEW_FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelkit.llm import queries
from panelkit.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panelkit.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "--input", required=True, help="the folder of the corpus tables"
            )
            subparser.add_argument(
                "--target", required=True, help="a new folder for the result"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.input).write.parquet(args.target)


if __name__ == "__main__":
    main()
