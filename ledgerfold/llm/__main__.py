"""Run a corpus query on an input folder and write its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerfold.llm import queries
from ledgerfold.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. The Spark master and cluster configuration come from spark-submit or Spark's defaults."""
    parser = argparse.ArgumentParser(prog="ledgerfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(function).parameters) == ["spark", "folder"]:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(function))
            subparser.set_defaults(query=function)
            subparser.add_argument(
                "--input", required=True, help="the folder that holds the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
