"""Command-line interface that runs one corpus job on a folder of tables and writes the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallydock.llm.queries import JOBS
from tallydock.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tallydock.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "--source",
            required=True,
            metavar="FOLDER",
            help="the folder of input tables",
        )
        subparser.add_argument(
            "--parquet",
            required=True,
            metavar="FOLDER",
            help="a new folder for the result",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(
        SparkSession.getActiveSession() or build_session(), options.source
    ).write.parquet(options.parquet)


if __name__ == "__main__":
    main()
