"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.jobs import JOBS
from tallydock.plans.bookkeeping import get_last_load_metrics
from tallydock.plans.maintenance import compact, find_unused_folders
from tallydock.quality.inventory import get_available_views
from tallydock.reports.monthly import register_temp_view
from tallydock.session import build_session
from tallydock.sources.csv_files import write_csv
from tallydock.sources.warehouse import Warehouse
from tallydock.streaming.runner import EVERY_15_MINUTES, Pace

_FOLDER_OPTION_HELP = {
    "source": "a staging folder or a warehouse to read",
    "warehouse": "the warehouse folder",
}
_OPTION_TYPES = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
}


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.csv:
        write_csv(result_df, options.csv)
    elif options.parquet:
        result_df.write.parquet(options.parquet)
    else:
        result_df.show(options.rows, truncate=False)


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if "pace" in parameters:
        job_kwargs["pace"] = Pace(options.every, options.files_per_batch)
    _output_result(job(spark, **job_kwargs), options)


def _open_existing_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse(spark, folder)
    if not warehouse.snapshot().tables():
        raise SystemExit(f"no warehouse at {folder}")
    return warehouse


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query a warehouse's tables by name, and its KPI views if it contains lines, customers and targets."""
    snapshot = _open_existing_warehouse(spark, options.warehouse).snapshot()
    for name in snapshot.tables():
        snapshot.read(name).createOrReplaceTempView(name)
    for name, view in get_available_views(snapshot).items():
        register_temp_view(view, name)
    _output_result(spark.sql(options.query), options)


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    """List a warehouse's tables with the metrics from their last load."""
    snapshot = _open_existing_warehouse(spark, options.warehouse).snapshot()
    for name, table in sorted(snapshot.tables().items()):
        print(
            name,
            *(
                f"{metric}={value}"
                for metric, value in get_last_load_metrics(snapshot, table).items()
            ),
        )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact a warehouse's small loads, then list its unused folders."""
    warehouse = _open_existing_warehouse(spark, options.warehouse)
    compact(warehouse)
    for folder in find_unused_folders(warehouse):
        print(folder)


def _add_output_options(subparser: argparse.ArgumentParser) -> None:
    output_group = subparser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--csv", metavar="FOLDER", help="write the result to a new folder of CSV files"
    )
    output_group.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="write the result to a new folder of Parquet files",
    )
    output_group.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        if name in _FOLDER_OPTION_HELP:
            subparser.add_argument(
                flag, required=True, metavar="FOLDER", help=_FOLDER_OPTION_HELP[name]
            )
        elif parameter.annotation is Pace:
            subparser.add_argument(
                "--every",
                nargs="?",
                const=EVERY_15_MINUTES.every,
                help="keep running at this interval (%(const)s)",
            )
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most files to take in one micro-batch",
            )
        elif converter := _OPTION_TYPES.get(parameter.annotation):
            subparser.add_argument(
                flag,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallydock", description="Delivery-performance warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, area: str, description: str, action: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=f"[{area}] {description.splitlines()[0]}",
            description=description,
        )
        subparser.set_defaults(action=action)
        return subparser

    for area, jobs in JOBS.items():
        for job in jobs:
            subparser = add_command(
                job.__name__, area, inspect.getdoc(job), partial(_run_job, job)
            )
            _add_job_options(subparser, job)
            _add_output_options(subparser)
    for name, action in {"sql": _sql, "status": _status, "compact": _compact}.items():
        subparser = add_command(name, "warehouse", inspect.getdoc(action), action)
        subparser.add_argument(
            "--warehouse",
            required=True,
            metavar="FOLDER",
            help=_FOLDER_OPTION_HELP["warehouse"],
        )
    subparsers.choices["sql"].add_argument("query", help="a Spark SQL query")
    _add_output_options(subparsers.choices["sql"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallydock").setLevel(logging.INFO)
    options.action(SparkSession.getActiveSession() or build_session(), options)
