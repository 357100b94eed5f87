"""Ingest CSV files into string-typed staging tables, from which the warehouse can be rebuilt."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.inputs import Inputs
from tallydock.model.tables import MALFORMED_LINES, REJECTED_FILES
from tallydock.model.uploads import (
    DIMENSION_FEEDS,
    FACT_FEEDS,
    FEEDS,
    Feed,
    get_malformed_lines,
    inspect_uploads,
    get_rejected_files,
    route_lines,
    to_staging_rows,
)
from tallydock.operators.columns import union_with_label
from tallydock.operators.joins import KeySet
from tallydock.plans.bookkeeping import report
from tallydock.quality.census import summarize_table
from tallydock.session import run_in_parallel
from tallydock.sources.csv_files import read_csv
from tallydock.sources.files import HadoopFileSystem, materialize
from tallydock.sources.scratch import scratch
from tallydock.sources.warehouse import Load, Snapshot, Table, Warehouse

PROCESSED_UPLOADS = Table("handled_fact_uploads", "upload_id bigint")


@contextmanager
def splitting(inspected: DataFrame) -> Iterator[DataFrame]:
    """Yield the ``route_lines`` output, stored until the block exits and partitioned by route for partition pruning."""
    with scratch(inspected.sparkSession) as write_scratch:
        yield write_scratch(route_lines(inspected), partition_by="route")


def build_quarantine_steps(
    write: Callable[[Table, DataFrame], object], routed: DataFrame, prefix: str
) -> list[Callable]:
    """Return steps that write rejected files and malformed lines to tables named with the job's ``prefix``."""
    quarantined = {
        REJECTED_FILES: get_rejected_files(routed),
        MALFORMED_LINES: get_malformed_lines(routed),
    }
    return [
        partial(write, replace(table, name=f"{prefix}_{table.name}"), rows)
        for table, rows in quarantined.items()
    ]


def _read_feed_uploads(
    spark: SparkSession, source: str, feeds: Sequence[Feed]
) -> DataFrame:
    return (
        Inputs(spark, source)
        .staged("csv_uploads")
        .where(F.col("feed").isin([feed.name for feed in feeds]))
    )


def _filter_by_upload_ids(uploads: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """Return the uploads with the given ids. Filtering on the id range first lets the scan skip old files' contents."""
    min_id, max_id = upload_ids.selectExpr(
        "min(upload_id)", "max(upload_id)"
    ).collect()[0]
    return KeySet(upload_ids, ["upload_id"]).among(
        uploads.where(F.col("upload_id").between(min_id, max_id))
    )


def _replace_staging_table(load: Load, feed: Feed, rows: DataFrame) -> None:
    report(load, feed.table, {"n_rows": load.replace(feed.table, rows).rows.count()})


def _read_staged_rows(snapshot: Snapshot, feeds: Sequence[Feed]) -> DataFrame:
    staged = union_with_label(
        {feed.name: snapshot.read(feed.table) for feed in feeds}, "feed"
    )
    return staged.selectExpr("upload_id", "* EXCEPT (upload_id, loaded_at)")


def land_fact_files(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Append uploaded order-line and order files to their staging tables, and return the union of both tables.

    Processed upload ids are committed atomically with their rows, so no upload is ingested twice.
    """
    uploads = _read_feed_uploads(spark, source, FACT_FEEDS)
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        new_ids = uploads.select("upload_id").join(
            load.read(PROCESSED_UPLOADS), "upload_id", "anti"
        )
        if load.folders(PROCESSED_UPLOADS):
            new_ids = materialize(new_ids)
            uploads = _filter_by_upload_ids(uploads, new_ids)
        with splitting(inspect_uploads(uploads)) as routed:
            run_in_parallel(
                spark,
                *(
                    partial(load.append, feed.table, to_staging_rows(routed, feed))
                    for feed in FACT_FEEDS
                ),
                *build_quarantine_steps(load.append, routed, "fact"),
                partial(load.append, PROCESSED_UPLOADS, new_ids),
            )
    return _read_staged_rows(store.snapshot(), FACT_FEEDS)


def land_dimension_files(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the customer, product and target staging tables from the uploads, and return their union."""
    inspected = inspect_uploads(_read_feed_uploads(spark, source, DIMENSION_FEEDS))
    store = Warehouse.at(spark, warehouse)
    with store.load() as load, splitting(inspected) as routed:
        overwrite_steps = [
            partial(_replace_staging_table, load, feed, to_staging_rows(routed, feed))
            for feed in DIMENSION_FEEDS
        ]
        run_in_parallel(
            spark,
            *overwrite_steps,
            *build_quarantine_steps(load.replace, routed, "dimension"),
        )
    return _read_staged_rows(store.snapshot(), DIMENSION_FEEDS)


def import_csv_folder(spark: SparkSession, source: str, warehouse: str) -> DataFrame:
    """Overwrite staging tables from CSV exports on a file system, and return their row counts.

    ``source`` contains any of ``order_lines.csv``, ``orders.csv``, ``customers.csv``, ``products.csv`` and
    ``targets.csv``. A single invalid header or malformed line fails the whole import.
    """
    fs = HadoopFileSystem(spark, source)
    store = Warehouse(spark, warehouse)
    csv_paths = {
        feed: path
        for feed in FEEDS.values()
        if fs.exists(path := f"{source}/{feed.name}.csv")
    }
    if not csv_paths:
        raise FileNotFoundError(
            f"{source} has no CSV export of any of {', '.join(FEEDS)}"
        )
    audit_columns = {
        "upload_id": F.lit(None).cast("bigint"),
        "loaded_at": F.localtimestamp(),
    }
    with store.load() as load:
        for feed, path in csv_paths.items():
            _replace_staging_table(
                load,
                feed,
                read_csv(spark, path, feed.headers).withColumns(audit_columns),
            )
    return union_with_label(
        {
            feed.staging_name: summarize_table(store.read(feed.table))
            for feed in csv_paths
        }
    )
