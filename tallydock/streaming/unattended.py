"""Automated end-to-end pipeline from uploaded files through staging, facts and dimensions to the target report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.dimensions import DIMENSIONS, Dimension
from tallydock.model.inputs import Inputs
from tallydock.model.uploads import (
    FACT_FEEDS,
    FEEDS,
    Feed,
    inspect_uploads,
    to_staging_rows,
)
from tallydock.operators.joins import KeySet
from tallydock.plans.facts import add_to_line_fact, add_to_order_fact, with_origin
from tallydock.plans.landing import PROCESSED_UPLOADS, build_quarantine_steps, splitting
from tallydock.plans.rebuild import build_rebuild_steps, register_views
from tallydock.reports.targets import TARGET_VIEW
from tallydock.session import run_in_parallel
from tallydock.sources.warehouse import Load, Table, Warehouse
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_FILE_ORDER_COLUMNS = ("loaded_at", "upload_id")


def _upsert_dimension(dimension: Dimension, load: Load, staged: DataFrame) -> None:
    """Clean each file independently, and upsert each key's row from the latest file that contains it.

    The latest rows are stored with their file metadata, so an older file arriving out of order cannot overwrite them. Only
    new revisions are applied to the dimension, which preserves changes that other jobs have made to its other rows.
    """
    schema = f"{dimension.table.schema}, loaded_at timestamp_ntz, upload_id bigint"
    revisions_table = Table(f"{dimension.name}_revisions", schema, rebalance=False)
    existing_df = load.read(revisions_table)
    latest_row = F.max_by(
        F.struct(*revisions_table.columns), F.struct(*_FILE_ORDER_COLUMNS)
    ).alias("won")
    latest_df = (
        existing_df.unionByName(dimension.members(staged, *_FILE_ORDER_COLUMNS))
        .groupBy(dimension.key)
        .agg(latest_row)
    )
    revisions_df = load.replace(revisions_table, latest_df.select("won.*")).rows
    updates_df = revisions_df.join(
        existing_df, [dimension.key, *_FILE_ORDER_COLUMNS], "anti"
    ).drop(*_FILE_ORDER_COLUMNS)
    load.replace(
        dimension.table,
        load.read(dimension.table)
        .join(updates_df, dimension.key, "anti")
        .unionByName(updates_df),
    )
    load.append(
        dimension.set_aside_table, dimension.set_aside(staged, *_FILE_ORDER_COLUMNS)
    )


_LOADERS_BY_STAGING_TABLE = {
    "stg_fact_order_line": lambda load, staged: add_to_line_fact(
        load, with_origin(staged)
    ),
    "stg_fact_aggregate": lambda load, staged: add_to_order_fact(
        load, with_origin(staged)
    ),
    **{
        dimension.staging: partial(_upsert_dimension, dimension)
        for dimension in DIMENSIONS
    },
}


def _load_feed(load: Load, routed: DataFrame, landed: KeySet, feed: Feed) -> None:
    """Stage one feed's rows, skipping uploads already in ``landed``, and pass all rows to its fact or dimension loader."""
    feed_df = to_staging_rows(routed, feed)
    if not feed_df.isEmpty():
        run_in_parallel(
            load.spark,
            partial(load.append, feed.table, landed.outside(feed_df)),
            partial(_LOADERS_BY_STAGING_TABLE[feed.staging_name], load, feed_df),
        )


def _load_uploads(load: Load, uploads: DataFrame) -> None:
    processed_ids = KeySet(load.read(PROCESSED_UPLOADS), ["upload_id"])
    fact_files_df = uploads.where(
        F.col("feed").isin([feed.name for feed in FACT_FEEDS])
    )
    with splitting(inspect_uploads(uploads)) as routed:
        run_in_parallel(
            load.spark,
            *(
                partial(_load_feed, load, routed, processed_ids, feed)
                for feed in FEEDS.values()
            ),
            *build_quarantine_steps(load.append, routed, "unattended"),
            partial(
                load.append, PROCESSED_UPLOADS, processed_ids.outside(fact_files_df)
            ),
        )


def uploads_to_target_report(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load uploaded files from all five feeds into a warehouse's facts and dimensions, and return its target view.

    Missing tables are first built from staging. Lines and order reports are added each time they are
    uploaded; customer, product and target rows are upserted. Each micro-batch is committed as one load.
    Uploads already ingested into the same warehouse by ``land_fact_files`` or a refresh are not counted again.
    """
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        if rebuild_steps := [
            step
            for name, step in build_rebuild_steps(load, Inputs(spark, source)).items()
            if name not in load
        ]:
            run_in_parallel(spark, *rebuild_steps)
    run_stream(
        store,
        "uploads_to_report",
        pace.follow(spark, source, "csv_uploads"),
        _load_uploads,
        pace,
    )
    register_views(Inputs(spark, store.root))
    return spark.table(TARGET_VIEW)
