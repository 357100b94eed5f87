"""Incrementally update a line fact table and its stored monthly KPIs, handling late and out-of-order data.

The streams are stateless, so no watermark is needed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.lines import clean_lines, get_rejected_lines
from tallydock.model.tables import LINE_FACT, REJECTED_LINE_SCHEMA, UPLOADED_LINES
from tallydock.model.uploads import (
    LINE_FEED,
    content_digest,
    inspect_uploads,
    to_staging_rows,
)
from tallydock.operators.joins import KeySet
from tallydock.plans.facts import add_to_line_fact, skip_rebuilt_files
from tallydock.plans.landing import build_quarantine_steps, splitting
from tallydock.plans.stored_kpis import FACT_KPIS, StoredKpis
from tallydock.session import run_in_parallel
from tallydock.sources.warehouse import Load, Table, Warehouse
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

UPLOADED_KPIS = StoredKpis(UPLOADED_LINES, "uploaded_kpi_customer_month")
UPLOADED_LINE_QUARANTINE = Table("uploaded_order_line_set_aside", REJECTED_LINE_SCHEMA)
INGESTED_FILES = Table(
    "uploaded_files", "digest string, upload_id bigint", rebalance=False
)


def _ingest_uploads(load: Load, uploads: DataFrame) -> None:
    uploads = uploads.where(F.col("feed") == LINE_FEED.name)
    files_df = uploads.groupBy(content_digest().alias("digest")).agg(
        F.expr("min(upload_id) AS upload_id")
    )
    new_files_df = load.append(
        INGESTED_FILES,
        files_df.join(load.read(INGESTED_FILES), "digest", "anti").dropna(),
    ).rows
    with splitting(inspect_uploads(uploads)) as routed:
        staged = KeySet(new_files_df, ["upload_id"]).among(
            to_staging_rows(routed, LINE_FEED)
        )
        run_in_parallel(
            load.spark,
            lambda: UPLOADED_KPIS.add(
                load, load.append(UPLOADED_LINES, clean_lines(staged))
            ),
            lambda: load.append(UPLOADED_LINE_QUARANTINE, get_rejected_lines(staged)),
            *build_quarantine_steps(load.append, routed, "uploaded"),
        )


def scheduled_kpi_refresh(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append new lines to the line fact table used by the reports, and refresh the stored monthly KPIs.

    Lines already loaded by a rebuild are skipped. Pass ``EVERY_15_MINUTES`` as ``pace`` to keep the stream running
    on a 15-minute trigger.
    """
    store = Warehouse.at(spark, warehouse)
    stream_source = pace.follow(
        spark,
        source,
        "stg_fact_order_line",
        prepare=partial(skip_rebuilt_files, store, LINE_FACT),
    )
    run_stream(store, "kpi_refresh", stream_source, add_to_line_fact, pace)
    with store.load() as load:
        FACT_KPIS.catch_up(load)
    return FACT_KPIS.read(store.snapshot())


def stream_uploads_to_kpi(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream uploaded order line files directly into stored monthly KPIs, deduplicating files by content."""
    store = Warehouse.at(spark, warehouse)
    run_stream(
        store,
        "uploads_to_kpi",
        pace.follow(spark, source, "csv_uploads"),
        _ingest_uploads,
        pace,
    )
    return UPLOADED_KPIS.read(store.snapshot())
