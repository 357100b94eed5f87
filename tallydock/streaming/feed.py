"""Streaming jobs on the order line feed: load monitoring in 15-minute windows, and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import truncate_to_month
from tallydock.functions.service import sum_columns
from tallydock.model.lines import IS_CLEAN, parse_lines, validation_counts
from tallydock.operators.columns import parse_columns
from tallydock.operators.joins import KeySet, build_range_filter
from tallydock.operators.upsert import upsert
from tallydock.sources.files import materialize
from tallydock.sources.staging import LINE_COLUMNS, columns_ddl
from tallydock.sources.warehouse import Load, Table, Warehouse, collect_month_partitions
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

WINDOW_DURATION = "15 minutes"
STALE_AFTER_DAYS = 7

_WINDOW_KEY = ("month", "slot_start")
_WINDOW_COUNT_COLUMNS = (
    "landed_rows",
    "dropped_rows",
    "rejected_rows",
    "clean_rows",
    "stale_rows",
)

LOAD_MONITOR = Table(
    "load_monitor",
    f"slot_start timestamp_ntz, {columns_ddl(_WINDOW_COUNT_COLUMNS, 'bigint')}, month date",
    by_month=True,
)
DISTINCT_LINES = Table(
    "distinct_order_line",
    f"{columns_ddl(LINE_COLUMNS)}, first_loaded_at timestamp_ntz, month date",
    by_month=True,
    sort_by="order_id",
)


def count_rows_per_window(staged: DataFrame) -> DataFrame:
    """Count rows per window by validation status, plus stale rows (clean rows loaded long after delivery)."""
    days_since_delivery = (
        "datediff(CAST(loaded_at AS DATE), actual_delivery_date_value)"
    )
    stale_count = F.expr(
        f"count_if({IS_CLEAN} AND {days_since_delivery} > {STALE_AFTER_DAYS}) AS stale_rows"
    )
    counts_df = (
        parse_lines(staged)
        .groupBy(F.window("loaded_at", WINDOW_DURATION))
        .agg(*validation_counts(), stale_count)
    )
    return counts_df.selectExpr("window.start AS slot_start", "* EXCEPT (window)")


def _upsert_window_counts(load: Load, staged: DataFrame) -> None:
    counts_df = count_rows_per_window(staged).withColumn(
        "month", truncate_to_month("slot_start")
    )
    upsert(
        load,
        LOAD_MONITOR,
        counts_df,
        _WINDOW_KEY,
        lambda df: df.groupBy(*_WINDOW_KEY).agg(*sum_columns(*_WINDOW_COUNT_COLUMNS)),
    )


def _append_new_lines(load: Load, staged: DataFrame) -> None:
    """Append lines that are not already stored, scanning only the batch's placement months and order id ranges."""
    deduped_df = staged.groupBy(*LINE_COLUMNS).agg(
        F.expr("min(loaded_at) AS first_loaded_at")
    )
    parsed_df = parse_columns(deduped_df, dates=["order_placement_date"])
    incoming_df = parsed_df.withColumn(
        "month", truncate_to_month("order_placement_date_value")
    )
    if load.folders(DISTINCT_LINES):
        incoming_df = materialize(incoming_df)
        existing_df = load.read(
            DISTINCT_LINES, collect_month_partitions(incoming_df)
        ).where(build_range_filter(incoming_df, "order_id"))
        duplicates_df = materialize(
            KeySet(incoming_df, LINE_COLUMNS).among(existing_df)
        )
        incoming_df = KeySet(duplicates_df, LINE_COLUMNS).outside(incoming_df)
    load.append(DISTINCT_LINES, incoming_df)


def stream_load_monitor(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count landed, dropped, rejected, clean and stale rows in each 15-minute window of the order line feed.

    Each batch adds its counts to the stored windows, so late data is always counted and the latest window is visible immediately.
    """
    store = Warehouse.at(spark, warehouse)
    stream_source = pace.follow(spark, source, "stg_fact_order_line")
    run_stream(store, "load_monitor", stream_source, _upsert_window_counts, pace)
    return store.read(LOAD_MONITOR).drop("month")


def stream_line_dedup(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate order lines on their raw values, no matter how often or how late they are resent.

    Without a watermark the deduplication state grows as large as the feed, so duplicates are looked up in the
    output table instead of the state store.
    """
    store = Warehouse.at(spark, warehouse)
    stream_source = pace.follow(spark, source, "stg_fact_order_line")
    run_stream(store, "line_dedup", stream_source, _append_new_lines, pace)
    return store.read(DISTINCT_LINES).drop("month")
