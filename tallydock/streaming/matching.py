"""Match the carrier's order reports to order lines loaded within a time window.

A stream-stream outer join would delay the latest reports until newer rows advanced its watermark, and would
emit every report-line pair for a busy order. Instead, the two feeds are unioned into one arrival log, and each batch
recomputes only the reports its rows can affect. Every report is visible immediately and stays up to date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import timestamp_ntz_literal, truncate_to_month
from tallydock.model.lines import clean_lines
from tallydock.operators.intervals import aggregate_nearby_events
from tallydock.operators.joins import KeySet
from tallydock.sources.files import materialize
from tallydock.operators.upsert import recent_day_partition, upsert
from tallydock.sources.warehouse import Load, Table, Warehouse
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

MATCH_WINDOW_SECONDS = 48 * 3600

_DAILY_PARTITION_DAYS = 7

# Both tables are partitioned by load month, and recent months also by load day.
ARRIVALS = Table(
    "order_arrivals",
    "order_id string, loaded_at timestamp_ntz, reported boolean, n_lines bigint, n_otif bigint, month date, day date",
    by_month=True,
    by_day=True,
)
MATCHES = Table(
    "order_line_matches",
    """order_id string, reported_at timestamp_ntz, matched_lines bigint, otif_lines bigint,
    first_line_at timestamp_ntz, month date, day date""",
    by_month=True,
    by_day=True,
    sort_by="order_id",
)


def match_lines_to_reports(reports: DataFrame, arrivals: DataFrame) -> DataFrame:
    """For each distinct order and load time in ``reports``, aggregate the order's lines within the match window."""
    lines_df = arrivals.where("n_lines > 0")
    totals_df = aggregate_nearby_events(
        reports,
        lines_df,
        "order_id",
        "loaded_at",
        MATCH_WINDOW_SECONDS,
        ["n_lines", "n_otif"],
    )
    return totals_df.toDF(
        "order_id", "reported_at", "matched_lines", "otif_lines", "first_line_at"
    )


def _filter_arrivals_in_window(
    arrivals: DataFrame, min_loaded_at: str, max_loaded_at: str, margin_seconds: int
) -> DataFrame:
    margin = F.expr(f"INTERVAL {margin_seconds} SECONDS")
    start = timestamp_ntz_literal(min_loaded_at) - margin
    end = timestamp_ntz_literal(max_loaded_at) + margin
    month_filter = F.col("month").between(
        F.trunc(start.cast("date"), "month"), end.cast("date")
    )
    day_filter = F.isnull("day") | F.col("day").between(
        start.cast("date"), end.cast("date")
    )
    return arrivals.where(
        month_filter & day_filter & F.col("loaded_at").between(start, end)
    )


def _match_batch(load: Load, batch: DataFrame) -> None:
    counts_df = batch.groupBy("order_id", "loaded_at").agg(
        F.expr("bool_or(is_report) AS reported"),
        F.expr("count_if(NOT is_report) AS n_lines"),
        F.expr("count_if(otif) AS n_otif"),
    )
    partition_columns = {
        "month": truncate_to_month("loaded_at"),
        "day": recent_day_partition("loaded_at", batch, _DAILY_PARTITION_DAYS),
    }
    incoming_df, months = load.append(
        ARRIVALS, counts_df.withColumns(partition_columns)
    )
    affected_df = candidates_df = incoming_df
    if months and load.before.folders(ARRIVALS):
        time_range = incoming_df.selectExpr(
            "CAST(min(loaded_at) AS STRING)", "CAST(max(loaded_at) AS STRING)"
        ).collect()[0]
        recent_df = _filter_arrivals_in_window(
            load.read(ARRIVALS), *time_range, 2 * MATCH_WINDOW_SECONDS
        )
        candidates_df = materialize(
            KeySet(incoming_df.select("order_id").distinct(), ["order_id"]).among(
                recent_df
            )
        )
        affected_df = _filter_arrivals_in_window(
            candidates_df, *time_range, MATCH_WINDOW_SECONDS
        )
    matches_df = match_lines_to_reports(
        affected_df.where("reported"), candidates_df
    ).withColumn("month", truncate_to_month("reported_at"))
    day_partition = recent_day_partition(
        "reported_at", incoming_df, _DAILY_PARTITION_DAYS
    )
    upsert(
        load,
        MATCHES,
        matches_df,
        ["month", "order_id", "reported_at"],
        day=day_partition,
    )


def _union_feeds(reports: DataFrame, staged_lines: DataFrame) -> DataFrame:
    lines_df = clean_lines(staged_lines).selectExpr(
        "order_id", "loaded_at", "false AS is_report", "otif"
    )
    combined_df = lines_df.union(
        reports.selectExpr("order_id", "loaded_at", "true AS is_report", "NULL AS otif")
    )
    return combined_df.where("order_id IS NOT NULL")


def stream_order_line_match(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count the lines loaded within 48 hours of each order report, including reports with no matching lines."""
    stream_source = pace.follow(
        spark, source, "stg_fact_aggregate", "stg_fact_order_line", prepare=_union_feeds
    )
    store = Warehouse.at(spark, warehouse)
    run_stream(store, "order_line_match", stream_source, _match_batch, pace)
    return store.read(MATCHES).drop("month", "day")
