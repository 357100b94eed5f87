"""All-or-nothing loading of order lines per load date, for teams that prefer delayed data to a partial load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.inputs import Inputs
from tallydock.model.lines import clean_lines, parse_lines, validation_counts
from tallydock.model.tables import CLEAN_LINE_SCHEMA
from tallydock.operators.columns import row_hash
from tallydock.session import run_in_parallel
from tallydock.sources.files import materialize
from tallydock.sources.staging import LINE_COLUMNS
from tallydock.sources.warehouse import Load, Table, Warehouse, collect_month_partitions

GATED_LINES = Table(
    "gated_order_line", f"{CLEAN_LINE_SCHEMA}, load_date date", by_month=True
)
LOAD_VALIDATION_RESULTS = Table(
    "load_verdicts",
    """load_date date, staged_rows bigint, dropped_rows bigint, unreadable_rows bigint, passed boolean,
    content_hash decimal(38,0)""",
)


def _content_hash() -> Column:
    """Return an order-independent checksum aggregate that is sensitive to row values and duplicate counts."""
    return F.sum(row_hash([*LINE_COLUMNS, "loaded_at"]).cast("decimal(28,0)")).alias(
        "content_hash"
    )


def _validate_daily_loads(staged_lines: DataFrame) -> DataFrame:
    """Return row counts per load date. A date passes if it has no unparseable rows; dropped rows do not fail it."""
    daily_counts = (
        parse_lines(staged_lines)
        .groupBy("load_date")
        .agg(*validation_counts(), _content_hash())
    )
    return daily_counts.selectExpr(
        "load_date",
        "landed_rows AS staged_rows",
        "dropped_rows",
        "rejected_rows AS unreadable_rows",
        "rejected_rows = 0 AS passed",
        "content_hash",
    )


def _filter_by_load_date(df: DataFrame, load_dates: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or exclude (``anti``) rows with the given load dates. Dates are few enough to broadcast."""
    return df.join(F.broadcast(load_dates.select("load_date")), "load_date", how)


def _validate_changed_days(
    staged_lines: DataFrame, previous_results: DataFrame
) -> DataFrame:
    """Return validation results for new or changed load dates. Unchanged dates are not parsed."""
    daily_hashes = staged_lines.groupBy("load_date").agg(_content_hash())
    unchanged_days = previous_results.join(daily_hashes, daily_hashes.columns, "semi")
    return _validate_daily_loads(
        _filter_by_load_date(staged_lines, unchanged_days, "anti")
    )


def _publish_days(
    load: Load,
    staged_lines: DataFrame,
    new_results: DataFrame,
    previous_results: DataFrame,
) -> None:
    """Remove previously published lines for the changed dates, and publish the lines of those that now pass."""
    stale_days = _filter_by_load_date(
        previous_results.where("passed"), new_results, "semi"
    )
    affected_months = collect_month_partitions(
        _filter_by_load_date(load.read(GATED_LINES), stale_days, "semi")
    )
    unchanged_lines = _filter_by_load_date(
        load.read(GATED_LINES, affected_months), new_results, "anti"
    )
    valid_lines = clean_lines(
        _filter_by_load_date(staged_lines, new_results.where("passed"), "semi")
    )
    load.append(
        GATED_LINES, unchanged_lines.unionByName(valid_lines), replacing=affected_months
    )


def strict_load_gate(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish each load date's lines only if none of them fail parsing.

    Only dates whose rows have changed are published or removed, so reruns are idempotent and corrected dates are
    picked up. Returns every stored validation result with its published line count.
    """
    staged = Inputs(spark, source).staged("stg_fact_order_line")
    store = Warehouse.at(spark, warehouse)
    staged_lines = staged.withColumn("load_date", F.col("loaded_at").cast("date"))
    with store.load() as load:
        previous_results = load.read(LOAD_VALIDATION_RESULTS)
        new_results = materialize(
            _validate_changed_days(staged_lines, previous_results)
        )
        run_in_parallel(
            spark,
            lambda: _publish_days(load, staged_lines, new_results, previous_results),
            lambda: load.replace(
                LOAD_VALIDATION_RESULTS,
                _filter_by_load_date(previous_results, new_results, "anti").unionByName(
                    new_results
                ),
            ),
        )
    snapshot = store.snapshot()
    published_counts = (
        snapshot.read(GATED_LINES)
        .groupBy("load_date")
        .agg(F.expr("count(*) AS published_rows"))
    )
    return (
        snapshot.read(LOAD_VALIDATION_RESULTS)
        .drop("content_hash")
        .join(published_counts, "load_date", "left")
        .fillna({"published_rows": 0})
    )
