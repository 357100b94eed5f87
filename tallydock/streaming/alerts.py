"""Streaming alerts, raised once per customer and month as soon as running OTIF falls below target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.ratios import rate
from tallydock.functions.service import sum_columns
from tallydock.model.inputs import Inputs
from tallydock.model.lines import clean_lines, drop_null_months, trim_and_filter_ids
from tallydock.operators.joins import KeySet, join_dimension
from tallydock.operators.running import add_grouped_running_totals
from tallydock.reports.monthly import KPI_KEY
from tallydock.session import run_in_parallel
from tallydock.sources.files import materialize
from tallydock.sources.warehouse import Load, Table, Warehouse, collect_month_partitions
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

MIN_LINES = 10

ALERTS = Table(
    "target_alerts",
    """month date, customer_id string, alerted_at timestamp_ntz, lines_at_alert bigint,
    otif_at_alert decimal(10,4), otif_target decimal(18,6)""",
    by_month=True,
)
PROGRESS = Table(
    "target_alert_progress",
    "month date, customer_id string, n_lines bigint, n_otif bigint",
    by_month=True,
)


def find_first_breaches(
    batch_counts: DataFrame, prior_totals: DataFrame, min_lines: int
) -> DataFrame:
    """Find when each customer-month first has at least ``min_lines`` lines and a running OTIF below target.

    ``prior_totals`` holds the counts from earlier batches. Its rows have a null timestamp, so they sort first,
    and a null target, so they never trigger an alert themselves.
    """
    combined_counts = batch_counts.unionByName(prior_totals, allowMissingColumns=True)
    return (
        add_grouped_running_totals(
            combined_counts,
            KPI_KEY,
            ["loaded_at"],
            {"lines_at_alert": "n_lines", "otif_so_far": "n_otif"},
        )
        .withColumn("otif_at_alert", rate("otif_so_far", "lines_at_alert"))
        .where(f"lines_at_alert >= {min_lines} AND otif_at_alert < otif_target")
        .groupBy(*KPI_KEY)
        .agg(
            F.expr(
                "min(struct(loaded_at AS alerted_at, lines_at_alert, otif_at_alert, otif_target)) AS alert"
            )
        )
        .select(*KPI_KEY, "alert.*")
    )


def _raise_alerts(
    load: Load, batch_df: DataFrame, targets: DataFrame, min_lines: int
) -> None:
    line_counts = (
        trim_and_filter_ids(drop_null_months(clean_lines(batch_df)), "customer_id")
        .groupBy(*KPI_KEY, "loaded_at")
        .agg(F.expr("count(*) AS n_lines"), F.expr("count_if(otif) AS n_otif"))
    )
    batch_counts = materialize(
        join_dimension(
            line_counts, targets, "customer_id", "otif_target", hot_keys=True
        )
    )
    months = collect_month_partitions(batch_counts)
    prior_totals = load.read(PROGRESS, months)
    updated_totals = (
        batch_counts.unionByName(prior_totals, allowMissingColumns=True)
        .groupBy(*KPI_KEY)
        .agg(*sum_columns("n_lines", "n_otif"))
    )

    def update_alerts() -> None:
        # Re-evaluate alerts that share a timestamp with lines in this batch, as they were based on partial data.
        batch_keys = KeySet(
            batch_counts.withColumnRenamed("loaded_at", "alerted_at"),
            [*KPI_KEY, "alerted_at"],
        )
        affected_folders = load.folders_holding(ALERTS, batch_keys.among, months)
        unaffected_alerts = batch_keys.outside(load.read(ALERTS, months))
        new_alerts = find_first_breaches(batch_counts, prior_totals, min_lines).join(
            unaffected_alerts, list(KPI_KEY), "anti"
        )
        load.rewrite(
            ALERTS,
            affected_folders,
            batch_keys.outside(load.scan(ALERTS, affected_folders)).unionByName(
                new_alerts
            ),
        )

    run_in_parallel(
        load.spark,
        update_alerts,
        lambda: load.append(PROGRESS, updated_totals, replacing=months),
    )


def stream_target_alerts(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    min_lines: int = MIN_LINES,
) -> DataFrame:
    """Alert once per customer and month when its running OTIF is below target, even if it recovers later.

    Lines must arrive in ``loaded_at`` order, but batch boundaries can fall anywhere. An alert at the latest
    timestamp is therefore provisional: it is updated or retracted if more lines with that timestamp arrive.
    Targets are reloaded for each micro-batch.
    """

    def process_batch(load: Load, batch_df: DataFrame) -> None:
        _raise_alerts(load, batch_df, Inputs(spark, source).targets(), min_lines)

    store = Warehouse.at(spark, warehouse)
    run_stream(
        store,
        "target_alerts",
        pace.follow(spark, source, "stg_fact_order_line"),
        process_batch,
        pace,
    )
    return store.read(ALERTS)
