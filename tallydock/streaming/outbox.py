"""Write each customer's monthly OTIF message to an outbox once, at month close. This module does not send them.

Month close uses event time, not processing time: a month closes once any row has a load time at or after its cutoff.
Replaying the feed therefore produces the same messages as the original run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import (
    MIN_DATE_SENTINEL,
    timestamp_ntz_literal,
    month_close_timestamp,
    month_label,
)
from tallydock.functions.service import flag_rate, sum_columns
from tallydock.functions.wording import format_customer, format_percent
from tallydock.model.inputs import Inputs
from tallydock.model.lines import clean_lines, trim_and_filter_ids
from tallydock.operators.joins import join_dimension
from tallydock.reports.monthly import KPI_KEY
from tallydock.session import run_in_parallel
from tallydock.sources.files import materialize
from tallydock.sources.warehouse import Load, Table, Warehouse
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream

OUTBOX = Table(
    "report_outbox",
    """month date, customer_id bigint, customer_name string, total_order_lines bigint, otif_pct decimal(10,4),
    otif_target decimal(18,6), meet_otif boolean, message string""",
    by_month=True,
)
OPEN_MONTHS = Table(
    "report_outbox_pending",
    "month date, customer_id string, total_order_lines bigint, otif_lines bigint",
)

_WATERMARK_KEY = f"feed_time:{OUTBOX.name}"


def build_monthly_messages(
    counts: DataFrame, customers: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build one message per known customer and month from the monthly line counts."""
    customer_counts_df = join_dimension(
        counts,
        customers,
        "customer_id",
        "customer_id AS number",
        "customer_name",
        how="inner",
    )
    summary_text = F.format_string(
        "Service report for %s, %s: %s of %,d order lines arrived on time and in full.",
        format_customer("number", "customer_name"),
        month_label("month"),
        format_percent("otif_pct"),
        "total_order_lines",
    )
    comparison_text = F.expr(
        "IF(meet_otif, 'This meets the agreed ', 'This is below the agreed ')"
    )
    target_text = F.concat(comparison_text, format_percent("otif_target"), F.lit("."))
    return (
        join_dimension(customer_counts_df, targets, "customer_id", "otif_target")
        .withColumn("otif_pct", flag_rate("otif"))
        .withColumn("meet_otif", F.expr("otif_pct >= otif_target"))
        .withColumns(
            {
                "message": F.concat_ws(" ", summary_text, target_text),
                "customer_id": F.col("number"),
            }
        )
        .selectExpr(*OUTBOX.columns)
    )


def _add_batch_counts(
    counts: DataFrame, staged: DataFrame, watermark: Column
) -> DataFrame:
    """Add lines loaded before their month's close to ``counts``, unless the watermark has already reached that close."""
    month_close = month_close_timestamp("month")
    return (
        trim_and_filter_ids(clean_lines(staged), "customer_id")
        .where((F.col("loaded_at") < month_close) & (watermark < month_close))
        .selectExpr(
            *KPI_KEY, "1L AS total_order_lines", "IF(otif, 1L, 0L) AS otif_lines"
        )
        .unionByName(counts)
        .groupBy(*KPI_KEY)
        .agg(*sum_columns("total_order_lines", "otif_lines"))
    )


def _emit_closed_months(load: Load, staged: DataFrame, inputs: Inputs) -> None:
    """Add a batch to the open months' counts, and move newly closed months to the outbox."""
    previous_watermark = timestamp_ntz_literal(
        load.marks.get(_WATERMARK_KEY, MIN_DATE_SENTINEL)
    )
    counts_df, new_watermark = run_in_parallel(
        load.spark,
        lambda: materialize(
            _add_batch_counts(load.read(OPEN_MONTHS), staged, previous_watermark)
        ),
        lambda: staged.agg(
            F.greatest(F.max("loaded_at"), previous_watermark).cast("string")
        ).collect()[0][0],
    )
    is_closed = month_close_timestamp("month") <= timestamp_ntz_literal(new_watermark)
    run_in_parallel(
        load.spark,
        lambda: load.append(
            OUTBOX,
            build_monthly_messages(
                counts_df.where(is_closed), inputs.customers(), inputs.targets()
            ),
        ),
        lambda: load.replace(OPEN_MONTHS, counts_df.where(~is_closed)),
    )
    load.marks[_WATERMARK_KEY] = new_watermark


def monthly_report_outbox(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit each customer's monthly message exactly once, based on the lines loaded before month close.

    Lines must arrive in ``loaded_at`` order. The outbox is append-only.
    """

    def process_batch(load: Load, staged: DataFrame) -> None:
        _emit_closed_months(load, staged, Inputs(spark, source))

    store = Warehouse.at(spark, warehouse)
    run_stream(
        store,
        "report_outbox",
        pace.follow(spark, source, "stg_fact_order_line"),
        process_batch,
        pace,
    )
    return store.read(OUTBOX)
