"""Monthly customer metrics in long format, so adding a metric requires no schema change."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.ratios import cast_amount, exact_ratio
from tallydock.functions.service import DAYS_LATE
from tallydock.model.inputs import Inputs
from tallydock.reports.monthly import KPI_KEY


class Metric(NamedTuple):
    """A ratio of two SQL aggregates over clean lines."""

    name: str
    numerator: str
    denominator: str


STANDARD_METRICS = (
    Metric("line_fill_rate", "count_if(in_full)", "count(*)"),
    Metric("on_time_pct", "count_if(on_time)", "count(*)"),
    Metric("otif_pct", "count_if(otif)", "count(*)"),
    Metric("volume_fill_rate", "sum(delivery_qty)", "sum(order_qty)"),
    Metric("lines_per_order", "count(*)", "count(DISTINCT order_id)"),
    Metric(
        "avg_days_late",
        f"sum({DAYS_LATE}) FILTER (WHERE NOT on_time)",
        "count_if(NOT on_time)",
    ),
)


def compute_metrics(
    lines: DataFrame, metrics: Sequence[Metric], group_cols: Sequence[str] = KPI_KEY
) -> DataFrame:
    """Compute all metrics in a single aggregation, then unpivot to one row per group and metric."""
    metric_structs = [
        F.struct(
            F.lit(metric.name).alias("metric"),
            cast_amount(F.expr(f"coalesce({metric.numerator}, 0)")).alias("numerator"),
            cast_amount(F.expr(f"coalesce({metric.denominator}, 0)")).alias(
                "denominator"
            ),
        )
        for metric in metrics
    ]
    aggregated_df = lines.groupBy(*group_cols).agg(
        F.array(*metric_structs).alias("metrics")
    )
    metric_value = exact_ratio("numerator", "denominator", precision=18)
    return aggregated_df.select(*group_cols, F.inline("metrics")).withColumn(
        "metric_value", metric_value
    )


def kpi_metric_table(
    spark: SparkSession, source: str, metrics: Sequence[Metric] = STANDARD_METRICS
) -> DataFrame:
    """Report the given metrics per month and customer, each with its numerator and denominator."""
    return compute_metrics(Inputs(spark, source).lines(), metrics)
