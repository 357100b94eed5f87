"""Forecast each customer's OTIF rate for the coming month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import REPORTING_DATE, month_start
from tallydock.functions.ratios import rate
from tallydock.model.inputs import Inputs
from tallydock.model.lines import trim_and_filter_ids
from tallydock.operators.joins import join_dimension
from tallydock.reports.monthly import monthly_totals
from tallydock.sources.files import materialize

HALF_LIFE_MONTHS = 48
PRIOR_LINES = 12


def forecast_otif(lines: DataFrame, targets: DataFrame, month: date) -> DataFrame:
    """Forecast each customer's OTIF rate for ``month`` from the lines placed before it.

    A single month is mostly noise for a small customer, so the forecast is a recency-weighted rate over the full
    history, smoothed with a prior of ``PRIOR_LINES`` lines at the overall rate across customers.
    """
    weight = F.pow(0.5, F.months_between(F.lit(month), "month") / HALF_LIFE_MONTHS)
    customer_totals = materialize(
        monthly_totals(
            trim_and_filter_ids(lines, "customer_id").where(F.col("month") < month)
        )
        .groupBy("customer_id")
        .agg(
            rate("max_by(otif_lines, month)", "max_by(total_order_lines, month)").alias(
                "last_otif_pct"
            ),
            F.sum(weight * F.col("otif_lines")).alias("hits"),
            F.sum(weight * F.col("total_order_lines")).alias("evidence"),
        )
    )
    overall_rate = customer_totals.selectExpr(
        "coalesce(try_divide(sum(hits), sum(evidence)), 0.5)"
    ).scalar()
    smoothed_rate = (F.col("hits") + PRIOR_LINES * overall_rate) / (
        F.col("evidence") + PRIOR_LINES
    )
    forecasts = customer_totals.select(
        "customer_id", "last_otif_pct", smoothed_rate.alias("forecast_otif")
    )
    with_targets = join_dimension(forecasts, targets, "customer_id", "otif_target")
    return with_targets.withColumn("at_risk", F.expr("forecast_otif < otif_target"))


def otif_forecast(
    spark: SparkSession, source: str, month: date = REPORTING_DATE
) -> DataFrame:
    """Forecast each customer's OTIF for a month, and flag those expected to miss their target."""
    inputs = Inputs(spark, source)
    return forecast_otif(inputs.lines(), inputs.targets(), month_start(month))
