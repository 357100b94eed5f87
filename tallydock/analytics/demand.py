"""Monthly demand forecasts per product.

Total demand is stable while per-product demand is noisy, so the two are forecast separately. The total is that of the
same month last year, scaled by recent year-over-year growth. Each product's share follows an annual seasonal curve,
fitted by a ridge regression that shrinks the seasonality of products with few lines.
"""

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import REPORTING_DATE, month_start
from tallydock.functions.ratios import exact_ratio
from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months, trim_and_filter_ids
from tallydock.sources.files import materialize

_log = logging.getLogger(__name__)

BASELINE_MONTHS = 3
HALF_LIFE_MONTHS = 48
SEASONALITY_PRIOR_LINES = 25

_QUARTER_START = month_start(REPORTING_DATE, -2)


def aggregate_monthly_demand(lines: DataFrame) -> DataFrame:
    """Return the ordered quantity and line count per product and placement month."""
    grouped = trim_and_filter_ids(drop_null_months(lines), "product_id").groupBy(
        "product_id", "month"
    )
    return grouped.agg(
        F.expr("sum(order_qty) AS demand"), F.expr("count(*) AS n_lines")
    )


def _forecast_total_demand(totals: dict[int, float], horizon: int) -> float:
    """Forecast total demand from totals keyed by age in months. Falls back to the recent mean without prior-year demand."""
    prior_year_total = totals.get(12 - horizon % 12, 0)
    if prior_year_total <= 0:
        return (
            sum(totals.get(age, 0) for age in range(1, BASELINE_MONTHS + 1))
            / BASELINE_MONTHS
        )
    yoy_ratios = [
        totals[age] / totals[age + 12]
        for age in range(1, 13)
        if age in totals and totals.get(age + 12, 0) > 0
    ]
    return prior_year_total * (float(np.median(yoy_ratios)) if yoy_ratios else 1.0) ** (
        1 + horizon // 12
    )


def _product_forecast_sql(totals: dict[int, float], horizon: int) -> str:
    """Build a SQL aggregate over one product's history that forecasts its demand ``horizon`` months ahead.

    A past month's seasonal ``similarity`` is 1 for the same calendar month and -1 six months away. The product's
    share is regressed on it and predicted at 1.
    """
    ages = np.array(sorted(totals))
    weighted_totals = np.array([max(totals[age], 0) for age in ages]) * 0.5 ** (
        ages / HALF_LIFE_MONTHS
    )
    if not weighted_totals.sum():
        return "0D"
    similarities = np.cos(2 * np.pi * (ages + horizon) / 12)
    mean = np.average(similarities, weights=weighted_totals)
    variance = np.average((similarities - mean) ** 2, weights=weighted_totals)
    similarity = f"cos(2 * pi() * (age + {horizon}) / 12)"
    ridge_factor = f"sum(weight * n_lines) / ({variance}D * sum(weight * n_lines) + {SEASONALITY_PRIOR_LINES})"
    seasonal_demand = f"sum(weight * demand) + {1 - mean}D * {ridge_factor} * sum(weight * demand * ({similarity} - {mean}D))"
    return f"greatest(0D, ({seasonal_demand}) * {_forecast_total_demand(totals, horizon) / weighted_totals.sum()}D)"


def forecast_demand(demand: DataFrame, first_month: date, months: int) -> DataFrame:
    """Forecast demand from ``first_month`` on using only earlier months, with the trailing three-month mean as baseline."""
    history = (
        demand.where(F.col("month") < first_month)
        .withColumn("age", F.months_between(F.lit(first_month), "month").cast("int"))
        .withColumn("weight", F.pow(0.5, F.col("age") / HALF_LIFE_MONTHS))
    )
    totals = {
        age: float(total)
        for age, total in history.groupBy("age").sum("demand").collect()
    }
    forecast_exprs = [
        f"struct(DATE'{month_start(first_month, horizon)}' AS month, {_product_forecast_sql(totals, horizon)} AS forecast_qty)"
        for horizon in range(months)
    ]
    baseline = exact_ratio(
        f"sum(IF(age <= {BASELINE_MONTHS}, demand, 0))",
        str(BASELINE_MONTHS),
        precision=28,
    )
    return (
        history.groupBy("product_id")
        .agg(
            baseline.alias("baseline_qty"),
            F.expr(f"array({', '.join(forecast_exprs)}) AS coming"),
        )
        .select("product_id", "baseline_qty", F.inline("coming"))
        .select("product_id", "month", "baseline_qty", "forecast_qty")
    )


def compute_forecast_errors(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Return the total absolute error of the forecast and the baseline for each forecast month that has actuals."""
    return (
        forecast.join(demand, ["product_id", "month"], "left")
        .groupBy("month")
        .agg(
            F.expr("double(sum(demand)) AS actual_qty"),
            F.expr("sum(abs(forecast_qty - zeroifnull(demand))) AS forecast_error"),
            F.expr(
                "double(sum(abs(baseline_qty - zeroifnull(demand)))) AS baseline_error"
            ),
        )
        .where("actual_qty IS NOT NULL")
    )


def _forecast_and_evaluate(
    spark: SparkSession, source: str, first_month: date, months: int
) -> tuple[DataFrame, DataFrame]:
    demand = materialize(aggregate_monthly_demand(Inputs(spark, source).lines()))
    forecast = forecast_demand(demand, month_start(first_month), months)
    return forecast, compute_forecast_errors(forecast, demand)


def product_demand_forecast(
    spark: SparkSession,
    source: str,
    first_month: date = _QUARTER_START,
    months: int = 3,
) -> DataFrame:
    """Forecast each product's ordered quantity, and log the errors for months that have actuals."""
    forecast, errors = _forecast_and_evaluate(spark, source, first_month, months)
    for row in sorted(errors.collect()):
        _log.info("demand forecast: %s", row.asDict())
    return forecast


def product_demand_errors(
    spark: SparkSession,
    source: str,
    first_month: date = _QUARTER_START,
    months: int = 3,
) -> DataFrame:
    """Backtest a forecast fitted on data before ``first_month``, returning monthly forecast and baseline errors."""
    return _forecast_and_evaluate(spark, source, first_month, months)[1]
