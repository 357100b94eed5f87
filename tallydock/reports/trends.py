"""Service-level trend reports.

Order lines are aggregated to one row per customer and day or month before windowing, so window partition
size is bounded by the number of periods, regardless of customer volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.periods import month_close_timestamp, month_index
from tallydock.functions.ratios import exact_ratio, rate
from tallydock.functions.service import (
    COUNT_EXPRS,
    SERVICE_FLAGS,
    flag_rate,
    sum_columns,
    service_aggregates,
)
from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months
from tallydock.reports.monthly import KPI_KEY, monthly_kpis, monthly_totals
from tallydock.sources.files import materialize


def month_on_month(kpis: DataFrame) -> DataFrame:
    """Compare each month's OTIF with the customer's previous active month, skipping any gaps."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    lag_columns = [
        F.lag(name).over(customer_window).alias(f"prev_{name}")
        for name in ("month", "otif_pct")
    ]
    with_previous = drop_null_months(kpis).select(*KPI_KEY, "otif_pct", *lag_columns)
    return with_previous.withColumn(
        "otif_change", F.expr("CAST(otif_pct - prev_otif_pct AS DECIMAL(10,4))")
    )


def trailing_rates(lines: DataFrame, days: int) -> DataFrame:
    """Compute each customer's rolling service rates over the ``days`` calendar days ending on each order date."""
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("order_placement_date"))
        .rangeBetween(1 - days, 0)
    )
    daily_keys = ["customer_id", "order_placement_date"]
    daily = (
        drop_null_months(lines)
        .groupBy(*daily_keys)
        .agg(*service_aggregates(), F.expr("count(*) AS day_lines"))
    )
    return daily.select(
        *daily_keys,
        "day_lines",
        *(F.sum(name).over(rolling_window).alias(name) for name in COUNT_EXPRS),
    ).select(
        *daily_keys,
        "day_lines",
        F.col("total_order_lines").alias(f"lines_{days}d"),
        *(flag_rate(flag).alias(f"{flag}_pct_{days}d") for flag in SERVICE_FLAGS),
    )


def year_to_date(lines: DataFrame) -> DataFrame:
    """Compute year-to-date KPIs per customer and month, with OTIF for the same period of the prior year.

    Each order is counted in the first month of the year in which it appears, which turns the distinct count
    into a running sum.
    """
    additive_columns = (
        "total_order_lines",
        "otif_lines",
        "ordered_qty",
        "delivered_qty",
    )
    first_month = F.min("month").over(
        Window.partitionBy("customer_id", "order_id", F.year("month"))
    )
    monthly = (
        drop_null_months(lines)
        .groupBy(*KPI_KEY, "order_id")
        .agg(*service_aggregates())
        .withColumn("first_month", first_month)
        .groupBy(*KPI_KEY)
        .agg(
            *sum_columns(*additive_columns),
            F.expr("count(order_id) FILTER (WHERE month = first_month) AS orders"),
        )
    )
    # Repartition by customer so the year-to-date and prior-year windows share a single shuffle.
    ytd_window = Window.partitionBy("customer_id", F.year("month")).orderBy("month")
    ytd_totals = monthly.repartition("customer_id").withColumns(
        {name: F.sum(name).over(ytd_window) for name in (*additive_columns, "orders")}
    )
    customer_window = Window.partitionBy("customer_id").orderBy(month_index("month"))
    prior_ytd = F.last(F.struct("month", "ytd_otif_pct")).over(
        customer_window.rangeBetween(Window.unboundedPreceding, -12)
    )
    return (
        ytd_totals.select(
            *KPI_KEY,
            F.col("total_order_lines").alias("ytd_lines"),
            F.col("orders").alias("ytd_orders"),
            flag_rate("otif").alias("ytd_otif_pct"),
            exact_ratio("delivered_qty", "ordered_qty").alias("ytd_volume_fill"),
        )
        .withColumn("past", prior_ytd)
        .withColumn(
            "prior_ytd_otif_pct",
            F.expr("IF(year(past.month) = year(month) - 1, past.ytd_otif_pct, NULL)"),
        )
        .drop("past")
    )


def restated_months(lines: DataFrame) -> DataFrame:
    """Return customer-months with late-arriving lines, comparing figures at month close with current figures."""
    return (
        drop_null_months(lines)
        .withColumn("in_time", F.col("loaded_at") < month_close_timestamp("month"))
        .groupBy(*KPI_KEY)
        .agg(
            F.expr("count_if(in_time) AS lines_at_close"),
            rate("count_if(in_time AND otif)", "count_if(in_time)").alias(
                "otif_at_close"
            ),
            F.expr("count(*) AS lines_final"),
            rate("count_if(otif)", "count(*)").alias("otif_final"),
            F.expr("max(loaded_at) AS last_loaded_at"),
        )
        .where("lines_final > lines_at_close")
        .selectExpr(
            "* EXCEPT (last_loaded_at)",
            "CAST(otif_final - otif_at_close AS DECIMAL(10,4)) AS otif_change",
            "last_loaded_at",
        )
    )


def rate_and_mix_effects(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in overall OTIF into rate and mix effects per customer.

    Customers with no lines in the previous month use that month's overall rate as their baseline. Monthly totals
    are safe to broadcast because there is only one row per month.
    """
    monthly = materialize(
        monthly_totals(drop_null_months(lines)).selectExpr(
            *KPI_KEY, "total_order_lines", "otif_lines"
        )
    )
    count_columns = ("lines_now", "otif_now", "lines_before", "otif_before")
    stacked_counts = monthly.selectExpr(
        "customer_id",
        f"""stack(2, month, total_order_lines, otif_lines, 0L, 0L,
            add_months(month, 1), 0L, 0L, total_order_lines, otif_lines) AS (month, {", ".join(count_columns)})""",
    )
    overall_totals = (
        stacked_counts.groupBy("month")
        .agg(*(F.sum(name).alias(f"all_{name}") for name in count_columns))
        .where("all_lines_now > 0 AND all_lines_before > 0")
    )
    current_share = "lines_now / all_lines_now"
    prev_share = "lines_before / all_lines_before"
    prev_overall_rate = "all_otif_before / all_lines_before"
    prev_rate = f"coalesce(try_divide(otif_before, lines_before), {prev_overall_rate})"
    return (
        stacked_counts.groupBy(*KPI_KEY)
        .agg(*sum_columns(*count_columns))
        .join(F.broadcast(overall_totals), "month")
        .selectExpr(
            *KPI_KEY,
            "lines_now",
            "lines_before",
            f"IF(lines_now > 0, {current_share} * (otif_now / lines_now - {prev_rate}), 0D) AS rate_effect",
            f"0D + ({current_share} - {prev_share}) * ({prev_rate} - {prev_overall_rate}) AS mix_effect",
        )
    )


def otif_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report each customer's monthly OTIF and the change from its previous active month."""
    return month_on_month(monthly_kpis(Inputs(spark, source).lines()))


def rolling_otif(spark: SparkSession, source: str, days: int = 30) -> DataFrame:
    """Report rolling service rates per customer and order date."""
    return trailing_rates(Inputs(spark, source).lines(), days)


def kpi_year_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Report year-to-date orders, OTIF and volume fill per customer and month, with prior-year OTIF."""
    return year_to_date(Inputs(spark, source).lines())


def kpi_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly customer KPIs that were restated because of late-arriving lines."""
    return restated_months(Inputs(spark, source).lines())


def otif_change_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each month's change in overall OTIF to customer-level rate and mix effects."""
    return rate_and_mix_effects(Inputs(spark, source).lines())
