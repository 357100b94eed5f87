"""Monthly service KPIs per customer, and other breakdowns of the same monthly aggregates.

Lines are grouped by placement month and raw customer id; a null month or id forms its own group.
The distinct order count shuffles on order id, so a high-volume customer is spread across all tasks
and does not cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import REPORTING_DATE, month_start
from tallydock.functions.ratios import cast_amount, unrounded_ratio
from tallydock.functions.service import SHORTFALL, service_rates, service_aggregates
from tallydock.model.inputs import Inputs

KPI_KEY = ("month", "customer_id")
KPI_RATES = (
    "line_fill_rate",
    "volume_fill_rate",
    "on_time_pct",
    "in_full_pct",
    "otif_pct",
)
KPI_COLUMNS = (*KPI_KEY, "total_order_lines", "total_orders", *KPI_RATES)

KPI_VIEW = "v_kpi_customer_month"
HOSTED_KPI_VIEW = "v_hosted_kpi_customer_month"


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view for SQL users and return the DataFrame."""
    df.createOrReplaceTempView(name)
    return df


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, quantities and order counts per month and customer. Spark prunes unused aggregates."""
    return lines.groupBy(*KPI_KEY).agg(
        *service_aggregates(), F.expr("count(DISTINCT order_id) AS total_orders")
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Compute line counts, order counts and the five service rates per month and customer."""
    return monthly_totals(lines).withColumns(service_rates()).selectExpr(*KPI_COLUMNS)


def unrounded_kpis(lines: DataFrame) -> DataFrame:
    """Compute the monthly KPIs with rates as unrounded doubles."""
    return monthly_totals(lines).select(
        *KPI_KEY,
        "total_order_lines",
        "total_orders",
        unrounded_ratio("in_full_lines", "total_order_lines").alias("line_fill_rate"),
        unrounded_ratio("delivered_qty", "ordered_qty").alias("volume_fill_rate"),
        unrounded_ratio("on_time_lines", "total_order_lines").alias("on_time_pct"),
        unrounded_ratio("otif_lines", "total_order_lines").alias("otif_pct"),
    )


def fill_comparison(lines: DataFrame) -> DataFrame:
    """Compare line and volume fill rates, with the short and over-delivered quantities that net out in volume fill."""
    short_qty = cast_amount(
        F.expr(f"coalesce(sum({SHORTFALL}) FILTER (WHERE delivery_qty < order_qty), 0)")
    )
    over_qty = cast_amount(
        F.expr(
            f"coalesce(-sum({SHORTFALL}) FILTER (WHERE delivery_qty > order_qty), 0)"
        )
    )
    return (
        lines.groupBy(*KPI_KEY)
        .agg(
            *service_aggregates(),
            short_qty.alias("short_qty"),
            over_qty.alias("over_qty"),
        )
        .withColumns(service_rates())
        .selectExpr(
            *KPI_KEY,
            "line_fill_rate",
            "volume_fill_rate",
            "try_cast(volume_fill_rate - line_fill_rate AS DECIMAL(10,4)) AS fill_difference",
            "short_qty",
            "over_qty",
        )
    )


def outcome_counts(lines: DataFrame) -> DataFrame:
    """Count lines that were OTIF, only on time, only in full or neither. An undelivered line is not on time."""
    return monthly_totals(lines).selectExpr(
        *KPI_KEY,
        "total_order_lines",
        "otif_lines AS both_met",
        "on_time_lines - otif_lines AS only_on_time",
        "in_full_lines - otif_lines AS only_in_full",
        "total_order_lines - on_time_lines - in_full_lines + otif_lines AS neither_met",
    )


def kpi_customer_month(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly order counts, fill rates and on-time, in-full and OTIF rates per customer."""
    return register_temp_view(monthly_kpis(Inputs(spark, source).lines()), KPI_VIEW)


def kpi_customer_month_raw(spark: SparkSession, source: str) -> DataFrame:
    """Report unrounded monthly customer KPIs for downstream calculations."""
    return unrounded_kpis(Inputs(spark, source).lines())


def hosted_kpi_customer_month(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly customer KPIs for the hosted lines, using their manually entered flags."""
    return register_temp_view(
        monthly_kpis(Inputs(spark, source).hosted_lines()), HOSTED_KPI_VIEW
    )


def kpi_current_month(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Report hosted KPIs for the month containing ``as_of`` (default: today). Only that month is scanned."""
    as_of = as_of or date.today()
    placement_date = F.col("order_placement_date")
    lines = Inputs(spark, source).hosted_lines()
    return monthly_kpis(
        lines.where(
            (placement_date >= month_start(as_of))
            & (placement_date < month_start(as_of, 1))
        )
    )


def kpi_reporting_month(spark: SparkSession, source: str) -> DataFrame:
    """Report hosted KPIs for the month containing ``REPORTING_DATE``, so results do not depend on the run date."""
    return kpi_current_month(spark, source, REPORTING_DATE)


def volume_vs_line(spark: SparkSession, source: str) -> DataFrame:
    """Compare volume and line fill rates per customer and month, showing where over-delivery masks shortfalls."""
    return fill_comparison(Inputs(spark, source).lines())


def ontime_infull_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down each customer's monthly lines by whether they were on time, in full, both or neither."""
    return outcome_counts(Inputs(spark, source).lines())
