"""Delivery delay and overdue backlog reports by customer city."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.periods import REPORTING_DATE, month_start
from tallydock.functions.ratios import cast_amount
from tallydock.functions.service import DAYS_LATE, sum_columns
from tallydock.model.inputs import Inputs
from tallydock.operators.joins import join_dimension

DELAY_BANDS = {
    "early": "delay < 0",
    "on_the_day": "delay = 0",
    "late_1": "delay = 1",
    "late_2_3": "delay IN (2, 3)",
    "late_4_plus": "delay >= 4",
}
PERCENTILES = (50, 90, 99)

_TWO_YEARS_BACK = month_start(REPORTING_DATE, -23)
_MONTH_END = month_start(REPORTING_DATE, 1) - timedelta(days=1)


def delay_distribution(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Count delivered lines by delay band per month and city, with exact percentiles.

    Delays are whole days, so percentiles are computed from a small histogram, which avoids sorting the lines.
    """
    customer_delays = (
        lines.where("actual_delivery_date IS NOT NULL")
        .groupBy("month", "customer_id", F.expr(f"{DAYS_LATE} AS delay"))
        .agg(F.expr("count(*) AS n_lines"))
    )
    delays_with_city = join_dimension(customer_delays, customers, "customer_id", "city")
    histogram = delays_with_city.groupBy("month", "city", "delay").agg(
        *sum_columns("n_lines")
    )
    cumulative_window = Window.partitionBy("month", "city").orderBy("delay")
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("n_lines").over(cumulative_window),
                "total": F.sum("n_lines").over(unbounded_window),
            }
        )
        .groupBy("month", "city")
        .agg(
            F.expr("sum(n_lines) AS delivered_lines"),
            *(
                F.expr(f"sum(IF({condition}, n_lines, 0)) AS {name}")
                for name, condition in DELAY_BANDS.items()
            ),
            *(
                F.expr(
                    f"min(delay) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}_delay"
                )
                for p in PERCENTILES
            ),
            F.expr("max(delay) AS max_delay"),
        )
    )


def overdue_by_day(
    lines: DataFrame, customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each city's end-of-day backlog of lines undelivered past their agreed date, over the given period.

    To avoid exploding each line into one row per overdue day, deltas are emitted when lines enter and leave
    the backlog. A running sum of those deltas per city gives the backlog size.
    """
    start = f"DATE'{first_day}'"
    end = f"date_add(DATE'{last_day}', 1)"
    overdue_intervals = (
        lines.selectExpr(
            "customer_id",
            "order_qty",
            "agreed_delivery_date AS due",
            f"least(actual_delivery_date, {end}) AS cleared",
        )
        .where(f"due < cleared AND {start} < cleared")
        .groupBy("customer_id", "due", "cleared")
        .agg(F.expr("count(*) AS n"), F.expr("coalesce(sum(order_qty), 0) AS qty"))
    )
    backlog_cols = ("overdue_lines", "overdue_qty", "overdue_7_days")
    deltas = join_dimension(
        overdue_intervals, customers, "customer_id", "city"
    ).selectExpr(
        "city",
        f"""stack(3,
            greatest(due, {start}), n, qty, 0L,
            least(greatest(date_add(due, 7), {start}), cleared), 0L, NULL, n,
            cleared, -n, -qty, -n) AS (day, {", ".join(backlog_cols)})""",
    )
    city_window = Window.partitionBy("city").orderBy("day")
    return (
        deltas.groupBy("city", "day")
        .agg(*sum_columns(*backlog_cols))
        .withColumns(
            {
                "next_change": F.lead("day").over(city_window),
                **{name: F.sum(name).over(city_window) for name in backlog_cols},
            }
        )
        .where("overdue_lines > 0")
        .withColumn("overdue_qty", cast_amount(F.col("overdue_qty")))
        .selectExpr(
            "city",
            "day",
            *backlog_cols,
            "explode(sequence(0, datediff(next_change, day) - 1)) AS days_on",
        )
        .selectExpr("date_add(day, days_on) AS report_date", "city", *backlog_cols)
    )


def delivery_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report delivery delays per month and city, as counts by delay band and exact percentiles."""
    inputs = Inputs(spark, source)
    return delay_distribution(inputs.lines(), inputs.customers())


def daily_overdue_backlog(
    spark: SparkSession,
    source: str,
    first_day: date = _TWO_YEARS_BACK,
    last_day: date = _MONTH_END,
) -> DataFrame:
    """Report the count and quantity of hosted lines undelivered past their agreed date, per day and city."""
    inputs = Inputs(spark, source)
    return overdue_by_day(
        inputs.hosted_lines(), inputs.customers(), first_day, last_day
    )
