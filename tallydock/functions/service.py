"""Definitions of on time, in full and OTIF, and the additive aggregates that every rate is derived from."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallydock.functions.ratios import exact_ratio_sql, rate_sql

SERVICE_FLAGS = ("on_time", "in_full", "otif")

ON_TIME = "actual_delivery_date <= agreed_delivery_date"
IN_FULL = "delivery_qty >= order_qty"
SHORTFALL = "order_qty - delivery_qty"
DAYS_LATE = "datediff(actual_delivery_date, agreed_delivery_date)"
LEAD_DAYS = "datediff(agreed_delivery_date, order_placement_date)"

COUNT_EXPRS = {
    "total_order_lines": "count(*)",
    **{f"{flag}_lines": f"count_if({flag})" for flag in SERVICE_FLAGS},
}
AGGREGATE_EXPRS = {
    **COUNT_EXPRS,
    "ordered_qty": "sum(order_qty)",
    "delivered_qty": "sum(delivery_qty)",
}
RATE_EXPRS = {
    "line_fill_rate": rate_sql("in_full_lines", "total_order_lines"),
    "volume_fill_rate": exact_ratio_sql("delivered_qty", "ordered_qty"),
    **{
        f"{flag}_pct": rate_sql(f"{flag}_lines", "total_order_lines")
        for flag in SERVICE_FLAGS
    },
}


def service_flags() -> dict[str, Column]:
    """Return an order line's flags. If undelivered, ``on_time`` is null, as is ``otif`` unless there is a shortfall."""
    return {
        "on_time": F.expr(ON_TIME),
        "in_full": F.expr(IN_FULL),
        "otif": F.expr(f"{ON_TIME} AND {IN_FULL}"),
    }


def service_aggregates(quantities: bool = True) -> list[Column]:
    """Return aggregates for line counts and, optionally, quantity totals. Spark prunes any unused downstream."""
    return [
        F.expr(f"{aggregate} AS {name}")
        for name, aggregate in (AGGREGATE_EXPRS if quantities else COUNT_EXPRS).items()
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return sum expressions that roll up finer-grained aggregates, keeping their column names."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def flag_rate(flag: str) -> Column:
    """Return the fraction of aggregated lines with the flag true, as ``<flag>_pct``. A null flag counts as false."""
    return F.expr(RATE_EXPRS[f"{flag}_pct"]).alias(f"{flag}_pct")


def service_rates() -> dict[str, Column]:
    """Return the five reported rates, computed from the service aggregates."""
    return {name: F.expr(sql) for name, sql in RATE_EXPRS.items()}
