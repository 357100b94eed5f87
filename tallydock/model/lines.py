"""Parse and validate raw order lines into typed rows with service flags.

A staged line is *dropped* if it lacks a quantity or the agreed date, *rejected* if any date or quantity is
unparseable, and *clean* otherwise. Unparseable text is never coerced to null, because a null delivery date would
mean "not delivered" and silently lower the service rates. Duplicates are kept and ids are not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.parsing import concat_matching_names
from tallydock.functions.periods import truncate_to_month
from tallydock.functions.service import SERVICE_FLAGS, service_flags
from tallydock.operators.columns import parse_columns, unreadable
from tallydock.sources.staging import LINE_DATES, LINE_QUANTITIES

_PARSED_COLUMNS = LINE_DATES + LINE_QUANTITIES
_VALUE_COLUMNS = [f"{name}_value" for name in _PARSED_COLUMNS]

IS_DROPPED = (
    "(order_qty IS NULL OR delivery_qty IS NULL OR agreed_delivery_date IS NULL)"
)
_IS_UNPARSEABLE = f"({' OR '.join(map(unreadable, _PARSED_COLUMNS))})"
IS_REJECTED = f"(NOT {IS_DROPPED} AND {_IS_UNPARSEABLE})"
IS_CLEAN = f"(NOT {IS_DROPPED} AND NOT {_IS_UNPARSEABLE})"


def parse_lines(staged: DataFrame) -> DataFrame:
    """Add parsed value columns so rows can be filtered with ``IS_DROPPED``, ``IS_REJECTED`` and ``IS_CLEAN``."""
    return parse_columns(staged, LINE_DATES, LINE_QUANTITIES)


def validation_counts() -> list[Column]:
    """Return aggregate expressions that count the total, dropped, rejected and clean rows of ``parse_lines``."""
    conditions = {
        "landed_rows": "true",
        "dropped_rows": IS_DROPPED,
        "rejected_rows": IS_REJECTED,
        "clean_rows": IS_CLEAN,
    }
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def clean_lines(staged: DataFrame) -> DataFrame:
    """Return clean, typed lines with their service flags and placement month. Other staged columns pass through."""
    columns = [
        f"{name}_value AS {name}" if name in _PARSED_COLUMNS else name
        for name in staged.columns
    ]
    typed_lines = parse_lines(staged).where(IS_CLEAN).selectExpr(*columns)
    return typed_lines.withColumns(
        {**service_flags(), "month": truncate_to_month("order_placement_date")}
    )


def invalid_column_names() -> Column:
    """Return an expression listing the columns of a row that failed to parse."""
    return concat_matching_names(
        {name: F.expr(unreadable(name)) for name in _PARSED_COLUMNS}
    )


def get_rejected_lines(staged: DataFrame) -> DataFrame:
    """Return the raw rejected rows, with their invalid columns listed in ``bad_columns``."""
    return (
        parse_lines(staged)
        .where(IS_REJECTED)
        .withColumn("bad_columns", invalid_column_names())
        .drop(*_VALUE_COLUMNS)
    )


def trim_and_filter_ids(lines: DataFrame, *id_columns: str) -> DataFrame:
    """Drop lines with a null in any of ``id_columns``, then trim those columns."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in id_columns)
    return lines.where(all_not_null).withColumns(
        {name: F.trim(name) for name in id_columns}
    )


def drop_null_months(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``month``."""
    return df.where("month IS NOT NULL")


def aggregate_to_orders(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per order, with ``n_lines`` and each flag true only if it is true on every line."""
    flag_aggs = [
        F.expr(f"bool_and({flag} IS TRUE) AS {flag}") for flag in SERVICE_FLAGS
    ]
    by_order = lines.where("order_id IS NOT NULL").groupBy(*within, "order_id")
    return by_order.agg(F.expr("count(*) AS n_lines"), *flag_aggs)
