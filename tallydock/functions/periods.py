"""Reporting calendar helpers, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOSING_DAY = 10

# Initial watermark for jobs that track landing times.
MIN_DATE_SENTINEL = "0000-01-01"

# Jobs that need a period or a cutoff take it as an argument and derive its default from this date.
REPORTING_DATE = date(2025, 12, 15)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def truncate_to_month(date_column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({date_column} AS DATE), 'month')")


def month_index(date_column: str) -> Column:
    """Convert a date to an integer month index, so that consecutive months differ by one."""
    return F.expr(f"year({date_column}) * 12 + month({date_column}) - 1")


def month_label(date_column: str) -> Column:
    """Format a date as YYYY-MM."""
    return F.expr(f"substring_index(CAST({date_column} AS STRING), '-', 2)")


def month_close_timestamp(month_column: str) -> Column:
    """Return a month's reporting cutoff: midnight at the start of ``CLOSING_DAY`` in the following month."""
    return F.expr(
        f"CAST(date_add(add_months({month_column}, 1), {CLOSING_DAY - 1}) AS TIMESTAMP_NTZ)"
    )


def timestamp_ntz_literal(value: date | str) -> Column:
    """Build a TIMESTAMP_NTZ literal from a date or a timestamp string."""
    return F.lit(str(value)).cast("timestamp_ntz")
