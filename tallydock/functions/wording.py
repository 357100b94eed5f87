"""Format metrics and names for use in report text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_percent(fraction: str) -> Column:
    """Format a fraction as a percentage, e.g. 0.8125 as '81.3%'."""
    return F.expr(f"CAST(CAST(({fraction}) * 100 AS DECIMAL(20,1)) AS STRING) || '%'")


def format_percentage_points(change: str) -> Column:
    """Format the absolute change in a rate as percentage points, e.g. '2.5 points'."""
    return F.expr(
        f"CAST(CAST(abs({change}) * 100 AS DECIMAL(20,1)) AS STRING) || ' points'"
    )


def format_rate_change(change: str) -> Column:
    """Format a rate change with its direction, e.g. 'up 2.5 points', 'down 0.3 points' or 'unchanged'."""
    change_text = F.concat(
        F.expr(f"IF({change} > 0, 'up ', 'down ')"), format_percentage_points(change)
    )
    return F.when(F.expr(f"abs({change}) < 0.0005"), "unchanged").otherwise(change_text)


def format_customer(customer_id: str, name: str) -> Column:
    """Format a customer's name and ID, falling back to the ID alone if the name is null or empty."""
    id_label = f"'customer ' || trim(CAST({customer_id} AS STRING))"
    return F.expr(
        f"coalesce(nullif({name}, '') || ' (' || {id_label} || ')', {id_label})"
    )
