"""Ratios rounded once, half away from zero, from their exact value.

Floating-point and decimal division both round the quotient before it is rounded to the output
scale, which can move a value across a rounding boundary. Integer division avoids this double rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate_sql(count: str, total: str) -> str:
    return f"CAST((20000L * ({count}) + ({total})) DIV nullif(2L * ({total}), 0) * 0.0001BD AS DECIMAL(10,4))"


def rate(count: str, total: str) -> Column:
    """Return the ratio of two counts to four decimal places, or null if the total is zero."""
    return F.expr(rate_sql(count, total))


def exact_ratio_sql(
    numerator: str, denominator: str, precision: int = 10, scale: int = 4
) -> str:
    num, denom = f"({numerator})", f"({denominator})"
    unscaled_value = f"({2 * 10**scale} * abs{num} + abs{denom}) DIV (2 * abs{denom})"
    return f"""CASE WHEN abs{num} < abs{denom} * 2e{precision - scale}
        THEN try_cast({unscaled_value} * IF(({num} < 0) = ({denom} < 0), 1, -1) * 1e-{scale}BD
            AS DECIMAL({precision},{scale})) END"""


def exact_ratio(
    numerator: str, denominator: str, precision: int = 10, scale: int = 4
) -> Column:
    """Return the ratio of two signed decimals, or null if the denominator is zero or the result overflows."""
    return F.expr(exact_ratio_sql(numerator, denominator, precision, scale))


def unrounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def exact_line_value(quantity: str, price: str) -> Column:
    """Multiply quantity by price, preserving all eight decimal places.

    Spark reduces the scale of a product whose precision exceeds 38 digits, so both operands are first cast to
    the precision they need: a parsed price has at most nine integer digits.
    """
    return F.expr(f"CAST({quantity} AS DECIMAL(24,4)) * CAST({price} AS DECIMAL(13,4))")


def cast_amount(value: Column) -> Column:
    """Cast a quantity or monetary amount to four decimal places for reporting. Return null on overflow."""
    return value.try_cast("decimal(28,4)")
