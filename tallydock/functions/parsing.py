"""Parse dates, numbers, IDs and flags from raw strings. Unparseable input returns null instead of raising."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats: day-month-year from year 1000 on; up to nine integer digits and four decimals; up to 18 digits.
DATE_PATTERN = r"\A\d{1,2}+-\d{1,2}+-[1-9]\d{3}\z"
NUMBER_PATTERN = r"\A *+[+-]?+\d{1,9}+(?:\.\d{1,4}+)?+ *+\z"
WHOLE_NUMBER_PATTERN = r"\A *+\d{1,18}+ *+\z"

# Accepted values for a source flag, in lowercase.
TRUE_VALUES = ("1", "true", "t", "yes", "y")
FALSE_VALUES = ("0", "false", "f", "no", "n")


def parse_day_month_year(text: str) -> Column:
    """Parse a day-month-year date, with or without leading zeros.

    The parts are reordered and cast rather than parsed with a format string, which is faster and does not
    depend on the session's time parser policy.
    """
    return F.expr(f"""CASE WHEN {text} RLIKE r'{DATE_PATTERN}'
            THEN try_cast(array_join(reverse(split({text}, '-')), '-') AS DATE) END""")


def readable_number(text: str) -> Column:
    """Parse an exact decimal. Plain integers, the common case, skip the regex and the decimal parser."""
    return F.expr(f"""CASE
            WHEN octet_length({text}) <= 9 AND NOT contains({text}, '.')
                AND CAST(try_cast({text} AS INT) AS STRING) = {text}
                THEN CAST(try_cast({text} AS INT) AS DECIMAL(18,4))
            WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({text} AS DECIMAL(18,4))
        END""")


def percent_as_fraction(text: str) -> Column:
    """Parse a percentage as an exact fraction, e.g. '82.5' as 0.825."""
    return (readable_number(text) * F.expr("0.01BD")).cast("decimal(18,6)")


def whole_number(text: str) -> Column:
    """Parse a numeric ID as a BIGINT, ignoring surrounding spaces and leading zeros."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{WHOLE_NUMBER_PATTERN}' THEN try_cast({text} AS BIGINT) END"
    )


def _case_insensitive_in_sql(text: str, values: tuple[str, ...]) -> str:
    """Build an IN predicate over all case variants of the values, so one set lookup replaces a case conversion."""
    case_variants = {
        "".join(chars)
        for value in values
        for chars in product(*zip(value, value.upper()))
    }
    return f"{text} IN {tuple(sorted(case_variants))}"


def flag_from_text(text: str) -> Column:
    """Parse a boolean flag case-insensitively. Return null for unrecognized values, including padded ones."""
    is_true = _case_insensitive_in_sql(text, TRUE_VALUES)
    is_false = _case_insensitive_in_sql(text, FALSE_VALUES)
    return F.expr(f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END")


def strict_flag(text: str) -> Column:
    """Return true for exactly 't' and false for everything else, including null."""
    return F.expr(f"{text} <=> 't'")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or an empty string if none is."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
