"""Parse and deduplicate the carrier's inconsistently formatted order reports into one typed row per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.parsing import flag_from_text
from tallydock.functions.periods import truncate_to_month
from tallydock.functions.service import SERVICE_FLAGS, sum_columns
from tallydock.operators.columns import parse_columns, unreadable
from tallydock.operators.keys import deduplicate_by_key, prefer_latest, prefer_smallest

IS_DROPPED = "(order_id IS NULL)"
IS_REJECTED = f"(NOT {IS_DROPPED} AND {unreadable('order_placement_date')})"
IS_VALID = f"(NOT {IS_DROPPED} AND NOT {unreadable('order_placement_date')})"


def parse_reports(staged: DataFrame) -> DataFrame:
    """Add the parsed placement date so rows can be filtered with ``IS_DROPPED``, ``IS_REJECTED`` and ``IS_VALID``."""
    return parse_columns(staged, dates=["order_placement_date"])


def get_valid_reports(staged: DataFrame) -> DataFrame:
    """Return typed reports that have an order id and a valid or null date. Each counts as one version."""
    return (
        parse_reports(staged)
        .where(IS_VALID)
        .select(
            "order_id",
            "customer_id",
            F.col("order_placement_date_value").alias("order_placement_date"),
            *(flag_from_text(flag).alias(flag) for flag in SERVICE_FLAGS),
            "loaded_at",
            F.expr("1L AS versions"),
        )
    )


def winning_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate to one report per order, preferring the latest placement date (nulls first), then the latest load time.

    The remaining columns break ties, so the result does not depend on row order, and the outputs of separate
    loads can be combined and deduplicated again.
    """
    ordering = prefer_latest("order_placement_date", "loaded_at") + prefer_smallest(
        "customer_id", *SERVICE_FLAGS
    )
    columns = ["customer_id", "order_placement_date", *SERVICE_FLAGS, "loaded_at"]
    deduplicated = deduplicate_by_key(
        reports, ["order_id"], columns, ordering, *sum_columns("versions")
    )
    return deduplicated.withColumn("month", truncate_to_month("order_placement_date"))


def clean_orders(staged: DataFrame) -> DataFrame:
    """Return the latest valid report for each order in staging."""
    return winning_reports(get_valid_reports(staged))


def get_rejected_reports(staged: DataFrame) -> DataFrame:
    """Return the raw reports rejected for an unparseable date."""
    rejected = parse_reports(staged).where(IS_REJECTED)
    return rejected.selectExpr(*staged.columns, "'order_placement_date' AS bad_columns")
