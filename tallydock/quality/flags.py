"""Data quality checks on carrier-reported and manually entered service flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.service import SERVICE_FLAGS, service_flags
from tallydock.model.inputs import Inputs
from tallydock.model.lines import aggregate_to_orders
from tallydock.quality.census import date_bounds


def count_null_flags(orders: DataFrame) -> DataFrame:
    """Return one row with the order count, null count per flag, and date range. Only the order count is never null."""
    null_counts = [
        F.expr(f"sum(CAST({flag} IS NULL AS INT)) AS null_{flag}")
        for flag in SERVICE_FLAGS
    ]
    return orders.agg(
        F.expr("count(*) AS n_orders"),
        *null_counts,
        *date_bounds("order_placement_date"),
    )


def reconcile_reports_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each order's reported flags with those derived from its lines. Both join sides have one row per order."""
    derived = aggregate_to_orders(lines).withColumnsRenamed(
        {flag: f"lines_{flag}" for flag in SERVICE_FLAGS}
    )
    reported = orders.selectExpr(
        "order_id",
        *(f"{flag} AS reported_{flag}" for flag in SERVICE_FLAGS),
        "true AS has_report",
    )
    status = f"""CASE WHEN n_lines IS NULL THEN 'no_lines'
        WHEN has_report IS NULL THEN 'no_report'
        WHEN {" OR ".join(f"reported_{flag} <> lines_{flag}" for flag in SERVICE_FLAGS)} THEN 'differ'
        WHEN {" OR ".join(f"reported_{flag} IS NULL" for flag in SERVICE_FLAGS)} THEN 'incomplete'
        ELSE 'agree' END"""
    comparison = derived.join(reported, "order_id", "full")
    return comparison.withColumns(
        {"status": F.expr(status), "n_lines": F.zeroifnull("n_lines")}
    ).drop("has_report")


def compare_stored_and_computed_flags(lines: DataFrame) -> DataFrame:
    """Compare stored flags with those computed from each line's dates and quantities, per month and flag."""
    comparisons = [
        f"""struct('{flag}' AS flag_name, count(*) AS n_lines,
            count_if({flag} = computed_{flag}) AS n_agree,
            count_if({flag} AND NOT computed_{flag}) AS n_stored_only,
            count_if(computed_{flag} AND NOT {flag}) AS n_computed_only,
            count_if(computed_{flag} IS NULL) AS n_unknown)""" for flag in SERVICE_FLAGS
    ]
    return (
        lines.withColumns(
            {f"computed_{flag}": value for flag, value in service_flags().items()}
        )
        .groupBy("month")
        .agg(F.expr(f"array({', '.join(comparisons)}) AS flags"))
        .select("month", F.inline("flags"))
    )


def null_flag_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the order flags that are null because the reported value was missing or unrecognized."""
    return count_null_flags(Inputs(spark, source).orders())


def order_flag_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the carrier's report for each order with its lines, and find orders missing on either side."""
    inputs = Inputs(spark, source)
    return reconcile_reports_with_lines(inputs.orders(), inputs.lines())


def stored_flag_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly mismatches between the hosted table's manually entered flags and its dates and quantities."""
    return compare_stored_and_computed_flags(Inputs(spark, source).hosted_lines())
