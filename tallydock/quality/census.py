"""Row counts, date ranges, and reconciliation of staged rows by load outcome."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model import lines, orders
from tallydock.model.dimensions import DIMENSIONS, Dimension
from tallydock.model.inputs import Inputs
from tallydock.model.tables import LINE_FACT, ORDER_FACT
from tallydock.operators.columns import union_with_label

ROW_OUTCOMES = ("dropped", "rejected", "clashing", "merged", "loaded")


def date_bounds(date_column: str) -> list[Column]:
    """Return aggregates for the minimum and maximum of a date column."""
    return [
        F.expr(f"min({date_column}) AS first_date"),
        F.expr(f"max({date_column}) AS last_date"),
    ]


def summarize_table(df: DataFrame, date_column: str | None = None) -> DataFrame:
    """Return one row with the table's row count and, if ``date_column`` is given, its date range."""
    return df.agg(
        F.expr("count(*) AS n_rows"), *(date_bounds(date_column) if date_column else ())
    )


def _count_line_outcomes(staged: DataFrame) -> DataFrame:
    counts = lines.parse_lines(staged).agg(*lines.validation_counts())
    return counts.selectExpr(
        "dropped_rows", "rejected_rows", "0L", "0L", "clean_rows"
    ).toDF(*ROW_OUTCOMES)


def _count_report_outcomes(staged: DataFrame) -> DataFrame:
    distinct_order_count = f"count(DISTINCT IF({orders.IS_VALID}, order_id, NULL))"
    return orders.parse_reports(staged).selectExpr(
        f"count_if({orders.IS_DROPPED}) AS dropped",
        f"count_if({orders.IS_REJECTED}) AS rejected",
        "0L AS clashing",
        f"count_if({orders.IS_VALID}) - {distinct_order_count} AS merged",
        f"{distinct_order_count} AS loaded",
    )


def _count_dimension_outcomes(dimension: Dimension, staged: DataFrame) -> DataFrame:
    count_exprs = {
        "dropped": "sum(n_rows) FILTER (WHERE verdict = 'dropped')",
        "rejected": "sum(n_rows) FILTER (WHERE verdict = 'rejected')",
        "clashing": "sum(n_rows) FILTER (WHERE verdict = 'usable' AND NOT agreed)",
        "merged": "sum(n_rows - 1) FILTER (WHERE verdict = 'usable' AND agreed)",
        "loaded": "count_if(verdict = 'usable' AND agreed)",
    }
    per_key = dimension.per_key(dimension.judge(staged), "verdict")
    return per_key.selectExpr(
        *(f"coalesce({expr}, 0) AS {outcome}" for outcome, expr in count_exprs.items())
    )


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count each staging table's rows by outcome: dropped, rejected, conflicting, merged as a duplicate, or loaded."""
    inputs = Inputs(spark, source)
    outcome_counts = {
        "stg_fact_order_line": _count_line_outcomes(
            inputs.staged("stg_fact_order_line")
        ),
        "stg_fact_aggregate": _count_report_outcomes(
            inputs.staged("stg_fact_aggregate")
        ),
        **{
            dimension.staging: _count_dimension_outcomes(
                dimension, inputs.staged(dimension.staging)
            )
            for dimension in DIMENSIONS
        },
    }
    return union_with_label(outcome_counts).selectExpr(
        "table_name", f"{' + '.join(ROW_OUTCOMES)} AS staged", *ROW_OUTCOMES
    )


def date_range(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count and order placement date range of each fact table, to help detect mistyped years."""
    inputs = Inputs(spark, source)
    facts = {
        LINE_FACT.name: inputs.lines(),
        ORDER_FACT.name: inputs.orders(),
        "hosted_order_line": inputs.hosted_lines(),
    }
    return union_with_label(
        {
            name: summarize_table(df, "order_placement_date")
            for name, df in facts.items()
        }
    )
