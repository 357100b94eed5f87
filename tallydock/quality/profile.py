"""Column profiling and duplicate impact analysis for staged data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.ratios import cast_amount, rate
from tallydock.model.inputs import Inputs
from tallydock.operators.columns import union_with_label
from tallydock.sources.staging import LINE_COLUMNS


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one profile row per string column, even for empty input, from a single count of raw value frequencies."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    frequencies = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(string_cols)), F.lit(None), F.lit(0)
    )
    return (
        frequencies.union(placeholder_df)
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_null"),
            F.expr("sum(IF(value = '', count, 0)) AS n_empty"),
            F.expr("sum(IF(value <> trim(value), count, 0)) AS n_padded"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )


def measure_duplicate_impact(lines: DataFrame) -> DataFrame:
    """Compare monthly metrics before and after deduplicating lines on all id, date and quantity columns."""
    duplicate_qty = F.expr(
        "coalesce(sum((copies - 1) * delivery_qty) FILTER (WHERE copies > 1), 0)"
    )
    return (
        lines.groupBy(*LINE_COLUMNS, "month", "otif")
        .agg(F.expr("count(*) AS copies"))
        .groupBy("month")
        .agg(
            F.expr("sum(copies) AS all_lines"),
            F.expr("count(*) AS distinct_lines"),
            cast_amount(duplicate_qty).alias("surplus_delivery_qty"),
            rate("sum(IF(otif, copies, 0))", "sum(copies)").alias("otif_all"),
            rate("count_if(otif)", "count(*)").alias("otif_distinct"),
        )
    )


def staging_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each staged fact column: nulls, empty strings, padding, cardinality, length and most frequent value."""
    inputs = Inputs(spark, source)
    return union_with_label(
        {
            name: profile_text_columns(inputs.staged(name))
            for name in ("stg_fact_order_line", "stg_fact_aggregate")
        }
    )


def repeated_line_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report how duplicate lines affect each month's line count, delivered quantity and OTIF rate."""
    return measure_duplicate_impact(Inputs(spark, source).lines())
