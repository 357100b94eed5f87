"""Checks for null, duplicate and orphan keys.

Every check aggregates by key before joining, so skewed keys add no join cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.parsing import whole_number
from tallydock.model.dimensions import (
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    TARGETS,
    Dimension,
)
from tallydock.model.inputs import Inputs
from tallydock.operators.columns import union_with_label
from tallydock.quality.census import date_bounds
from tallydock.sources import staging


def find_key_violations(
    df: DataFrame, key: Column, value_cols: Sequence[str]
) -> DataFrame:
    """Return null and duplicate keys, with their row counts and number of distinct ``value_cols`` combinations."""
    return (
        df.groupBy(key.alias("key_value"), *value_cols)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("key_value")
        .agg(F.expr("sum(copies) AS n_rows"), F.expr("count(*) AS n_versions"))
        .where("key_value IS NULL OR n_rows > 1")
    )


def find_unmatched_ids(
    lines: DataFrame, dimension_dfs: dict[Dimension, DataFrame]
) -> DataFrame:
    """Find the trimmed foreign keys missing from each dimension, in a single pass over the lines."""
    keys = dict.fromkeys(dimension.key for dimension in dimension_dfs)
    when_clauses = " ".join(
        f"WHEN '{key}' THEN array({', '.join(repr(d.name) for d in dimension_dfs if d.key == key)})"
        for key in keys
    )
    dimension_keys = {
        d.name: df.selectExpr(f"CAST({d.key} AS STRING) AS key_value")
        for d, df in dimension_dfs.items()
    }
    return (
        lines.unpivot("order_placement_date", list(keys), "key_name", "id")
        .groupBy("key_name", F.trim("id").alias("key_value"))
        .agg(F.expr("count(*) AS n_lines"), *date_bounds("order_placement_date"))
        .selectExpr(
            f"explode(CASE key_name {when_clauses} END) AS dim_name",
            "* EXCEPT (key_name)",
        )
        .join(
            union_with_label(dimension_keys, "dim_name"),
            ["dim_name", "key_value"],
            "anti",
        )
    )


def classify_product_id_matches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Classify each product id as an exact match, a match after trimming, unknown or unused (never ordered)."""
    line_counts = lines.groupBy("product_id").agg(F.expr("count(*) AS n_lines"))
    dimension_keys = products.selectExpr("product_id AS dim_product_id")
    return line_counts.join(
        dimension_keys, F.expr("trim(product_id) = dim_product_id"), "full"
    ).selectExpr(
        "coalesce(product_id, dim_product_id) AS product_id",
        "dim_product_id",
        """CASE WHEN n_lines IS NULL THEN 'unused' WHEN dim_product_id IS NULL THEN 'unknown'
            WHEN product_id = dim_product_id THEN 'exact' ELSE 'trimmed' END AS match_kind""",
        "coalesce(n_lines, 0) AS n_lines",
    )


def key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Report null and duplicate keys in the keyed staging tables, normalizing each key as its load does."""
    customer_key = F.coalesce(
        whole_number("customer_id").cast("string"), F.trim("customer_id")
    )
    checks = {
        CUSTOMERS.staging: (customer_key, staging.CUSTOMER_COLUMNS[1:]),
        PRODUCTS.staging: (F.trim("product_id"), staging.PRODUCT_COLUMNS[1:]),
        TARGETS.staging: (F.trim("customer_id"), staging.TARGET_COLUMNS[1:]),
        "stg_fact_aggregate": (F.col("order_id"), staging.ORDER_COLUMNS[1:]),
    }
    inputs = Inputs(spark, source)
    return union_with_label(
        {
            name: find_key_violations(inputs.staged(name), key, value_cols)
            for name, (key, value_cols) in checks.items()
        }
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report customer and product ids on clean lines that are missing from a dimension, with line counts."""
    inputs = Inputs(spark, source)
    return find_unmatched_ids(
        inputs.lines(),
        {dimension: inputs.members(dimension) for dimension in DIMENSIONS},
    )


def product_key_match(spark: SparkSession, source: str) -> DataFrame:
    """Check the hosted lines' product ids against the product dimension, flagging those that need trimming."""
    inputs = Inputs(spark, source)
    return classify_product_id_matches(inputs.hosted_lines(), inputs.products())
