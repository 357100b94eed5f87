"""Deterministic table previews and samples for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.dimensions import DIMENSIONS
from tallydock.model.inputs import Inputs
from tallydock.model.tables import ORDER_FACT
from tallydock.operators.columns import union_with_label
from tallydock.operators.ranking import top_n_rows


def preview(df: DataFrame, key: str, count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending key order, each serialized as a JSON object."""
    row_id = F.col(key).cast("string").alias("row_id")
    row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "true"}).alias(
        "row_json"
    )
    return top_n_rows(df, count, [key]).select("row_position", row_id, row_json)


def stratified_sample(lines: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` lines per month and stored OTIF flag, with a sampling weight for each.

    Lines are ordered by a seeded hash of their id, so the sample is independent of row order and task retries.
    """
    strata = lines.selectExpr(
        "struct(month, otif AS stored_otif) AS stratum", "order_line_id"
    )
    sampled_lines = top_n_rows(
        strata,
        size,
        [F.xxhash64(F.lit(seed), "order_line_id"), "order_line_id"],
        per=["stratum"],
    )
    stratum_sizes = strata.groupBy("stratum").agg(F.expr("count(*) AS stratum_lines"))
    return sampled_lines.join(stratum_sizes, "stratum").selectExpr(
        "stratum.*",
        "row_position AS draw_no",
        "order_line_id",
        "stratum_lines",
        f"stratum_lines / least(stratum_lines, {size}) AS weight",
    )


def table_previews(spark: SparkSession, source: str, count: int = 5) -> DataFrame:
    """Return a deterministic preview of the first ``count`` rows of each warehouse table."""
    inputs = Inputs(spark, source)
    tables = {
        dimension.name: (inputs.members(dimension), dimension.key)
        for dimension in DIMENSIONS
    }
    tables[ORDER_FACT.name] = (inputs.orders().drop("month"), "order_id")
    tables["hosted_order_line"] = (inputs.staged("hosted_order_line"), "order_line_id")
    return union_with_label(
        {name: preview(df, key, count) for name, (df, key) in tables.items()}
    )


def audit_sample(
    spark: SparkSession, source: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of hosted lines for auditing their flags against delivery documents."""
    return stratified_sample(Inputs(spark, source).hosted_lines(), size, seed)
