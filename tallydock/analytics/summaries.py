"""Compact order line summaries: mergeable distinct counts, shortfall quantiles and the most frequent shortages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.service import SHORTFALL
from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months, trim_and_filter_ids
from tallydock.operators.ranking import top_n_rows
from tallydock.sources.warehouse import Table, Warehouse

PERIODS = ("month", "quarter", "year")
PERCENTILES = (50, 90, 99)

# 4,096 HLL registers give a standard error of 1.6%, and quantiles have a relative rank error of at most 0.1%.
HLL_LG_CONFIG_K = 12
QUANTILE_ACCURACY = 1000

PRODUCT_SKETCHES = Table(
    "product_month_sketches",
    "product_id string, total_order_lines bigint, orders binary, customers binary, month date",
    by_month=True,
)


def _hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values. They are hashed first because the sketch ignores empty strings."""
    return F.expr(
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_LG_CONFIG_K})"
    )


def build_monthly_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and HLL sketches of orders and customers (a few kilobytes each) per product and month."""
    return (
        trim_and_filter_ids(drop_null_months(lines), "product_id")
        .groupBy("product_id", "month")
        .agg(
            F.expr("count(*) AS total_order_lines"),
            _hll_sketch("order_id").alias("orders"),
            _hll_sketch("customer_id").alias("customers"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per product by month, quarter and year, using only the monthly sketches."""
    period_starts = ", ".join(
        f"'{period}', trunc(month, '{period}')" for period in PERIODS
    )
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({c})) AS approx_{c}")
        for c in ("orders", "customers")
    ]
    return (
        sketches.selectExpr(
            "*", f"stack({len(PERIODS)}, {period_starts}) AS (period, period_start)"
        )
        .groupBy("product_id", "period", "period_start")
        .agg(F.expr("sum(total_order_lines) AS total_order_lines"), *estimates)
    )


def estimate_shortfall_quantiles(lines: DataFrame) -> DataFrame:
    """Return approximate shortfall percentiles over each product's short lines, with the exact count and maximum."""
    fractions = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    estimates = [
        f"quantiles[{i}] AS p{percentile}_shortfall"
        for i, percentile in enumerate(PERCENTILES)
    ]
    return (
        lines.where("NOT in_full")
        .selectExpr(
            "trim(product_id) AS product_id",
            f"CAST({SHORTFALL} AS DECIMAL(18,4)) AS shortfall",
        )
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS short_lines"),
            F.expr(
                f"percentile_approx(shortfall, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles"
            ),
            F.expr("max(shortfall) AS max_shortfall"),
        )
        .selectExpr("product_id", "short_lines", *estimates, "max_shortfall")
    )


def find_top_shortage_pairs(lines: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` (customer, product) pairs by number of short lines, with the overall total.

    The counts are exact: pairs are so numerous and evenly distributed that a sketch's error would exceed the differences.
    The grand total is an extra grouping set in the same aggregation, and sorts first.
    """
    pair_keys = ["customer_id", "product_id"]
    pair_counts = (
        trim_and_filter_ids(lines, *pair_keys)
        .where("NOT in_full")
        .groupingSets([pair_keys, []], *pair_keys)
        .agg(F.expr("count(*) AS approx_short_lines"))
    )
    return (
        top_n_rows(pair_counts, count + 1, [F.desc("approx_short_lines"), *pair_keys])
        .withColumn(
            "total_short_lines", F.max("approx_short_lines").over(Window.partitionBy())
        )
        .where("row_position > 1")
        .selectExpr(
            "row_position - 1 AS row_position",
            *pair_keys,
            "approx_short_lines",
            "total_short_lines",
        )
    )


def approx_distinct_rollup(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct orders and customers per product by month, quarter and year."""
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        load.replace(
            PRODUCT_SKETCHES, build_monthly_sketches(Inputs(spark, source).lines())
        )
    return roll_up_sketches(store.read(PRODUCT_SKETCHES))


def approx_shortfall_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each product's median and tail shortfall as a guide to safety stock."""
    return estimate_shortfall_quantiles(Inputs(spark, source).lines())


def frequent_short_pairs(
    spark: SparkSession, source: str, count: int = 50
) -> DataFrame:
    """Return the (customer, product) pairs that are delivered short most often."""
    return find_top_shortage_pairs(Inputs(spark, source).lines(), count)
