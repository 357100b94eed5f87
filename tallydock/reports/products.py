"""Product reports: revenue, fill rates and Pareto analysis of shortfall value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.ratios import cast_amount, unrounded_ratio, exact_line_value
from tallydock.functions.service import SHORTFALL, service_rates, service_aggregates
from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months, trim_and_filter_ids
from tallydock.operators.joins import skew_aware_join, join_dimension
from tallydock.operators.running import assign_range_blocks, add_running_totals

# Cumulative percentage thresholds. A customer-product pair gets the first class whose threshold
# exceeds the cumulative share of the pairs ranked above it.
ABC_LIMITS = {"A": 80, "B": 95, "C": 100}


def revenue_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate quantity and revenue by product name and category, sorted by quantity sold descending.

    ``total_orders`` counts lines with a non-null order ID. Quantities are pre-aggregated by product ID before
    joining to prices, which loses no precision and reduces the join input to one row per product.
    """
    product_sales = lines.groupBy("product_id").agg(
        F.expr("count(order_id) AS order_lines"),
        F.expr("sum(delivery_qty) AS quantity"),
    )
    return (
        product_sales.join(products, "product_id")
        .groupBy("product_name", "category")
        .agg(
            F.expr("sum(order_lines) AS total_orders"),
            cast_amount(F.sum("quantity")).alias("total_quantity_sold"),
            cast_amount(F.sum(exact_line_value("quantity", "price_inr"))).alias(
                "total_revenue_inr"
            ),
            cast_amount(F.sum(exact_line_value("quantity", "price_usd"))).alias(
                "total_revenue_usd"
            ),
        )
        .orderBy(F.desc_nulls_first("total_quantity_sold"))
    )


def join_product_details(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join order lines to product name and category on an exact product ID match."""
    product_details = products.select("product_id", "product_name", "category")
    matched = skew_aware_join(
        lines.select("order_line_id", "product_id"), product_details, ["product_id"]
    )
    return matched.select("order_line_id", *product_details.columns)


def fill_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly fill rates for known products, ranked within category by ascending line fill rate."""
    customers_shorted = F.expr(
        "count(DISTINCT IF(NOT in_full, trim(customer_id), NULL)) AS customers_shorted"
    )
    monthly = (
        trim_and_filter_ids(drop_null_months(lines), "product_id")
        .groupBy("month", "product_id")
        .agg(*service_aggregates(), customers_shorted)
    )
    rank = F.rank().over(
        Window.partitionBy("month", "category").orderBy("line_fill_rate")
    )
    return join_dimension(
        monthly.withColumns(service_rates()),
        products,
        "product_id",
        "category",
        how="inner",
    ).select(
        "month",
        "product_id",
        "category",
        "total_order_lines",
        "line_fill_rate",
        "volume_fill_rate",
        "customers_shorted",
        rank.alias("rank_in_category"),
    )


def ranked_shortfalls(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank customer-product pairs by shortfall value, with cumulative share and ABC class.

    The ranking is global, but row numbers and running totals are computed in a separate task for each range.
    """
    group_keys = ("customer_id", "product_id")
    shortfalls = (
        trim_and_filter_ids(lines, *group_keys)
        .where("NOT in_full")
        .groupBy(*group_keys)
        .agg(F.expr(f"sum({SHORTFALL}) AS short_qty"))
    )
    shortfall_values = (
        join_dimension(
            shortfalls, products, "product_id", "price_usd", how="inner", hot_keys=True
        )
        .select(
            *group_keys,
            cast_amount(exact_line_value("short_qty", "price_usd")).alias(
                "short_value_usd"
            ),
        )
        .where("short_value_usd > 0")
    )
    sort_order = [F.desc("short_value_usd"), *group_keys]
    blocks = assign_range_blocks(shortfall_values, sort_order)
    ranked = add_running_totals(
        blocks, sort_order, {"row_position": "1L", "value_so_far": "short_value_usd"}
    )
    when_clauses = " ".join(
        f"WHEN 100 * (value_so_far - short_value_usd) < {limit} * total_value THEN '{name}'"
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.withColumn(
        "total_value", blocks.agg(F.sum("short_value_usd")).scalar()
    ).select(
        *group_keys,
        "short_value_usd",
        "row_position",
        unrounded_ratio("value_so_far", "total_value").alias("cumulative_share"),
        F.expr(f"CASE {when_clauses} END AS abc_class"),
    )


def product_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Report quantity sold and INR and USD revenue per product from the hosted order lines."""
    inputs = Inputs(spark, source)
    return revenue_by_product(inputs.hosted_lines(), inputs.products())


def product_revenue_trimmed(spark: SparkSession, source: str) -> DataFrame:
    """Report product revenue after trimming product IDs, so that space-padded IDs still match in the join."""
    inputs = Inputs(spark, source)
    return revenue_by_product(
        trim_and_filter_ids(inputs.hosted_lines(), "product_id"), inputs.products()
    )


def line_product_names(spark: SparkSession, source: str) -> DataFrame:
    """Return hosted order lines joined to their product name and category."""
    inputs = Inputs(spark, source)
    return join_product_details(inputs.hosted_lines(), inputs.products())


def product_fill_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly line and volume fill rates per product, ranked within category."""
    inputs = Inputs(spark, source)
    return fill_by_product(inputs.lines(), inputs.products())


def shortfall_pareto(spark: SparkSession, source: str) -> DataFrame:
    """Run a Pareto (ABC) analysis of shortfall value by customer and product."""
    inputs = Inputs(spark, source)
    return ranked_shortfalls(inputs.lines(), inputs.products())
