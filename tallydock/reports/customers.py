"""Reports per customer and per retail chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.ratios import cast_amount, exact_ratio, rate, exact_line_value
from tallydock.functions.service import SHORTFALL, flag_rate, service_aggregates
from tallydock.model.inputs import Inputs
from tallydock.model.lines import drop_null_months, trim_and_filter_ids
from tallydock.operators.joins import join_dimension

PRICE_COLUMN_BY_CURRENCY = {"INR": "price_inr", "USD": "price_usd"}

_VALUED_QUANTITIES = {
    "ordered_value": "order_qty",
    "short_value": f"IF(NOT in_full, {SHORTFALL}, NULL)",
    "late_value": "IF(NOT on_time, delivery_qty, NULL)",
}


def orders_per_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Count distinct orders and sum delivered quantity for each customer id that exactly matches the dimension."""
    totals = lines.groupBy("customer_id").agg(
        F.expr("count(DISTINCT order_id) AS total_orders"),
        F.expr("try_sum(delivery_qty) AS total_delivery_qty"),
    )
    customer_names = customers.selectExpr(
        "CAST(customer_id AS STRING) AS customer_id", "customer_name"
    )
    totals_with_name = totals.join(customer_names, "customer_id")
    return totals_with_name.select(
        "customer_id", "customer_name", "total_orders", "total_delivery_qty"
    )


def yearly_service_by_chain(
    lines: DataFrame, customers: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute yearly service KPIs per chain, defined as all outlets that share a customer name."""
    yearly_totals = (
        trim_and_filter_ids(drop_null_months(lines), "customer_id")
        .groupBy("customer_id", F.year("month").alias("order_year"))
        .agg(*service_aggregates())
        .withColumn("outlet_pct", flag_rate("otif"))
    )
    chain_customers = customers.where("customer_name IS NOT NULL")
    outlets = join_dimension(
        yearly_totals,
        chain_customers,
        "customer_id",
        "customer_id AS outlet_id",
        "customer_name",
        how="inner",
    )
    lines_with_target_sql = (
        "sum(total_order_lines) FILTER (WHERE otif_target IS NOT NULL)"
    )
    return (
        join_dimension(outlets, targets, "customer_id", "otif_target")
        .groupBy("customer_name", "order_year")
        .agg(
            F.expr("count(*) AS outlets"),
            F.expr("sum(total_order_lines) AS total_order_lines"),
            rate("sum(otif_lines)", "sum(total_order_lines)").alias("otif_pct"),
            exact_ratio(
                "sum(otif_target * total_order_lines)", lines_with_target_sql, 18, 6
            ).alias("weighted_otif_target"),
            F.expr("count_if(outlet_pct < otif_target) AS outlets_below_target"),
            F.expr("min(struct(outlet_pct, outlet_id)).outlet_id AS worst_outlet_id"),
        )
    )


def values_in_customer_currency(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the ordered, shortfall and late delivery values at list price in the customer's currency.

    Values are aggregated in every currency first, so the customer dimension, which grows with the business,
    is joined to monthly totals instead of individual lines.
    """
    agg_exprs = [F.expr("count(*) AS n_lines")]
    for price_col in PRICE_COLUMN_BY_CURRENCY.values():
        agg_exprs.append(F.count(price_col).alias(f"lines_{price_col}"))
        for name, quantity in _VALUED_QUANTITIES.items():
            agg_exprs.append(
                F.sum(exact_line_value(quantity, price_col)).alias(
                    f"{name}_{price_col}"
                )
            )

    def select_by_currency(name: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{currency}' THEN {name}_{price_col}"
            for currency, price_col in PRICE_COLUMN_BY_CURRENCY.items()
        )
        return f"coalesce(CASE currency {when_clauses} END, 0)"

    priced_lines = join_dimension(
        trim_and_filter_ids(lines, "customer_id"),
        products,
        "product_id",
        *PRICE_COLUMN_BY_CURRENCY.values(),
        hot_keys=True,
    )
    monthly_values = priced_lines.groupBy("month", "customer_id").agg(*agg_exprs)
    return join_dimension(
        monthly_values,
        customers,
        "customer_id",
        "customer_id AS number",
        "currency",
        how="inner",
    ).select(
        "month",
        F.col("number").alias("customer_id"),
        "currency",
        *(
            cast_amount(F.expr(select_by_currency(name))).alias(name)
            for name in _VALUED_QUANTITIES
        ),
        F.expr(f"n_lines - {select_by_currency('lines')} AS unpriced_lines"),
    )


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report order count and delivered quantity per known customer, from the hosted lines."""
    inputs = Inputs(spark, source)
    return orders_per_customer(inputs.hosted_lines(), inputs.customers())


def chain_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report each retail chain's yearly OTIF against its outlets' targets, with its worst-performing outlet."""
    inputs = Inputs(spark, source)
    return yearly_service_by_chain(inputs.lines(), inputs.customers(), inputs.targets())


def shortfall_value(spark: SparkSession, source: str) -> DataFrame:
    """Report the value of shortfalls and late deliveries per customer and month, in the customer's currency."""
    inputs = Inputs(spark, source)
    return values_in_customer_currency(
        inputs.lines(), inputs.customers(), inputs.products()
    )
