"""Order-level service rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.service import SERVICE_FLAGS, flag_rate, service_aggregates
from tallydock.model.inputs import Inputs
from tallydock.model.lines import aggregate_to_orders
from tallydock.reports.monthly import KPI_KEY


def order_rates(orders: DataFrame) -> DataFrame:
    """Compute the share of orders with each service flag true, per month and customer. Null flags count as false."""
    counts = orders.groupBy(*KPI_KEY).agg(*service_aggregates(quantities=False))
    return counts.select(
        *KPI_KEY,
        F.col("total_order_lines").alias("total_orders"),
        *map(flag_rate, SERVICE_FLAGS)
    )


def order_kpi_customer_month(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly order-level service rates per customer, using the carrier-reported flags."""
    return order_rates(Inputs(spark, source).orders())


def order_kpi_from_lines(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly order-level service rates per customer, where an order fails if any of its lines fails."""
    return order_rates(
        aggregate_to_orders(Inputs(spark, source).lines(), within=KPI_KEY)
    )
