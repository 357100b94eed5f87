"""Service KPIs by month, city and product category, with all subtotals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.service import (
    AGGREGATE_EXPRS,
    service_rates,
    sum_columns,
    service_aggregates,
)
from tallydock.model.inputs import Inputs
from tallydock.operators.joins import join_dimension

CUBE_DIMENSIONS = ("month", "city", "category")

# The product dimension does not grow with line volume, so it has its own broadcast threshold.
_PRODUCT_RANGE_BYTES = 32 << 20


def _aggregate_cells(order_aggregates: DataFrame) -> DataFrame:
    """Pre-aggregate the cube cells so that distinct order counts roll up exactly.

    A distinct count over all eight grouping sets would shuffle every order at least eight times. Orders
    within a single month and city are additive across those dimensions, so they reduce to two plain counts:
    one in each of the order's categories, and one in its first category only. Only the few orders that span
    months or cities keep their id. The window runs over per-order aggregates by customer and category,
    not over individual lines.
    """
    order_window = Window.partitionBy("order_id").orderBy("month", "city", "category")
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_month, same_city = (
        F.first(c).over(unbounded_window).eqNullSafe(F.last(c).over(unbounded_window))
        for c in CUBE_DIMENSIONS[:2]
    )
    rank_cols = {
        "part_number": F.row_number().over(order_window),
        "first_in_cell": F.rank().over(order_window),
    }
    return (
        order_aggregates.withColumns(
            {"in_one_place": same_month & same_city, **rank_cols}
        )
        .groupBy(
            *CUBE_DIMENSIONS,
            F.expr("IF(in_one_place, NULL, order_id) AS scattered_order"),
        )
        .agg(
            *sum_columns(*AGGREGATE_EXPRS),
            F.expr(
                "count(order_id) FILTER (WHERE in_one_place AND part_number = first_in_cell) AS orders_in_category"
            ),
            F.expr(
                "count(order_id) FILTER (WHERE in_one_place AND part_number = 1) AS orders_once"
            ),
        )
    )


def build_service_cube(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute service KPIs for every grouping set of the cube dimensions.

    ``grouping_level`` distinguishes subtotals from null dimension values. It is a bitmask in which 4, 2 and 1
    mark totals over month, city and category respectively.
    """
    lines_with_category = join_dimension(
        lines,
        products,
        "product_id",
        "category",
        hot_keys=True,
        broadcast_bytes=_PRODUCT_RANGE_BYTES,
    )
    order_aggregates = lines_with_category.groupBy(
        "order_id", "month", "customer_id", "category"
    ).agg(*service_aggregates())
    cells = _aggregate_cells(
        join_dimension(order_aggregates, customers, "customer_id", "city")
    )
    order_count_sql = "count(DISTINCT scattered_order) + IF(grouping(category) = 1, sum(orders_once), sum(orders_in_category))"
    return (
        cells.cube(*CUBE_DIMENSIONS)
        .agg(
            F.expr("CAST(grouping_id() AS INT) AS grouping_level"),
            F.expr(f"{order_count_sql} AS orders"),
            *sum_columns(*AGGREGATE_EXPRS),
        )
        .withColumns(service_rates())
        .selectExpr(
            "grouping_level",
            *CUBE_DIMENSIONS,
            "total_order_lines",
            "orders AS total_orders",
            "on_time_pct",
            "in_full_pct",
            "otif_pct",
            "volume_fill_rate",
        )
    )


def kpi_cube(spark: SparkSession, source: str) -> DataFrame:
    """Report service KPIs by month, city and product category with all subtotals, for slicing in a dashboard."""
    inputs = Inputs(spark, source)
    return build_service_cube(inputs.lines(), inputs.customers(), inputs.products())
