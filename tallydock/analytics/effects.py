"""Decompose OTIF miss rates into customer and product effects.

The model is a ridge regression: a line's miss rate is the overall rate plus a customer effect plus a product effect.
Customer effects have a closed form given the product effects, so only the product effects are solved for, using the
conjugate gradient method. Both stay in DataFrames; each iteration collects only a few aggregates to the driver.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallydock.functions.ratios import rate
from tallydock.functions.service import sum_columns
from tallydock.model.inputs import Inputs
from tallydock.model.lines import trim_and_filter_ids
from tallydock.operators.columns import union_with_label
from tallydock.operators.joins import choose_join_strategy
from tallydock.session import get_shuffle_partitions
from tallydock.sources.files import materialize

CellJoin = Callable[[DataFrame], DataFrame]

# Shrinks each customer and product towards the overall rate, equivalent to adding this many lines at that rate.
L2_PENALTY = 10
TOLERANCE = 1e-4
MAX_ITERATIONS = 1000

_MIN_CELLS_PER_TASK = 50_000


def _residual_after_customer_effect(misses: Column, penalty: int) -> Column:
    """Return a cell's residual misses after fitting the customer effect over all of that customer's cells."""
    window = Window.partitionBy("customer_id")
    return misses - F.col("n_lines") * F.sum(misses).over(window) / (
        F.sum("n_lines").over(window) + penalty
    )


def _with_matrix_vector_product(
    products: DataFrame, join_cells: CellJoin, penalty: int
) -> DataFrame:
    """Add ``pull``, the system matrix times ``direction``: the decrease in each product's residual per unit step."""
    direction = F.col("direction")
    cell_terms = join_cells(products.select("product_id", "direction")).select(
        "product_id",
        _residual_after_customer_effect(F.col("n_lines") * direction, penalty).alias(
            "pull"
        ),
    )
    penalty_terms = products.withColumn("pull", penalty * direction)
    # The other product columns are null on the cell rows, so summing preserves them without a join.
    value_cols = [name for name in penalty_terms.columns if name != "product_id"]
    return (
        penalty_terms.unionByName(cell_terms, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(*sum_columns(*value_cols))
    )


def _solve_product_effects(
    products: DataFrame, join_cells: CellJoin, penalty: int
) -> DataFrame:
    """Solve for each product's ``effect`` to within ``TOLERANCE`` using the conjugate gradient method.

    Steps are preconditioned by each product's weight. The system is diagonally dominant by ``penalty``, so the
    error in any effect is bounded by the largest residual divided by ``penalty``.
    """
    weight = F.col("n_lines") + penalty
    effect, residual, direction, matvec = map(
        F.col, ("effect", "residual", "direction", "pull")
    )
    products = products.withColumns(
        {"effect": F.lit(0.0), "direction": residual / weight}
    )
    for _ in range(MAX_ITERATIONS):
        products = materialize(
            _with_matrix_vector_product(products, join_cells, penalty)
        )
        totals = products.agg(
            F.max(weight).alias("heaviest"),
            F.sum(residual * residual / weight).alias("error"),
            F.sum(residual * matvec / weight).alias("overlap"),
            F.sum(matvec * matvec / weight).alias("pull_squared"),
            F.sum(direction * matvec).alias("curvature"),
        ).collect()[0]
        if not totals.error:
            return products
        step_size = totals.error / totals.curvature
        products = products.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        next_error = max(
            totals.error
            - 2 * step_size * totals.overlap
            + step_size**2 * totals.pull_squared,
            0.0,
        )
        if math.sqrt(next_error * totals.heaviest) <= TOLERANCE * penalty:
            return products
        products = products.withColumn(
            "direction", residual / weight + next_error / totals.error * direction
        )
    raise ArithmeticError(f"the effects did not settle in {MAX_ITERATIONS} steps")


def _fit_effects(cells: DataFrame, overall_rate: float, penalty: int) -> DataFrame:
    excess_misses = F.col("misses") - overall_rate * F.col("n_lines")
    initial_residuals = cells.withColumn(
        "residual", _residual_after_customer_effect(excess_misses, penalty)
    )
    products = materialize(
        initial_residuals.groupBy("product_id").agg(
            *sum_columns("n_lines", "misses", "residual")
        )
    )
    join = choose_join_strategy(products)

    def join_cells(per_product: DataFrame) -> DataFrame:
        return join(cells, per_product, ["product_id"], "inner")

    products = _solve_product_effects(products, join_cells, penalty)
    customer_effect = F.sum(excess_misses - F.col("n_lines") * F.col("effect")) / (
        F.sum("n_lines") + penalty
    )
    customers = (
        join_cells(products.select("product_id", "effect"))
        .groupBy("customer_id")
        .agg(customer_effect.alias("effect"), *sum_columns("n_lines", "misses"))
    )
    return union_with_label(
        {"customer": customers, "product": products}, "kind"
    ).select(
        "kind",
        F.coalesce("customer_id", "product_id").alias("member_id"),
        "n_lines",
        rate("misses", "n_lines").alias("raw_miss_rate"),
        (overall_rate + F.col("effect")).alias("adjusted_miss_rate"),
    )


def compute_adjusted_miss_rates(lines: DataFrame, penalty: int) -> DataFrame:
    """Return each customer's and product's miss rate, both raw and adjusted for its product or customer mix.

    Lines are aggregated into (customer, product) cells, so a customer has at most one row per product. The cells
    are materialized, then partitioned by customer and cached to avoid shuffling them on every iteration.
    """
    cells = materialize(
        trim_and_filter_ids(lines, "customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(otif IS NOT TRUE) AS misses"),
        )
    )
    n_cells, overall_rate = cells.selectExpr(
        "count(*)", "coalesce(sum(misses) / sum(n_lines), 0D)"
    ).collect()[0]
    n_partitions = min(
        1 + n_cells // _MIN_CELLS_PER_TASK, get_shuffle_partitions(lines.sparkSession)
    )
    cached_cells = (
        cells.repartition(n_partitions, "customer_id")
        .sortWithinPartitions("customer_id")
        .persist()
    )
    try:
        return materialize(_fit_effects(cached_cells, overall_rate, penalty))
    finally:
        cached_cells.unpersist()


def customer_product_effects(
    spark: SparkSession, source: str, penalty: int = L2_PENALTY
) -> DataFrame:
    """Return miss rates that separate poor service to a customer from its product mix, and likewise for products."""
    return compute_adjusted_miss_rates(Inputs(spark, source).lines(), penalty)
