"""Full reloads of the customer, product and target dimensions from staging."""

from pyspark.sql import DataFrame, SparkSession

from tallydock.model.dimensions import CUSTOMERS, PRODUCTS, TARGETS, Dimension
from tallydock.model.inputs import Inputs
from tallydock.operators.keys import validate_primary_key
from tallydock.plans.bookkeeping import report
from tallydock.session import run_in_parallel
from tallydock.sources.warehouse import Load, Warehouse


def replace_dimension(load: Load, inputs: Inputs, dimension: Dimension) -> None:
    """Overwrite a dimension and its quarantine table, validating the primary key of the written rows before commit."""
    staged = inputs.staged(dimension.staging)

    def write_dimension() -> None:
        written_df = load.replace(dimension.table, dimension.members(staged)).rows
        report(
            load,
            dimension.table,
            {"n_rows": validate_primary_key(written_df, dimension.key, dimension.name)},
        )

    run_in_parallel(
        load.spark,
        write_dimension,
        lambda: load.replace(dimension.set_aside_table, dimension.set_aside(staged)),
    )


def _reload_dimension(
    spark: SparkSession, source: str, warehouse: str | None, dimension: Dimension
) -> DataFrame:
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        replace_dimension(load, Inputs(spark, source), dimension)
    return store.read(dimension.table)


def load_dim_customers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the customer dimension with trimmed, deduplicated rows keyed by numeric customer ID."""
    return _reload_dimension(spark, source, warehouse, CUSTOMERS)


def load_dim_products(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the product dimension with trimmed, deduplicated rows and exact prices."""
    return _reload_dimension(spark, source, warehouse, PRODUCTS)


def load_dim_targets(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reload the service target dimension, converting percentages to fractions."""
    return _reload_dimension(spark, source, warehouse, TARGETS)
