"""Read typed facts and dimensions for jobs from a staging folder or a warehouse."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallydock.model.dimensions import (
    CUSTOMERS,
    PRODUCTS,
    TARGET_CHANGES,
    TARGETS,
    Dimension,
    get_valid_target_changes,
)
from tallydock.model.hosted import with_stored_flags
from tallydock.model.lines import clean_lines
from tallydock.model.orders import clean_orders
from tallydock.model.tables import LINE_FACT, ORDER_FACT, UPLOADED_LINES
from tallydock.sources.staging import Staging
from tallydock.sources.warehouse import Table, Warehouse


class Inputs:
    """A reader for the input tables at one location.

    Published warehouse tables are read from a single consistent snapshot, so reports skip parsing and can prune
    partitions by month. Rebuilds and refreshes load the same fact tables, so reports see both. Unpublished tables
    are derived on the fly from the staging tables.
    """

    def __init__(self, spark: SparkSession, source: str):
        self._staging = Staging(spark, source)
        self._stored = Warehouse(spark, source).snapshot()

    def staged(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return (
            self._stored.read(name)
            if name in self._stored
            else self._staging.read(name)
        )

    def _typed(
        self,
        tables: Sequence[Table],
        staging_name: str,
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        published = [table for table in tables if table in self._stored]
        return (
            self._stored.read(published[0])
            if published
            else transform(self.staged(staging_name))
        )

    def lines(self) -> DataFrame:
        """Return clean order lines with their flags and month, falling back to streamed uploads if there is no fact table."""
        return self._typed(
            [LINE_FACT, UPLOADED_LINES], "stg_fact_order_line", clean_lines
        )

    def orders(self) -> DataFrame:
        """Return the latest report for each order, with its month."""
        return self._typed([ORDER_FACT], "stg_fact_aggregate", clean_orders).drop(
            "loaded_at", "versions", "day"
        )

    def hosted_lines(self) -> DataFrame:
        """Return the hosted lines with their month and their manually entered flags converted to booleans."""
        return with_stored_flags(self.staged("hosted_order_line"))

    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's rows, one per key."""
        return self._typed([dimension.table], dimension.staging, dimension.members)

    def customers(self) -> DataFrame:
        return self.members(CUSTOMERS)

    def products(self) -> DataFrame:
        return self.members(PRODUCTS)

    def targets(self) -> DataFrame:
        return self.members(TARGETS)

    def base_targets(self) -> DataFrame:
        """Return the original targets. They are read from staging because changes are merged into the warehouse table."""
        return TARGETS.members(self.staged(TARGETS.staging))

    def target_changes(self) -> DataFrame:
        return get_valid_target_changes(self.staged(TARGET_CHANGES.staging))
