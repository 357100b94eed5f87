"""Materialized monthly KPIs, maintained incrementally from an order line table.

Rates are not additive, but their underlying aggregates are, so both are stored and new lines only add their own
aggregates to the affected months. Distinct order counts are not additive either, so a narrow table sorted by order id
tracks the orders already counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.service import (
    COUNT_EXPRS,
    AGGREGATE_EXPRS,
    service_rates,
    sum_columns,
    service_aggregates,
)
from tallydock.model.tables import LINE_FACT
from tallydock.operators.joins import KeySet, build_range_filter
from tallydock.reports.monthly import KPI_COLUMNS, KPI_KEY, KPI_RATES
from tallydock.session import run_in_parallel
from tallydock.sources.files import materialize
from tallydock.sources.staging import columns_ddl
from tallydock.sources.warehouse import Load, Months, Snapshot, Table, WriteResult

_ORDER_KEY = (*KPI_KEY, "order_id")
_STORED_KPI_SCHEMA = f"""customer_id string, {columns_ddl((*COUNT_EXPRS, "total_orders"), "bigint")},
    ordered_qty decimal(28,4), delivered_qty decimal(28,4), {columns_ddl(KPI_RATES, "decimal(10,4)")}, month date"""


def _aggregate_per_order(lines: DataFrame) -> DataFrame:
    order_count = F.expr("IF(order_id IS NULL, 0L, 1L) AS total_orders")
    return materialize(
        lines.groupBy(*_ORDER_KEY).agg(*service_aggregates(), order_count)
    )


class StoredKpis:
    """Materialized monthly KPIs for an order line table."""

    def __init__(self, lines: Table, name: str):
        self.lines = lines
        self.table = Table(name, _STORED_KPI_SCHEMA, by_month=True)
        self._counted = Table(
            f"{name}_orders",
            "customer_id string, order_id string, month date",
            by_month=True,
            sort_by="order_id",
        )
        self._in_step = f"in_step:{name}"
        self._restarts = f"restarts:{name}"

    def _restart(self, load: Load) -> None:
        """Increment the restart counter so that if a line overwrite races with a KPI rebuild, the later load fails."""
        load.marks[self._restarts] = load.marks.get(self._restarts, 0) + 1

    def _store(
        self,
        load: Load,
        months: Months | None,
        partial_aggs: DataFrame,
        orders: DataFrame,
        forget: Months | None,
    ) -> None:
        """Overwrite the KPIs for ``months`` with the sums of ``partial_aggs`` and record ``orders`` as counted."""
        kpis = (
            partial_aggs.groupBy(*KPI_KEY)
            .agg(*sum_columns(*AGGREGATE_EXPRS, "total_orders"))
            .withColumns(service_rates())
        )
        run_in_parallel(
            load.spark,
            lambda: load.rewrite(self.table, load.folders(self.table, months), kpis),
            lambda: load.rewrite(
                self._counted,
                load.folders(self._counted, forget),
                orders.where("total_orders = 1"),
            ),
        )
        load.marks[self._in_step] = True

    def recompute(self, load: Load, months: Months | None = None) -> None:
        """Recompute the KPIs from the stored lines for the given months (all months by default)."""
        orders = _aggregate_per_order(load.read(self.lines, months))
        self._store(load, months, orders, orders, forget=months)

    def catch_up(self, load: Load) -> bool:
        """Rebuild all months if the KPIs are missing or invalidated. Return whether a rebuild was needed."""
        if is_stale := not load.marks.get(self._in_step):
            self._restart(load)
            self.recompute(load)
        return is_stale

    def discard(self, load: Load) -> None:
        """Drop the KPIs when their source lines are overwritten. The next job that needs them rebuilds them."""
        self._restart(load)
        if self.table in load:
            load.define(self.table)
            load.define(self._counted)
            load.marks[self._in_step] = False

    def add(self, load: Load, appended: WriteResult) -> None:
        """Incrementally update the KPIs with the lines just appended by this load."""
        if self.catch_up(load) or not appended.months:
            return
        orders = _aggregate_per_order(appended.rows)
        candidate_orders = load.read(self._counted, appended.months).where(
            build_range_filter(orders, "order_id")
        )
        already_counted = materialize(
            KeySet(orders, _ORDER_KEY).among(candidate_orders)
        )
        partial_aggs = orders
        for df in (
            already_counted.selectExpr("*", "-1L AS total_orders"),
            load.read(self.table, appended.months),
        ):
            partial_aggs = partial_aggs.unionByName(df, allowMissingColumns=True)
        self._store(
            load,
            appended.months,
            partial_aggs,
            KeySet(already_counted, _ORDER_KEY).outside(orders),
            forget=(),
        )

    def read(self, snapshot: Snapshot, months: Months | None = None) -> DataFrame:
        return snapshot.read(self.table, months).selectExpr(*KPI_COLUMNS)


FACT_KPIS = StoredKpis(LINE_FACT, "kpi_customer_month")
