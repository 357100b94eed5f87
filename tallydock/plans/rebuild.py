"""Full rebuild of the warehouse in a single run."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.model.dimensions import DIMENSIONS
from tallydock.model.inputs import Inputs
from tallydock.model.tables import LINE_FACT, ORDER_FACT
from tallydock.operators.columns import union_with_label
from tallydock.plans.dimensions import replace_dimension
from tallydock.plans.facts import replace_line_fact, replace_order_fact
from tallydock.quality.census import summarize_table
from tallydock.reports.monthly import KPI_VIEW, register_temp_view, monthly_kpis
from tallydock.reports.targets import TARGET_VIEW, target_report
from tallydock.session import run_in_parallel
from tallydock.sources.warehouse import Load, Warehouse


def register_views(inputs: Inputs) -> dict[str, DataFrame]:
    """Register the two KPI views in this session, and return them by name."""
    kpis = monthly_kpis(inputs.lines())
    kpis_vs_targets = target_report(kpis, inputs.customers(), inputs.targets())
    return {
        name: register_temp_view(df, name)
        for name, df in {KPI_VIEW: kpis, TARGET_VIEW: kpis_vs_targets}.items()
    }


def build_rebuild_steps(load: Load, inputs: Inputs) -> dict[str, Callable[[], None]]:
    """Return the step that overwrites each fact and dimension table, keyed by table name."""
    return {
        LINE_FACT.name: lambda: replace_line_fact(
            load, inputs.staged("stg_fact_order_line")
        ),
        ORDER_FACT.name: lambda: replace_order_fact(
            load, inputs.staged("stg_fact_aggregate")
        ),
        **{
            dimension.name: partial(replace_dimension, load, inputs, dimension)
            for dimension in DIMENSIONS
        },
    }


def warehouse_rebuild(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the three dimensions and two facts from staging, and register the KPI views over them.

    All tables are committed atomically, and only after their checks pass. Returns the row count and date range
    of each table and view, read back from storage.
    """
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        run_in_parallel(
            spark, *build_rebuild_steps(load, Inputs(spark, source)).values()
        )
    snapshot = store.snapshot()
    views = register_views(Inputs(spark, store.root))
    return union_with_label(
        {
            dimension.name: summarize_table(snapshot.read(dimension.table))
            for dimension in DIMENSIONS
        }
        | {
            fact.name: summarize_table(snapshot.read(fact), "order_placement_date")
            for fact in (LINE_FACT, ORDER_FACT)
        }
        | {name: summarize_table(view, "month") for name, view in views.items()}
    )
