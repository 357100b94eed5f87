"""Row counts for a staging directory or warehouse, including which tables are missing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallydock.model.dimensions import CUSTOMERS, DIMENSIONS, TARGETS
from tallydock.model.tables import LINE_FACT, ORDER_FACT, UPLOADED_LINES
from tallydock.operators.columns import union_with_label
from tallydock.quality.census import summarize_table
from tallydock.reports.monthly import KPI_VIEW, monthly_kpis
from tallydock.reports.targets import TARGET_VIEW, target_report
from tallydock.sources.staging import SCHEMAS, Staging
from tallydock.sources.warehouse import Snapshot, Warehouse

STAR_SCHEMA_TABLES = (
    *(dimension.name for dimension in DIMENSIONS),
    LINE_FACT.name,
    ORDER_FACT.name,
)


def get_available_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the KPI views whose source tables exist in the warehouse snapshot."""
    fact_tables = [table for table in (LINE_FACT, UPLOADED_LINES) if table in snapshot]
    views = (
        {KPI_VIEW: monthly_kpis(snapshot.read(fact_tables[0]))} if fact_tables else {}
    )
    if views and CUSTOMERS.table in snapshot and TARGETS.table in snapshot:
        views[TARGET_VIEW] = target_report(
            views[KPI_VIEW],
            snapshot.read(CUSTOMERS.table),
            snapshot.read(TARGETS.table),
        )
    return views


def _counted(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    placeholder_df = spark.sql("SELECT bigint(NULL) AS n_rows")
    return union_with_label(
        {
            name: placeholder_df if df is None else summarize_table(df)
            for name, df in tables.items()
        }
    )


def row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each table, as a quick check for missing or duplicated feeds.

    Every input table is listed, with a null count if it is missing, followed by any warehouse tables and views.
    """
    staging = Staging(spark, source)
    snapshot = Warehouse(spark, source).snapshot()
    inputs = {name: staging.read(name) if name in staging else None for name in SCHEMAS}
    return _counted(
        spark,
        inputs
        | {name: snapshot.read(name) for name in snapshot.tables()}
        | get_available_views(snapshot),
    )


def stored_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report whether each dimension, fact table and KPI view exists, with its current row count. Read-only."""
    snapshot = Warehouse(spark, warehouse).snapshot()
    tables = {
        name: snapshot.read(name) if name in snapshot else None
        for name in STAR_SCHEMA_TABLES
    }
    counts = _counted(
        spark,
        tables | dict.fromkeys((KPI_VIEW, TARGET_VIEW)) | get_available_views(snapshot),
    )
    return counts.selectExpr("table_name", "n_rows IS NOT NULL AS present", "n_rows")
