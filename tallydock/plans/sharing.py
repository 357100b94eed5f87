"""Register a warehouse in the catalog for SQL-only sessions."""

from pyspark.sql import DataFrame, SparkSession

from tallydock.model.dimensions import CUSTOMERS, TARGET_COLUMN_BY_FLAG, TARGETS
from tallydock.model.tables import LINE_FACT
from tallydock.plans.stored_kpis import FACT_KPIS
from tallydock.quality.inventory import STAR_SCHEMA_TABLES, stored_inventory
from tallydock.reports.monthly import KPI_COLUMNS, KPI_RATES, KPI_VIEW
from tallydock.reports.targets import TARGET_VIEW
from tallydock.sources.catalog import qualify_table_name
from tallydock.sources.warehouse import SHARED, Warehouse


def _format_select_list(expressions: dict[str, str]) -> str:
    return ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())


def build_view_definitions(database: str) -> dict[str, str]:
    """Return Spark SQL for the two KPI views over the shared tables. They use stored KPIs to avoid aggregating lines."""
    rate_exprs = {
        name: f"try_cast({name} AS DECIMAL(10,3))"
        for name in (*KPI_RATES, *TARGET_COLUMN_BY_FLAG.values())
    }
    target_checks = {
        f"meet_{flag}": f"k.{flag}_pct >= t.{target}"
        for flag, target in TARGET_COLUMN_BY_FLAG.items()
    }
    return {
        KPI_VIEW: f"SELECT {', '.join(KPI_COLUMNS)} FROM {qualify_table_name(database, FACT_KPIS.table.name)}",
        TARGET_VIEW: f"""
            SELECT month, k.customer_id, customer_name, total_orders, total_order_lines, {_format_select_list(rate_exprs | target_checks)}
            FROM {qualify_table_name(database, KPI_VIEW)} AS k
            LEFT JOIN {qualify_table_name(database, CUSTOMERS.name)} AS c ON trim(k.customer_id) = string(c.customer_id)
            LEFT JOIN {qualify_table_name(database, TARGETS.name)} AS t ON trim(k.customer_id) = t.customer_id""",
    }


def share_warehouse(
    spark: SparkSession, warehouse: str, database: str = "default"
) -> DataFrame:
    """Register a warehouse's facts, dimensions, KPIs and two KPI views in an existing catalog database.

    Readers do not need this package. Later loads keep the catalog entries up to date, as long as they use the same
    catalog. Rerunning replaces the views. Returns the warehouse's inventory.
    """
    with Warehouse(spark, warehouse).load() as load:
        if missing := [
            name
            for name in (LINE_FACT.name, CUSTOMERS.name, TARGETS.name)
            if name not in load
        ]:
            raise KeyError(f"the views need {', '.join(missing)} in {warehouse}")
        load.marks[SHARED] = [
            spark.catalog.getDatabase(database).name,
            [*STAR_SCHEMA_TABLES, FACT_KPIS.table.name],
        ]
        FACT_KPIS.catch_up(load)
    for name, query in build_view_definitions(database).items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {qualify_table_name(database, name)} AS {query}"
        )
    return stored_inventory(spark, warehouse)
