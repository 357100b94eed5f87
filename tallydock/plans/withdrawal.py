"""Roll back incorrectly loaded days from the line fact table and its stored KPIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.tables import LINE_FACT
from tallydock.plans.stored_kpis import FACT_KPIS
from tallydock.reports.monthly import KPI_KEY, KPI_RATES
from tallydock.session import run_in_parallel
from tallydock.sources.warehouse import Load, Table, Warehouse

WITHDRAWN_LINES = Table("fact_order_line_withdrawn", LINE_FACT.schema, by_month=True)


def withdraw_period(load: Load, first_day: date, last_day: date) -> DataFrame:
    """Move lines loaded in the date range to an archive table, and recompute the KPIs for the affected months.

    Only folders containing such lines are rewritten. Returns each affected month and customer with the withdrawn line
    count, the previous OTIF rate and the current KPIs; totals are 0 and rates null where no lines remain.
    """
    FACT_KPIS.catch_up(load)
    in_period = F.col("loaded_at").cast("date").between(first_day, last_day)
    folders = load.folders_holding(LINE_FACT, lambda lines: lines.where(in_period))
    affected = withdrawn = load.scan(LINE_FACT, folders)
    kpis_before = kpis_after = FACT_KPIS.read(load, ())
    if folders:
        (withdrawn, months), _ = run_in_parallel(
            load.spark,
            lambda: load.append(WITHDRAWN_LINES, affected.where(in_period)),
            lambda: load.rewrite(LINE_FACT, folders, affected.where(~in_period)),
        )
        kpis_before = FACT_KPIS.read(load, months)
        FACT_KPIS.recompute(load, months)
        kpis_after = FACT_KPIS.read(load, months)
    return (
        withdrawn.selectExpr(*KPI_KEY, "true AS lost")
        .unionByName(
            kpis_before.selectExpr(*KPI_KEY, "otif_pct AS otif_before"),
            allowMissingColumns=True,
        )
        .unionByName(kpis_after, allowMissingColumns=True)
        .groupBy(*KPI_KEY)
        .agg(
            F.expr("count(lost) AS withdrawn_lines"),
            F.expr("max(otif_before) AS otif_before"),
            *(
                F.expr(f"zeroifnull(max({total})) AS {total}")
                for total in ("total_order_lines", "total_orders")
            ),
            *(F.expr(f"max({rate}) AS {rate}") for rate in KPI_RATES),
        )
        .where("withdrawn_lines > 0")
    )


def withdraw_lines(
    spark: SparkSession, warehouse: str, first_day: date, last_day: date
) -> DataFrame:
    """Remove lines loaded in an inclusive date range from a warehouse's line fact table and stored KPIs.

    Reruns are idempotent. Staging is not modified, so correct it before the next rebuild.
    """
    with Warehouse(spark, warehouse).load() as load:
        if LINE_FACT not in load:
            raise KeyError(f"no table named {LINE_FACT.name} in {warehouse}")
        return withdraw_period(load, first_day, last_day)
