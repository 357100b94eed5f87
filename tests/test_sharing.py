"""Test that shared views stay up to date and that neither queries nor refreshes rescan previously loaded lines."""

from datetime import date, datetime

import pytest

from tallydock.model.inputs import Inputs
from tallydock.plans.facts import load_order_line_fact, replace_line_fact
from tallydock.plans.rebuild import warehouse_rebuild
from tallydock.plans.sharing import share_warehouse
from tallydock.plans.withdrawal import withdraw_lines
from tallydock.reports.monthly import KPI_VIEW
from tallydock.sources.warehouse import ConcurrentLoadError, Warehouse
from tallydock.streaming.kpis import scheduled_kpi_refresh
from tests.support import write_input_file, line, rows_of, write_staging_tables
from tests.test_increments import measuring
from tests.test_streams import LINES


def test_queries_and_refreshes_do_not_rescan_loaded_lines(spark, source, warehouse):
    warehouse_rebuild(
        spark,
        write_staging_tables(source, stg_fact_order_line=[line()] * 5000),
        warehouse,
    )
    share_warehouse(spark, warehouse)
    write_input_file(source, LINES, [line(order_id="o2")])
    with measuring(spark) as refresh_metrics:
        scheduled_kpi_refresh(spark, source, warehouse)
    with measuring(spark) as query_metrics:
        assert rows_of(
            spark.newSession().table(KPI_VIEW), "total_order_lines", "total_orders"
        ) == [(5001, 2)]
    assert 0 < refresh_metrics["read"] < 100 and 0 < query_metrics["read"] < 100


def test_shared_views_reflect_rebuilds_and_withdrawals(spark, source, warehouse):
    warehouse_rebuild(
        spark, write_staging_tables(source, stg_fact_order_line=[line()]), warehouse
    )
    write_input_file(source, LINES, [line(loaded_at=datetime(2024, 4, 2))] * 2)
    with pytest.raises(ConcurrentLoadError), Warehouse(
        spark, warehouse
    ).load() as stale_load:
        share_warehouse(spark, warehouse)
        replace_line_fact(stale_load, Inputs(spark, source).staged(LINES))
    assert rows_of(spark.newSession().table(KPI_VIEW), "total_order_lines") == [(1,)]
    load_order_line_fact(spark, source, warehouse)
    assert rows_of(spark.newSession().table(KPI_VIEW), "total_order_lines") == [(3,)]
    withdraw_lines(spark, warehouse, date(2024, 3, 1), date(2024, 3, 31))
    assert rows_of(spark.newSession().table(KPI_VIEW), "total_order_lines") == [(2,)]
