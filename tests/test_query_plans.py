"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import inspect
import re

import pytest

from tallydock.jobs import JOBS_BY_NAME, JOBS
from tallydock.plans.facts import load_order_line_fact
from tests.support import LARGE_INPUT_CONF

READ_ONLY_JOBS = [
    job.__name__
    for job in JOBS["reports"] + JOBS["checks"]
    if "warehouse" not in inspect.signature(job).parameters
]


@pytest.fixture
def plan_of(capsys, with_settings):
    def get_physical_plan(df) -> str:
        with with_settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_reports_avoid_cross_joins_and_python_udfs(
    spark, odd, with_settings, plan_of, name
):
    with with_settings(LARGE_INPUT_CONF):
        plan = plan_of(JOBS_BY_NAME[name](spark, odd))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize(
    "name", ["chain_scorecard", "orphan_keys", "delivery_delay_profile"]
)
def test_lines_are_scanned_once_and_large_dimensions_are_not_broadcast(
    spark, odd, with_settings, plan_of, name
):
    with with_settings(LARGE_INPUT_CONF):
        plan = plan_of(JOBS_BY_NAME[name](spark, odd))
    assert plan.count("stg_fact_order_line.parquet") == 1
    assert plan.count("BroadcastExchange") == plan.count(
        "Range (0, 7305"
    ), "only the calendar is broadcast"
    assert "SinglePartition" not in plan


def test_kpi_cube_scans_lines_once_and_preaggregates_before_shuffle(
    spark, odd, with_settings, plan_of
):
    with with_settings(LARGE_INPUT_CONF):
        plan = plan_of(JOBS_BY_NAME["kpi_cube"](spark, odd))
    pre_shuffle_plan = plan.partition("stg_fact_order_line.parquet")[0].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert "partial_count" in pre_shuffle_plan.splitlines()[1]
    assert plan.count("stg_fact_order_line.parquet") == 1 and "ExistingRDD" not in plan


def test_month_filter_is_pushed_down_to_scan(spark, odd, plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[.*?\]",
        plan_of(JOBS_BY_NAME["kpi_reporting_month"](spark, odd)),
    )[0]
    assert (
        "GreaterThanOrEqual(order_placement_date,2025-12-01), LessThan(order_placement_date,2026-01-01)"
        in pushed_filters
    )


def test_report_filter_prunes_fact_partitions(spark, odd, warehouse, plan_of):
    load_order_line_fact(spark, odd, warehouse)
    plan = plan_of(
        JOBS_BY_NAME["kpi_customer_month"](spark, warehouse).where(
            "month = DATE'2025-03-01'"
        )
    )
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ = 2025-03-01", plan)


def test_order_id_column_is_pruned_when_orders_are_not_counted(spark, odd, plan_of):
    assert "order_id" not in plan_of(JOBS_BY_NAME["otif_trend"](spark, odd))


@pytest.mark.parametrize("name", ["audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, odd, plan_of, name):
    assert re.search(
        "WindowGroupLimit .*Partial", plan_of(JOBS_BY_NAME[name](spark, odd))
    )
