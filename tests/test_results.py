"""Compare each job with its reference SQL on realistic feeds, edge-case rows and empty tables."""

import pytest

from tallydock.jobs import JOBS_BY_NAME
from tests.support import (
    LARGE_INPUT_CONF,
    PARTIAL_SQL_REFERENCES,
    STATEMENTS,
    assert_matches_reference_sql,
)

JOBS_WITH_REFERENCE_SQL = [
    name
    for name in JOBS_BY_NAME
    if name in STATEMENTS or name in PARTIAL_SQL_REFERENCES
]
WAREHOUSE_JOBS = ["share_warehouse", "stored_inventory", "withdraw_lines"]
JOBS_WITHOUT_REFERENCE_SQL = sorted(
    set(JOBS_BY_NAME)
    - {
        *JOBS_WITH_REFERENCE_SQL,
        *WAREHOUSE_JOBS,
        "import_csv_folder",
        "late_delivery_risk_quality",
    }
)

JOBS_WITH_ALTERNATE_PLAN = [
    "co_shorted_products",
    "kpi_cube",
    "line_product_names",
    "load_dim_customers",
    "load_order_line_fact",
    "merge_line_corrections",
    "shortfall_pareto",
    "shortfall_value",
    "stream_target_alerts",
    "upload_audit",
]


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, request, name, tables):
    source_dir = request.getfixturevalue(tables)
    n_rows = assert_matches_reference_sql(
        name, JOBS_BY_NAME[name](spark, source_dir), source_dir
    )
    assert n_rows or tables == "empty"


@pytest.mark.parametrize("name", JOBS_WITH_ALTERNATE_PLAN)
def test_job_matches_reference_sql_with_broadcast_disabled(
    spark, with_settings, odd, name
):
    with with_settings(LARGE_INPUT_CONF):
        assert_matches_reference_sql(name, JOBS_BY_NAME[name](spark, odd), odd)


@pytest.mark.parametrize("name", JOBS_WITHOUT_REFERENCE_SQL)
def test_job_without_reference_sql_returns_no_rows_for_empty_tables(spark, empty, name):
    assert JOBS_BY_NAME[name](spark, empty).collect() == []
