"""Test report boundary conditions on small inputs with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tallydock.jobs import JOBS_BY_NAME
from tests.support import line, rows_of, write_staging_tables
from tests.test_rules import make_delivery_lines


@pytest.fixture
def result_of(spark, source):
    return lambda job_name, *columns, **tables: rows_of(
        JOBS_BY_NAME[job_name](spark, write_staging_tables(source, **tables)), *columns
    )


def make_lines_placed_on(
    order_date: str, otif_count: int, total_count: int, **overrides
) -> list[dict]:
    return make_delivery_lines(
        otif_count, total_count, order_placement_date=order_date, **overrides
    )


def test_cube_counts_distinct_orders_and_distinguishes_null_keys_from_subtotals(
    result_of,
):
    lines = [line(), line(customer_id="8"), line(product_id="p2")]
    lines += [line(order_id="o2"), line(order_id="o2", customer_id="x")]
    rows = result_of(
        "kpi_cube",
        *("grouping_level", "city", "category", "total_order_lines", "total_orders"),
        stg_fact_order_line=[*lines, line(order_id=None)],
        stg_dim_customers=[("7", "A", "Sel"), ("8", "B", "Sel")],
        stg_dim_products=[("p1", "Milk", "Dairy"), ("p2", "Salt", "Dry")],
    )
    assert [row for row in rows if row[0] >= 4] == [
        (4, "Sel", "Dairy", 4, 2),
        (4, "Sel", "Dry", 1, 1),
        (4, None, "Dairy", 1, 1),
        (5, "Sel", None, 5, 2),
        (5, None, None, 1, 1),
        (6, None, "Dairy", 5, 2),
        (6, None, "Dry", 1, 1),
        (7, None, None, 6, 2),
    ]


def test_ytd_resets_in_january_and_prior_ytd_handles_missing_months(result_of):
    lines = (
        make_lines_placed_on("1-2-2024", 1, 4)
        + make_lines_placed_on("31-12-2024", 1, 1)
        + make_lines_placed_on("1-1-2025", 1, 2)
        + make_lines_placed_on("1-3-2025", 1, 1)
    )
    columns = "month", "ytd_lines", "ytd_orders", "ytd_otif_pct", "prior_ytd_otif_pct"
    assert result_of("kpi_year_to_date", *columns, stg_fact_order_line=lines) == [
        (date(2024, 2, 1), 4, 1, D("0.25"), None),
        (date(2024, 12, 1), 5, 1, D("0.4"), None),
        (date(2025, 1, 1), 2, 1, D("0.5"), None),
        (date(2025, 3, 1), 3, 1, D("0.6667"), D("0.25")),
    ]


def test_line_is_overdue_from_agreed_date_until_day_before_delivery(result_of):
    deliveries = [
        (date(2023, 12, 26), date(2024, 1, 3), D(5)),
        (date(2024, 6, 1), date(2024, 6, 1), D(9)),
        (date(2025, 12, 31), None, None),
    ]
    hosted_rows = [
        {
            "order_line_id": line_id,
            "agreed_delivery_date": agreed_date,
            "actual_delivery_date": actual_date,
            "order_qty": quantity,
        }
        for line_id, (agreed_date, actual_date, quantity) in enumerate(deliveries)
    ]
    assert result_of("daily_overdue_backlog", hosted_order_line=hosted_rows) == [
        (date(2024, 1, 1), None, 1, 5, 0),
        (date(2024, 1, 2), None, 1, 5, 1),
        (date(2025, 12, 31), None, 1, 0, 0),
    ]


def test_drift_alarm_triggers_at_exactly_ten_and_cusum_is_floored_at_zero(result_of):
    # With a 55% target, each missed line adds 0.5 to the CUSUM and each OTIF line subtracts 0.5.
    lines = (
        make_lines_placed_on("1-3-2024", 8, 8)
        + make_lines_placed_on("2-3-2024", 0, 19)
        + make_lines_placed_on("4-3-2024", 1, 3)
        + make_lines_placed_on("5-3-2024", 0, 19)
    )
    alarms = result_of(
        "otif_drift_alarms",
        stg_fact_order_line=lines,
        stg_dim_targets_orders=[("7", None, None, "55")],
    )
    assert alarms == [("7", date(2024, 3, 4), 10, date(2024, 3, 2), 22)]


def test_attribution_handles_retained_churned_and_new_customers(result_of):
    february_lines = make_lines_placed_on("1-2-2024", 2, 2) + make_lines_placed_on(
        "1-2-2024", 0, 2, customer_id="8"
    )
    march_lines = make_lines_placed_on("1-3-2024", 0, 1) + make_lines_placed_on(
        "1-3-2024", 3, 3, customer_id=None
    )
    assert result_of(
        "otif_change_attribution",
        stg_fact_order_line=february_lines
        + march_lines
        + make_lines_placed_on("1-5-2024", 1, 1),
    ) == [
        (date(2024, 3, 1), "7", 1, 2, -0.25, -0.125),
        (date(2024, 3, 1), "8", 0, 2, 0, 0.25),
        (date(2024, 3, 1), None, 3, 0, 0.375, 0),
    ]


def test_pareto_classes_change_at_exactly_80_and_95_percent(result_of):
    shortfalls = {"1": "70", "10": "10", "9": "10", "2": "5", "3": "5"}
    lines = [
        line(customer_id=customer, order_qty=quantity, delivery_qty="0")
        for customer, quantity in shortfalls.items()
    ]
    columns = "row_position", "customer_id", "cumulative_share", "abc_class"
    products = [("p1", "Milk", "Dairy", "80", "1")]
    assert result_of(
        "shortfall_pareto",
        *columns,
        stg_fact_order_line=lines,
        stg_dim_products=products,
    ) == [
        (1, "1", 0.7, "A"),
        (2, "10", 0.8, "A"),
        (3, "9", 0.9, "B"),
        (4, "2", 0.95, "B"),
        (5, "3", 1.0, "C"),
    ]


def test_chain_scorecard_weights_targets_by_line_count_and_breaks_ties_by_lowest_id(
    result_of,
):
    lines = (
        make_delivery_lines(1, 2, customer_id="10")
        + make_delivery_lines(2, 4, customer_id=" 9")
        + make_delivery_lines(3, 4, customer_id="11")
    )
    rows = result_of(
        "chain_scorecard",
        stg_fact_order_line=lines,
        stg_dim_customers=[(key, "Acme") for key in ("9", "10", "11", "12")],
        stg_dim_targets_orders=[("10", None, None, "50"), ("11", None, None, "75.01")],
    )
    assert rows == [("Acme", 2024, 3, 10, D("0.6"), D("0.666733"), 1, 9)]


def test_rolling_window_includes_29_preceding_days(result_of):
    lines = (
        make_lines_placed_on("1-2-2024", 0, 3)
        + make_lines_placed_on("1-3-2024", 1, 1)
        + make_lines_placed_on("2-3-2024", 1, 2)
    )
    columns = "order_placement_date", "lines_30d", "otif_pct_30d"
    assert result_of("rolling_otif", *columns, stg_fact_order_line=lines) == [
        (date(2024, 2, 1), 3, 0),
        (date(2024, 3, 1), 4, D("0.25")),
        (date(2024, 3, 2), 3, D("0.6667")),
    ]


def test_reconciliation_assigns_each_staged_row_to_first_matching_outcome(result_of):
    reports = [(None, "bad"), ("o1", "bad"), ("o1", "1-3-2024"), ("o1", None)]
    rows = result_of(
        "load_reconciliation",
        stg_fact_order_line=[
            line(),
            line(),
            line(order_qty=None, delivery_qty="?"),
            line(delivery_qty="?"),
        ],
        stg_fact_aggregate=[
            (order_id, "7", order_date, "y", "y", "y", datetime(2024, 3, 9))
            for order_id, order_date in reports
        ],
        stg_dim_customers=[
            (None, "A"),
            ("x", "A"),
            ("7", "A"),
            ("007", " A"),
            ("8", "B"),
            ("8", "B"),
            ("8", "C"),
        ],
    )
    assert rows == [
        ("stg_dim_customers", 7, 1, 1, 3, 1, 1),
        ("stg_dim_products", 0, 0, 0, 0, 0, 0),
        ("stg_dim_targets_orders", 0, 0, 0, 0, 0, 0),
        ("stg_fact_aggregate", 4, 1, 1, 0, 1, 1),
        ("stg_fact_order_line", 4, 1, 1, 0, 0, 2),
    ]


def test_backfill_preserves_recorded_flags_and_counts_only_derived_flags(result_of):
    short_delivery = {"order_qty": D(2), "delivery_qty": D(1)}
    on_time_delivery = {
        "agreed_delivery_date": date(2024, 3, 8),
        "actual_delivery_date": date(2024, 3, 8),
    }
    hosted_rows = [
        short_delivery | on_time_delivery | {"in_full_flag": "YES"},
        short_delivery | {"in_full_flag": "t "},
        on_time_delivery,
        {"otif_flag": "1"},
    ]
    rows_with_ids = [
        row | {"order_line_id": line_id} for line_id, row in enumerate(hosted_rows)
    ]
    assert result_of("hosted_flag_backfill", hosted_order_line=rows_with_ids) == [
        (0, True, True, True, 2),
        (1, False, None, False, 2),
        (2, None, True, None, 1),
        (3, None, None, True, 0),
    ]
