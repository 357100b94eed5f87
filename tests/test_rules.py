"""Test business rules on small inputs against hand-calculated results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallydock.model.inputs import Inputs
from tallydock.quality.samples import table_previews
from tallydock.reports.executive import executive_summary
from tallydock.reports.metrics import STANDARD_METRICS, Metric, kpi_metric_table
from tallydock.reports.monthly import KPI_VIEW, kpi_current_month, kpi_customer_month
from tallydock.reports.narrative import executive_narrative
from tallydock.reports.products import product_revenue, product_revenue_trimmed
from tests.support import assert_tables_equal, line, rows_of, write_staging_tables

MARCH = date(2024, 3, 1)
LOADED_AT = datetime(2024, 3, 9)
LATE_DELIVERY = {"actual_delivery_date": "09-03-2024"}


def to_decimals(*values):
    return tuple(None if value is None else Decimal(value) for value in values)


def make_delivery_lines(on_time_count: int, total: int, **overrides) -> list[dict]:
    return [line(**overrides)] * on_time_count + [line(**LATE_DELIVERY | overrides)] * (
        total - on_time_count
    )


def test_line_flags_use_three_valued_logic_and_null_counts_as_a_miss(spark, source):
    lines = [
        line(product_id="short", actual_delivery_date=None, delivery_qty="8"),
        line(product_id="undelivered", actual_delivery_date=None),
        line(product_id="surplus", delivery_qty="12", order_placement_date="5-3-2024"),
        line(order_qty=None),
        line(actual_delivery_date="31-02-2024"),
    ]
    write_staging_tables(source, stg_fact_order_line=lines)
    assert rows_of(
        Inputs(spark, source).lines(), "product_id", "on_time", "in_full", "otif"
    ) == [
        ("short", None, False, False),
        ("surplus", True, True, True),
        ("undelivered", None, True, None),
    ]
    expected = [
        (MARCH, "7", 3, 1, *to_decimals("0.6667", "1", "0.3333", "0.6667", "0.3333"))
    ]
    assert (
        rows_of(kpi_customer_month(spark, source))
        == rows_of(spark.table(KPI_VIEW))
        == expected
    )


def test_zero_order_quantity_is_in_full_with_null_volume_fill_rate(spark, source):
    write_staging_tables(
        source, stg_fact_order_line=[line(order_qty="0", delivery_qty="0")]
    )
    assert rows_of(
        kpi_customer_month(spark, source), "in_full_pct", "volume_fill_rate"
    ) == [to_decimals("1", None)]


def test_order_deduplication_ranks_null_dates_first_and_flags_are_not_trimmed(
    spark, source
):
    later_loaded_at = datetime(2024, 4, 1)
    reports = [
        ("1", "7", "05-03-2024", "y", "y", "y", later_loaded_at),
        ("1", "7", None, "n", " y", "maybe", LOADED_AT),
        ("2", "7", "05-03-2024", "Y", "F", None, LOADED_AT),
        ("2", "7", "04-03-2024", "n", "n", "n", later_loaded_at),
        ("2", "7", "32-03-2024", "n", "n", "n", later_loaded_at),
    ]
    write_staging_tables(source, stg_fact_aggregate=reports)
    assert rows_of(Inputs(spark, source).orders().drop("customer_id", "month")) == [
        ("1", None, False, None, None),
        ("2", date(2024, 3, 5), True, False, None),
    ]


def test_revenue_groups_by_product_name_and_lists_best_sellers_first(spark, source):
    sales = [
        ("p1", "2"),
        ("p2", "3"),
        ("p3", "9"),
        (" p1", "10"),
        ("p4", None),
        ("unknown", "99"),
    ]
    hosted_lines = [
        {
            "order_line_id": line_id,
            "order_id": "o1",
            "product_id": product_id,
            "delivery_qty": quantity and Decimal(quantity),
        }
        for line_id, (product_id, quantity) in enumerate(sales)
    ]
    prices = [
        ("p1", "Milk", "10"),
        ("p2", "Milk", "20.5"),
        ("p3", "Tea", "1"),
        ("p4", "Salt", "1"),
    ]
    products = [
        (product_id, name, "Food", price_inr, None)
        for product_id, name, price_inr in prices
    ]
    write_staging_tables(
        source, hosted_order_line=hosted_lines, stg_dim_products=products
    )

    def collect_revenue(report_df):
        return [
            (row.product_name, row.total_orders, row.total_revenue_inr)
            for row in report_df.collect()
        ]

    assert collect_revenue(product_revenue(spark, source)) == [
        ("Salt", 1, None),
        ("Tea", 1, 9),
        ("Milk", 2, 81.5),
    ]
    assert collect_revenue(product_revenue_trimmed(spark, source)) == [
        ("Salt", 1, None),
        ("Milk", 3, 181.5),
        ("Tea", 1, 9),
    ]


def test_current_month_defaults_to_today_unless_as_of_is_given(spark, source):
    order_dates = [date.today(), date(2001, 2, 28)]
    write_staging_tables(
        source,
        hosted_order_line=[
            {"order_line_id": line_id, "order_placement_date": order_date}
            for line_id, order_date in enumerate(order_dates)
        ],
    )
    assert rows_of(kpi_current_month(spark, source), "month") == [
        (date.today().replace(day=1),)
    ]
    assert rows_of(
        kpi_current_month(spark, source, as_of=date(2001, 2, 3)), "month"
    ) == [(date(2001, 2, 1),)]


def test_custom_metric_requires_only_a_definition(spark, source):
    write_staging_tables(
        source,
        stg_fact_order_line=make_delivery_lines(2, 3)
        + [line(actual_delivery_date=None)],
    )
    undelivered_metric = Metric(
        "undelivered", "count_if(actual_delivery_date IS NULL)", "count(*)"
    )
    extended_df = kpi_metric_table(
        spark, source, [*STANDARD_METRICS, undelivered_metric]
    )
    assert rows_of(extended_df.where("metric = 'undelivered'")) == [
        (MARCH, "7", "undelivered", 1, 4, 0.25)
    ]
    assert_tables_equal(
        extended_df.where("metric <> 'undelivered'"), kpi_metric_table(spark, source)
    )


def test_every_summary_includes_month_and_customer_counts(spark, odd):
    for month, on_target_count, customer_count, summary in rows_of(
        executive_summary(spark, odd), "month", "meeting_otif", "customers", "summary"
    ):
        assert (
            f"{month:%Y-%m}" in summary
            and f"{on_target_count} of {customer_count} customers" in summary
        )
        assert "null" not in summary


def test_narrative_describes_trend_target_gap_and_cause(spark, source):
    february = {"order_placement_date": "05-02-2024"}
    write_staging_tables(
        source,
        stg_fact_order_line=make_delivery_lines(9, 10, **february)
        + make_delivery_lines(5, 10),
        stg_dim_customers=[("7", "Acme", "Northam", "USD")],
        stg_dim_targets_orders=[("7", None, None, "80")],
    )
    (_, february_narrative), (_, march_narrative) = rows_of(
        executive_narrative(spark, source), "month", "narrative"
    )
    assert (
        "no orders to compare with" in february_narrative
        and "Closing" not in february_narrative
    )
    trend, gaps, reasons = march_narrative.split("\n\n")
    assert (
        "In 2024-03, 50.0% of 10 order lines" in trend
        and "OTIF was down 40.0 points" in trend
    )
    assert "3 of them for Acme (customer 7), which got 50.0% against 80.0%" in gaps
    assert (
        "fall most likely comes from punctuality" in reasons
        and "down most was Northam, down 40.0 points" in reasons
    )
    assert (
        "heaviest loss at one customer was at Acme (customer 7)" in reasons
        and "gain" not in reasons
    )


def test_narratives_for_edge_case_rows_have_all_paragraphs_and_no_nulls(spark, odd):
    for (narrative,) in rows_of(executive_narrative(spark, odd), "narrative"):
        assert narrative.count("\n\n") == 2 and "null" not in narrative


def test_previews_include_only_non_null_columns(spark, source):
    write_staging_tables(
        source,
        stg_dim_customers=[("10", "Acme", None, "USD")],
        stg_fact_aggregate=[("o1", None, "05-03-2024", "y", "n", "?", LOADED_AT)],
    )
    assert [
        json.loads(row_json)
        for _, row_json in rows_of(
            table_previews(spark, source), "table_name", "row_json"
        )
    ] == [
        {"customer_id": 10, "customer_name": "Acme", "currency": "USD"},
        {
            "order_id": "o1",
            "order_placement_date": "2024-03-05",
            "on_time": True,
            "in_full": False,
        },
    ]
