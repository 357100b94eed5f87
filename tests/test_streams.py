"""Streaming results match a single batch run, regardless of input splits and restarts."""

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tallydock.jobs import JOBS_BY_NAME
from tallydock.model.tables import LINE_QUARANTINE
from tallydock.plans.stored_kpis import FACT_KPIS
from tallydock.sources.files import HadoopFileSystem
from tallydock.sources.warehouse import Warehouse
from tallydock.streaming.alerts import stream_target_alerts
from tallydock.streaming.kpis import (
    UPLOADED_LINE_QUARANTINE,
    scheduled_kpi_refresh,
    stream_uploads_to_kpi,
)
from tallydock.streaming.outbox import monthly_report_outbox
from tallydock.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    write_input_file,
    line,
    rows_of,
    run_staging_sql,
    write_staging_tables,
)

LINES = "stg_fact_order_line"
REPORTS = "stg_fact_aggregate"
UPLOADS = "csv_uploads"
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def at_random(rows: list) -> list[list]:
    shuffled = random.Random(2).sample(rows, len(rows))
    return [shuffled[offset::3] for offset in range(3)]


def split_in_arrival_order(rows: list) -> list[list]:
    """Split by load time, once midway through a month's arrivals and once exactly at a month's close."""
    boundaries = [
        datetime.min,
        datetime(2025, 1, 5),
        datetime(2025, 6, 10),
        datetime.max,
    ]
    return [
        [row for row in rows if start <= row[-1] < end]
        for start, end in zip(boundaries, boundaries[1:])
    ]


def split_within_timestamps(rows: list) -> list[list]:
    """Sort by load time and split at a random row within each of the two most frequent timestamps."""
    rng = random.Random(3)
    sorted_rows = sorted(rows, key=lambda row: row[-1])
    timestamps = [row[-1] for row in sorted_rows]
    boundaries = sorted(
        timestamps.index(ts) + rng.randrange(1, count)
        for ts, count in Counter(timestamps).most_common(2)
    )
    return [
        sorted_rows[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, None])
    ]


def run_with_restarts(
    spark, monkeypatch, job, source, warehouse, split_rows, streamed_tables
):
    """Stream three files per table, injecting failures just before and just after the second batch commits."""
    tables = generate_edge_case_tables()
    chunks_by_table = {name: split_rows(tables[name]) for name in streamed_tables}
    write_staging_tables(
        source, **tables | {name: chunks[0] for name, chunks in chunks_by_table.items()}
    )
    job(spark, source, warehouse)
    for name, chunks in chunks_by_table.items():
        for rows in chunks[1:]:
            write_input_file(source, name, rows)
    original_create_text = HadoopFileSystem.create_text
    for fail_after_commit in (False, True):

        def inject_failure(*args, fail_after_commit=fail_after_commit):
            if fail_after_commit:
                original_create_text(*args)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(HadoopFileSystem, "create_text", inject_failure)
            job(spark, source, warehouse, ONE_FILE_PER_BATCH)
    return job(spark, source, warehouse, ONE_FILE_PER_BATCH)


def test_uploads_are_processed_exactly_once_across_splits_and_restarts(
    spark, monkeypatch, source, warehouse, tmp_path
):
    result_df = run_with_restarts(
        spark,
        monkeypatch,
        stream_uploads_to_kpi,
        source,
        warehouse,
        at_random,
        [UPLOADS],
    )
    reference_source = write_staging_tables(
        tmp_path / "expected",
        stg_fact_order_line=run_staging_sql(source, "lines_of_distinct_uploads"),
    )
    assert assert_matches_reference_sql(
        "kpi_customer_month", result_df, reference_source
    )
    # Ignore loaded_at: it comes from whichever copy of a file arrived first, which depends on the split.
    expected_quarantine = rows_of(
        run_staging_sql(reference_source, "quarantine_order_lines").drop_columns(
            "loaded_at"
        )
    )
    quarantine_df = Warehouse(spark, warehouse).read(UPLOADED_LINE_QUARANTINE)
    assert (
        expected_quarantine
        and rows_of(quarantine_df.drop("loaded_at")) == expected_quarantine
    )
    assert_matches_reference_sql(
        "kpi_customer_month",
        JOBS_BY_NAME["kpi_customer_month"](spark, warehouse),
        reference_source,
    )


@pytest.mark.parametrize("name", ["stream_target_alerts", "stream_order_line_match"])
def test_skewed_order_split_into_blocks_matches_reference(
    spark, as_if_large, source, name
):
    timestamps = [
        datetime(2024, 3, 9) + timedelta(seconds=20 * step) for step in range(30_000)
    ]
    write_staging_tables(
        source,
        stg_fact_order_line=[
            line(loaded_at=ts, delivery_qty="1" if ts.day > 12 else "10")
            for ts in timestamps
        ],
        stg_fact_aggregate=[
            {"order_id": "o1", "loaded_at": ts} for ts in timestamps[::60]
        ],
        stg_dim_targets_orders=[("7", None, None, "75")],
    )
    assert assert_matches_reference_sql(name, JOBS_BY_NAME[name](spark, source), source)


def test_sample_upload_kpis_match_reference(spark, sample, source):
    write_staging_tables(
        source, stg_fact_order_line=run_staging_sql(sample, "lines_of_distinct_uploads")
    )
    assert assert_matches_reference_sql(
        "kpi_customer_month", stream_uploads_to_kpi(spark, sample), source
    )


def test_reports_can_read_fact_tables_maintained_by_streams(spark, odd, warehouse):
    for job_name in ("scheduled_kpi_refresh", "stream_order_fact_upsert"):
        JOBS_BY_NAME[job_name](spark, odd, warehouse)
    assert_matches_reference_sql(
        "order_flag_reconciliation",
        JOBS_BY_NAME["order_flag_reconciliation"](spark, warehouse),
        odd,
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, source, warehouse):
    store = Warehouse(spark, warehouse)
    write_staging_tables(
        source, stg_fact_order_line=[line(), line(order_placement_date="05-02-2024")]
    )
    scheduled_kpi_refresh(spark, source, warehouse)
    february_folders = store.snapshot().folders(FACT_KPIS.table, {"2024-02-01"})
    write_input_file(source, LINES, [line(product_id="p2"), line(order_id="o2")])
    write_input_file(source, LINES, [line(order_qty="lots")])
    result_df = scheduled_kpi_refresh(spark, source, warehouse, ONE_FILE_PER_BATCH)
    counts = rows_of(result_df, "month", "total_order_lines", "total_orders")
    assert counts == [(date(2024, 2, 1), 1, 1), (date(2024, 3, 1), 3, 2)]
    assert store.snapshot().folders(FACT_KPIS.table, {"2024-02-01"}) == february_folders
    assert rows_of(store.read(LINE_QUARANTINE), "order_qty") == [("lots",)]


def test_file_with_old_modification_time_is_still_ingested(spark, source, warehouse):
    write_staging_tables(source, stg_fact_order_line=[line()])
    scheduled_kpi_refresh(spark, source, warehouse)
    last_year = datetime.now().timestamp() - 365 * 24 * 3600
    os.utime(write_input_file(source, LINES, [line()]), (last_year, last_year))
    assert rows_of(
        scheduled_kpi_refresh(spark, source, warehouse), "total_order_lines"
    ) == [(2,)]


def test_alert_counts_lines_loaded_before_target_was_set(spark, source, warehouse):
    write_staging_tables(source, stg_fact_order_line=[line(delivery_qty="1")] * 9)
    assert stream_target_alerts(spark, source, warehouse).isEmpty()
    write_input_file(source, "stg_dim_targets_orders", [("7", None, None, "50")])
    write_input_file(source, LINES, [line(loaded_at=datetime(2024, 3, 10))])
    alerts_df = stream_target_alerts(spark, source, warehouse)
    assert rows_of(alerts_df, "alerted_at", "lines_at_alert") == [
        (datetime(2024, 3, 10), 10)
    ]


def test_alert_is_reevaluated_when_lines_with_same_timestamp_arrive(
    spark, source, warehouse
):
    underdelivered_lines = [
        line(delivery_qty="1", customer_id=customer_id)
        for customer_id in "789"
        for _ in range(10)
    ]
    write_staging_tables(
        source,
        stg_fact_order_line=underdelivered_lines,
        stg_dim_targets_orders=[
            (customer_id, None, None, "50") for customer_id in "789"
        ],
    )
    write_input_file(source, LINES, [line()] * 30 + [line(customer_id="8")] * 2)
    write_input_file(
        source, LINES, [line(customer_id="9", loaded_at=datetime(2024, 3, 10))] * 30
    )
    for alerts_df in (
        stream_target_alerts(spark, source, warehouse, ONE_FILE_PER_BATCH),
        stream_target_alerts(spark, source),
    ):
        assert rows_of(alerts_df, "customer_id", "lines_at_alert") == [
            ("8", 12),
            ("9", 10),
        ]


def test_outbox_message_is_emitted_at_month_close_and_is_immutable(
    spark, source, warehouse
):
    write_staging_tables(
        source,
        stg_fact_order_line=[line()],
        stg_dim_customers=[("7", "Acme", None, None)],
    )
    assert monthly_report_outbox(spark, source, warehouse).isEmpty()
    write_input_file(
        source, LINES, [line(order_qty=None, loaded_at=datetime(2024, 4, 10))]
    )
    (outbox_row,) = monthly_report_outbox(spark, source, warehouse).collect()
    assert "Acme (customer 7), 2024-03: 100.0% of 1 order lines" in outbox_row.message
    write_input_file(source, LINES, [line(), line(loaded_at=datetime(2024, 4, 11))])
    assert monthly_report_outbox(spark, source, warehouse).collect() == [outbox_row]


def test_scheduled_stream_keeps_running_and_picks_up_new_files(
    spark, source, warehouse
):
    batch_sizes = []
    trigger = Pace(every="100 milliseconds")

    def process_batch(_, batch_df):
        batch_sizes.append(batch_df.count())
        if len(batch_sizes) == 2:
            raise InterruptedError("stopped by the test")
        write_input_file(source, LINES, [line(), line()])

    write_staging_tables(source, stg_fact_order_line=[line()])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(
            Warehouse(spark, warehouse),
            "sizes",
            trigger.follow(spark, source, LINES),
            process_batch,
            trigger,
        )
    assert batch_sizes == [1, 2]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, odd, warehouse):
    store = Warehouse(spark, warehouse)
    with store.load() as load:
        load.marks["last_batch:forgetful"] = 0
    with pytest.raises(RuntimeError, match="checkpoint"):
        run_stream(
            store,
            "forgetful",
            AVAILABLE_NOW.follow(spark, odd, LINES),
            print,
            AVAILABLE_NOW,
        )
