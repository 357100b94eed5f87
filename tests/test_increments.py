"""Incremental loads into an existing warehouse: reports reflect them, and their cost scales with the increment size."""

import itertools
import random
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallydock.jobs import JOBS_BY_NAME
from tallydock.model.inputs import Inputs
from tallydock.model.tables import LINE_FACT
from tallydock.model.uploads import FEEDS
from tallydock.plans import withdrawal
from tallydock.plans.corrections import merge_line_corrections
from tallydock.plans.facts import load_order_line_fact
from tallydock.plans.landing import (
    import_csv_folder,
    land_dimension_files,
    land_fact_files,
)
from tallydock.plans.rebuild import warehouse_rebuild
from tallydock.plans.sharing import share_warehouse
from tallydock.plans.shipping import EXPORT_QUARANTINE, ship_lines_to_hosted
from tallydock.plans.stored_kpis import FACT_KPIS
from tallydock.plans.target_changes import merge_target_changes
from tallydock.quality.inventory import row_counts, stored_inventory
from tallydock.reports.monthly import KPI_VIEW
from tallydock.sources.warehouse import Warehouse
from tallydock.streaming.kpis import scheduled_kpi_refresh
from tallydock.streaming.order_fact import stream_order_fact_upsert
from tallydock.streaming.unattended import uploads_to_target_report
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    write_input_file,
    line,
    rows_of,
    run_staging_sql,
    write_staging_tables,
)
from tests.test_streams import LINES, REPORTS, UPLOADS

CALENDAR_DAYS = 7305


@contextmanager
def measuring(spark):
    """Collect Spark stage metrics: rows read (excluding the generated calendar), rows written and shuffle bytes."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = {}

    def iter_stages_newest_first():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        no_task_statuses = []
        stage_list = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, no_task_statuses
        )
        return (stage_list.apply(i) for i in range(stage_list.size()))

    baseline_stage_id = next(iter_stages_newest_first()).stageId()
    yield metrics
    stages = list(
        itertools.takewhile(
            lambda stage: stage.stageId() > baseline_stage_id,
            iter_stages_newest_first(),
        )
    )
    metrics["read"] = sum(
        stage.inputRecords()
        for stage in stages
        if stage.inputRecords() != CALENDAR_DAYS
    )
    metrics["written"] = sum(stage.outputRecords() for stage in stages)
    metrics["shuffled_bytes"] = sum(stage.shuffleWriteBytes() for stage in stages)


@pytest.mark.parametrize(
    ("name", "feeds", "most_read", "most_written"),
    [
        ("merge_line_corrections", [LINES], 60_000, 10_000),
        ("stream_order_fact_upsert", [REPORTS], 32_000, 2_500),
        ("scheduled_kpi_refresh", [LINES], 20_000, 7_000),
        ("stream_order_line_match", [LINES, REPORTS], 25_000, 2_000),
        ("stream_line_dedup", [LINES], 15_000, 1_000),
    ],
)
def test_daily_increment_stays_within_io_budget(
    spark, sample, source, warehouse, name, feeds, most_read, most_written
):
    """The history has about 480,000 lines and 140,000 reports; the daily increment has 941 lines and 262 reports."""
    increment_date = date(2025, 11, 25)
    load_date = pc.field("loaded_at").cast("date32")
    tables = {
        feed: pq.read_table(Path(sample).with_name("sf0.1") / f"{feed}.parquet")
        for feed in feeds
    }
    write_staging_tables(
        source,
        **{
            feed: table.filter(load_date < increment_date)
            for feed, table in tables.items()
        },
    )
    JOBS_BY_NAME[name](spark, source, warehouse)
    for feed, table in tables.items():
        write_input_file(source, feed, table.filter(load_date == increment_date))
    with measuring(spark) as metrics:
        JOBS_BY_NAME[name](spark, source, warehouse)
    assert 0 < metrics["read"] <= most_read and 0 < metrics["written"] <= most_written


def test_uncorrected_line_payloads_are_shuffled_only_once(spark, source, warehouse):
    # Synthetic customer IDs are long and incompressible so that they dominate the shuffle size.
    customer_ids = [random.Random(i).randbytes(1000).hex() for i in range(2000)]
    load_times = datetime(2024, 3, 9), datetime(2025, 8, 1)
    lines = [
        line(order_id=f"o{i}", customer_id=customer_id, loaded_at=load_times[i % 2])
        for i, customer_id in enumerate(customer_ids)
    ]
    corrected_lines = [
        line(order_id="late", order_placement_date="05-01-2024", loaded_at=loaded_at)
        for loaded_at in load_times
    ]
    write_staging_tables(source, stg_fact_order_line=lines + corrected_lines)
    payload_bytes = (
        Inputs(spark, source)
        .staged(LINES)
        .selectExpr("sum(length(customer_id))")
        .collect()[0][0]
    )
    with measuring(spark) as metrics:
        merged_df = merge_line_corrections(spark, source, warehouse)
    assert 0 < metrics["shuffled_bytes"] < 1.3 * payload_bytes
    assert_matches_reference_sql("merge_line_corrections", merged_df, source)


def test_alternating_rebuilds_and_refreshes_count_each_line_once(
    spark, source, warehouse
):
    write_staging_tables(
        source,
        stg_fact_order_line=[line()],
        stg_dim_targets_orders=[("7", None, None, "50")],
    )
    load_order_line_fact(spark, source, warehouse)
    write_input_file(source, LINES, [line(delivery_qty="1")] * 3)
    refreshed_df = scheduled_kpi_refresh(spark, source, warehouse)
    assert rows_of(refreshed_df, "total_order_lines", "otif_pct") == [
        (4, Decimal("0.25"))
    ]
    write_input_file(source, LINES, [line(order_id="o2")])
    load_order_line_fact(spark, source, warehouse)
    assert rows_of(
        scheduled_kpi_refresh(spark, source, warehouse),
        "total_order_lines",
        "total_orders",
    ) == [(5, 2)]
    assert Inputs(spark, warehouse).lines().count() == 5


def stage_with_uploads_applied(source_dir, tmp_path) -> str:
    """Write staging tables with the uploads already applied, upserting dimension rows file by file in upload order."""
    tables = generate_edge_case_tables()
    rows_by_upload = defaultdict(list)
    for upload in run_staging_sql(
        source_dir, "SELECT * FROM upload_records"
    ).to_pylist():
        feed, record = FEEDS[upload["feed"]], dict(upload["record"])
        row = *map(record.get, feed.headers.values()), upload["uploaded_at"]
        rows_by_upload[upload["uploaded_at"], upload["upload_id"], feed].append(row)
    for (_, upload_id, feed), rows in sorted(rows_by_upload.items()):
        if feed.staging_name.startswith("stg_dim"):
            upload_dir = write_staging_tables(
                tmp_path / f"file-{upload_id}", **{feed.staging_name: rows}
            )
            valid_keys = {
                str(key)
                for key in run_staging_sql(upload_dir, f"SELECT * FROM {feed.name}")[
                    feed.columns[0]
                ].to_pylist()
            }

            def is_replaced(row, valid_keys=valid_keys, feed=feed) -> bool:
                key = row[0] and row[0].strip(" ")
                is_numeric = (
                    feed.name == "customers" and key and key.isascii() and key.isdigit()
                )
                return (str(int(key)) if is_numeric else key) in valid_keys

            tables[feed.staging_name] = [
                row for row in tables[feed.staging_name] if not is_replaced(row)
            ]
            rows = list(filter(is_replaced, rows))
        tables[feed.staging_name] += rows
    return write_staging_tables(tmp_path / "applied", **tables)


def make_upload(upload_id: int, feed: str, *values: str) -> tuple:
    """Build a synthetic single-row CSV upload, using its ID as the upload hour."""
    csv_text = f"{','.join(FEEDS[feed].headers.values())}\n{','.join(values)}\n"
    return (
        upload_id,
        feed,
        f"{upload_id}.csv",
        datetime(2024, 3, 10, upload_id),
        csv_text,
    )


def test_upload_is_counted_exactly_once_regardless_of_job_order(
    spark, source, warehouse
):
    values = [line()[column] for column in FEEDS["order_lines"].columns]
    land_fact_files(
        spark,
        write_staging_tables(
            source, csv_uploads=[make_upload(1, "order_lines", *values)]
        ),
        warehouse,
    )
    scheduled_kpi_refresh(spark, warehouse, warehouse)
    write_input_file(source, UPLOADS, [make_upload(2, "order_lines", *values)])
    land_fact_files(spark, source, warehouse)
    write_input_file(source, UPLOADS, [make_upload(3, "order_lines", *values)])
    assert rows_of(
        uploads_to_target_report(spark, source, warehouse), "total_order_lines"
    ) == [(3,)]
    assert rows_of(land_fact_files(spark, source, warehouse), "upload_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert rows_of(
        scheduled_kpi_refresh(spark, warehouse, warehouse), "total_order_lines"
    ) == [(3,)]


def test_target_upload_preserves_later_changes_to_other_customers(
    spark, source, warehouse
):
    target_change = "7", "60", "60", "60", datetime(2024, 3, 10, 2)
    write_staging_tables(
        source,
        csv_uploads=[make_upload(1, "targets", "7", "50", "50", "50")],
        stg_target_changes=[target_change],
    )
    uploads_to_target_report(spark, source, warehouse)
    merge_target_changes(spark, source, warehouse)
    write_input_file(
        source,
        UPLOADS,
        [
            make_upload(3, "targets", "8", "70", "70", "70"),
            make_upload(0, "targets", "7", "40", "40", "40"),
        ],
    )
    uploads_to_target_report(spark, source, warehouse)
    targets = rows_of(Inputs(spark, warehouse).targets(), "customer_id", "otif_target")
    assert targets == [("7", Decimal("0.6")), ("8", Decimal("0.7"))]


def test_refresh_does_not_reingest_superseded_export(
    spark, source, warehouse, tmp_path
):
    upload = make_upload(
        1, "order_lines", *(line()[column] for column in FEEDS["order_lines"].columns)
    )
    (tmp_path / "order_lines.csv").write_text(upload[-1])
    for _ in range(2):
        import_csv_folder(spark, str(tmp_path), warehouse)
    load_order_line_fact(spark, warehouse, warehouse)
    land_fact_files(
        spark, write_staging_tables(source, csv_uploads=[upload]), warehouse
    )
    assert rows_of(
        scheduled_kpi_refresh(spark, warehouse, warehouse), "total_order_lines"
    ) == [(2,)]


def test_withdrawal_removes_whole_days_atomically_and_idempotently(
    spark, source, warehouse, monkeypatch
):
    start = datetime(2024, 3, 10)
    end = datetime(2024, 3, 16, 23, 59, 59, 999999)
    store = Warehouse(spark, warehouse)
    retained_lines = [
        line(loaded_at=datetime(2024, 3, 17)),
        line(),
        line(order_placement_date="01-02-2024"),
    ]
    withdrawn_lines = [
        line(loaded_at=start, delivery_qty="1"),
        line(loaded_at=end, order_id="o2"),
    ]
    null_key_line = line(loaded_at=start, customer_id=None, order_placement_date=None)
    scheduled_kpi_refresh(
        spark,
        write_staging_tables(
            source,
            stg_fact_order_line=[*retained_lines, *withdrawn_lines, null_key_line],
        ),
        warehouse,
    )
    february_folders = [
        store.snapshot().folders(table, {"2024-02-01"})
        for table in (LINE_FACT, FACT_KPIS.table)
    ]

    def withdraw():
        result_df = withdrawal.withdraw_lines(
            spark, warehouse, start.date(), end.date()
        )
        columns = (
            "customer_id",
            "withdrawn_lines",
            "otif_before",
            "total_order_lines",
            "total_orders",
            "otif_pct",
        )
        return rows_of(result_df, *columns)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(FACT_KPIS, "recompute", None)
        withdraw()
    assert store.read(LINE_FACT).count() == 6
    assert withdraw() == [
        ("7", 2, Decimal("0.75"), 2, 1, Decimal(1)),
        (None, 1, Decimal(1), 0, 0, None),
    ]
    assert (
        withdraw() == []
        and store.read(LINE_FACT).count()
        == store.read(withdrawal.WITHDRAWN_LINES).count()
        == 3
    )
    assert february_folders == [
        store.snapshot().folders(table, {"2024-02-01"})
        for table in (LINE_FACT, FACT_KPIS.table)
    ]
    write_input_file(source, LINES, [line(order_id="o2")])
    refreshed_df = scheduled_kpi_refresh(spark, source, warehouse)
    assert rows_of(refreshed_df, "total_order_lines", "total_orders") == [
        (1, 1),
        (3, 2),
    ]


def test_exported_line_ids_are_stable_and_unique_when_max_bigint_is_in_use(
    spark, source, warehouse
):
    hosted_lines = [
        {"order_line_id": line_id} for line_id in (-(2**63), 1, 3, 2**63 - 1)
    ]
    write_staging_tables(
        source,
        hosted_order_line=hosted_lines,
        stg_fact_order_line=[line(), line(), line(order_qty="?")],
    )
    initial_rows = rows_of(ship_lines_to_hosted(spark, source, warehouse))
    write_input_file(source, LINES, [line()])
    ship_lines_to_hosted(spark, source, warehouse)
    final_rows = rows_of(ship_lines_to_hosted(spark, source, warehouse))
    assert (
        len(initial_rows) == 6
        and set(initial_rows) < set(final_rows)
        and len({row[0] for row in final_rows}) == len(final_rows) == 7
    )
    assert Warehouse(spark, warehouse).read(EXPORT_QUARANTINE).count() == 1


def test_missing_feed_or_table_does_not_affect_other_row_counts(
    spark, source, warehouse
):
    write_input_file(source, LINES, [line(), line()])
    counts = dict(row_counts(spark, source).collect())
    assert counts.pop(LINES) == 2 and list(counts.values()) == [None] * 7
    scheduled_kpi_refresh(spark, source, warehouse)
    inventory = stored_inventory(spark, warehouse).collect()
    stored_counts = {row.table_name: row.n_rows for row in inventory if row.present}
    assert len(inventory) == 7 and stored_counts == {LINE_FACT.name: 2, KPI_VIEW: 1}
    assert stored_counts.items() < dict(row_counts(spark, warehouse).collect()).items()
