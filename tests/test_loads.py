"""Tests for batch job outputs, idempotency and failure safety."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallydock.jobs import JOBS_BY_NAME
from tallydock.model.dimensions import CUSTOMERS, TARGET_CHANGES, TARGETS
from tallydock.model.tables import (
    LINE_FACT,
    LINE_QUARANTINE,
    ORDER_FACT,
    ORDER_QUARANTINE,
)
from tallydock.plans import hosted, rebuild
from tallydock.plans.bookkeeping import get_last_load_metrics
from tallydock.plans.corrections import KEYLESS_LINES, merge_line_corrections
from tallydock.plans.dimensions import load_dim_customers, load_dim_targets
from tallydock.plans.facts import load_order_fact, load_order_line_fact
from tallydock.plans.gate import GATED_LINES, strict_load_gate
from tallydock.plans.landing import (
    import_csv_folder,
    land_dimension_files,
    land_fact_files,
)
from tallydock.plans.target_changes import append_targets, merge_target_changes
from tallydock.sources.csv_files import HeaderMismatchError
from tallydock.sources.warehouse import Warehouse
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_reference_sql,
    assert_tables_equal,
    write_input_file,
    line,
    rows_of,
    write_staging_tables,
)

LOADED_AT = datetime(2024, 3, 9)


@pytest.fixture
def store(spark, warehouse):
    return Warehouse(spark, warehouse)


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    "name",
    [
        "load_order_line_fact",
        "load_order_fact",
        "load_dim_products",
        "quarantine_order_lines",
        "strict_load_gate",
        "merge_line_corrections",
        "land_fact_files",
        "land_dimension_files",
        "hosted_warehouse_build",
        "hosted_flag_repair",
        "hosted_flag_backfill",
    ],
)
def test_job_is_idempotent(spark, odd, warehouse, name):
    JOBS_BY_NAME[name](spark, odd, warehouse)
    assert_matches_reference_sql(name, JOBS_BY_NAME[name](spark, odd, warehouse), odd)


@pytest.mark.parametrize("settings", [{}, LARGE_INPUT_CONF])
def test_line_ids_are_contiguous_across_files_months_and_duplicates(
    spark, with_settings, source, warehouse, store, settings
):
    rows = [line()] * 40 + [
        line(order_qty=None),
        line(order_qty="many"),
        line(order_placement_date=None),
    ]
    for month in (4, 5, 6):
        write_input_file(
            source,
            "stg_fact_order_line",
            [*rows, line(order_placement_date=f"1-{month}-2024")],
        )
    with with_settings(settings):
        fact_df = load_order_line_fact(spark, source, warehouse)
    assert rows_of(fact_df, "order_line_id") == [
        (line_id,) for line_id in range(1, 127)
    ]
    assert (
        rows_of(store.read(LINE_QUARANTINE), "order_qty", "bad_columns")
        == [("many", "order_qty")] * 3
    )
    metrics = get_last_load_metrics(store.snapshot(), LINE_FACT)
    assert metrics == {
        "n_rows": 126,
        "first_date": "2024-03-05",
        "last_date": "2024-06-01",
    }


def test_unparseable_reports_are_quarantined_and_null_flags_counted(
    spark, source, warehouse, store
):
    write_staging_tables(
        source,
        stg_fact_aggregate=[
            ("1", "7", raw_date, "y", "?", "n", LOADED_AT)
            for raw_date in ("05-03-2024", "soon")
        ],
    )
    load_order_fact(spark, source, warehouse)
    assert rows_of(store.read(ORDER_QUARANTINE), "order_placement_date") == [("soon",)]
    metrics = get_last_load_metrics(store.snapshot(), ORDER_FACT)
    assert (metrics["n_orders"], metrics["null_in_full"], metrics["last_date"]) == (
        1,
        1,
        "2024-03-05",
    )


def test_rejected_and_conflicting_customers_are_quarantined_with_reason(
    spark, source, warehouse, store
):
    staged_rows = [
        ("7", "A"),
        ("007", "A "),
        ("8", "B"),
        (" 8", "C"),
        ("8", "n" * 256),
        ("x", "D"),
        (None, "E"),
    ]
    write_staging_tables(source, stg_dim_customers=staged_rows)
    assert rows_of(load_dim_customers(spark, source, warehouse)) == [
        (7, "A", None, None)
    ]
    assert rows_of(
        store.read(CUSTOMERS.set_aside_table), "customer_id", "verdict", "bad_columns"
    ) == [
        (" 8", "clashing", ""),
        ("8", "clashing", ""),
        ("8", "rejected", "customer_name"),
        ("x", "rejected", "customer_id"),
    ]


def test_append_targets_is_idempotent_and_preserves_existing_files(
    spark, odd, warehouse, store
):
    loaded_df = load_dim_targets(spark, odd, warehouse)
    first_df = append_targets(spark, odd, warehouse)
    second_df = append_targets(spark, odd, warehouse)
    assert_matches_reference_sql("append_targets", first_df, odd)
    assert_tables_equal(second_df.drop("appended"), first_df.drop("appended"))
    assert set(loaded_df.inputFiles()) <= set(store.read(TARGETS.table).inputFiles())
    assert {"dropped", "rejected"} == {
        row.verdict for row in store.read(TARGET_CHANGES.set_aside_table).collect()
    }


def test_merge_target_changes_is_idempotent(spark, odd, warehouse):
    first_df = merge_target_changes(spark, odd, warehouse)
    second_df = merge_target_changes(spark, odd, warehouse)
    assert_tables_equal(second_df.drop("outcome"), first_df.drop("outcome"))


def test_incremental_correction_merge_is_independent_of_batch_boundaries(
    spark, source, warehouse, store
):
    lines = generate_edge_case_tables()["stg_fact_order_line"]
    write_staging_tables(
        source,
        stg_fact_order_line=[row for row in lines if row[-1] < datetime(2025, 3, 1)],
    )
    merge_line_corrections(spark, source, warehouse, history_before=date(2024, 11, 1))
    write_input_file(
        source,
        "stg_fact_order_line",
        [row for row in lines if row[-1] >= datetime(2025, 3, 1)],
    )
    assert_matches_reference_sql(
        "merge_line_corrections",
        merge_line_corrections(spark, source, warehouse),
        source,
    )
    assert store.read(KEYLESS_LINES).count() == sum(
        row[0] is None or row[2] is None for row in lines
    )


def test_merge_includes_backdated_lines(spark, source, warehouse, store):
    write_staging_tables(source, stg_fact_order_line=[line(), line(order_id=None)])
    merge_line_corrections(spark, source, warehouse)
    write_input_file(
        source,
        "stg_fact_order_line",
        [line(), line(product_id="p2", loaded_at=datetime(2024, 3, 1))],
    )
    assert rows_of(
        merge_line_corrections(spark, source, warehouse), "product_id", "versions"
    ) == [("p1", 2), ("p2", 1)]
    assert store.read(KEYLESS_LINES).count() == 1


def test_batches_without_history_merge_idempotently(spark, tmp_path, warehouse):
    def merge_and_get_versions(batch_name, *order_ids, **overrides):
        staging_dir = write_staging_tables(
            tmp_path / batch_name,
            stg_fact_order_line=[
                line(order_id=order_id, **overrides) for order_id in order_ids
            ],
        )
        return dict(
            rows_of(
                merge_line_corrections(spark, staging_dir, warehouse),
                "order_id",
                "versions",
            )
        )

    assert merge_and_get_versions("first", *"abc") == dict.fromkeys("abc", 1)
    assert merge_and_get_versions("same instant", "d") == dict.fromkeys("abcd", 1)
    assert merge_and_get_versions("more of that instant", *"efgh") == dict.fromkeys(
        "abcdefgh", 1
    )
    assert merge_and_get_versions(
        "first again, with one more copy", *"abcc"
    ) == dict.fromkeys("abcdefgh", 1) | {"c": 2}
    version_counts = merge_and_get_versions(
        "backdated", "a", "i", loaded_at=datetime(2024, 1, 1)
    )
    assert version_counts == dict.fromkeys("abcdefghi", 1) | {"a": 2, "c": 2}


def test_load_gate_detects_changed_day_with_same_row_count(
    spark, tmp_path, warehouse, store
):
    def run_load_gate(quantity):
        staging_dir = write_staging_tables(
            tmp_path / quantity, stg_fact_order_line=[line(), line(order_qty=quantity)]
        )
        validation_results = rows_of(
            strict_load_gate(spark, staging_dir, warehouse),
            "unreadable_rows",
            "passed",
            "published_rows",
        )
        return validation_results, rows_of(store.read(GATED_LINES), "order_qty")

    assert run_load_gate("11") == ([(0, True, 2)], [(10,), (11,)])
    assert run_load_gate("12") == ([(0, True, 2)], [(10,), (12,)])
    assert run_load_gate("12 pcs") == ([(1, False, 0)], [])


def test_load_gate_unpublishes_invalid_day_and_publishes_corrected_day(
    spark, tmp_path, warehouse, store
):
    def make_line(load_day, **overrides):
        return line(loaded_at=datetime(2024, 3, load_day, 12), **overrides)

    def publish(batch_name, *rows):
        validation_df = strict_load_gate(
            spark,
            write_staging_tables(tmp_path / batch_name, stg_fact_order_line=list(rows)),
            warehouse,
        )
        return [
            count for _, count in rows_of(validation_df, "load_date", "published_rows")
        ]

    assert publish(
        "first",
        make_line(9),
        make_line(9),
        make_line(10),
        make_line(10, order_qty="?"),
        make_line(11),
        make_line(12),
    ) == [2, 0, 1, 1]
    assert publish(
        "second",
        make_line(10),
        make_line(10),
        make_line(11),
        make_line(11, order_qty="?"),
        make_line(12),
        make_line(12),
    ) == [2, 2, 0, 2]
    assert store.read(GATED_LINES).count() == 6


def test_landing_ingests_only_new_uploads_and_quarantines_invalid_ones(
    spark, source, warehouse, store
):
    # Synthetic files: the first has one malformed line and the second has the wrong header for its feed.
    csv_text = "otif,in_full,on_time,order_placement_date,customer_id,ORDER_ID\r\ny,n,,5-3-2024,7,o1\r\nbroken\r\n"
    write_staging_tables(
        source,
        csv_uploads=[
            (1, "orders", "a.csv", LOADED_AT, csv_text),
            (2, "order_lines", "a.csv", LOADED_AT, csv_text),
        ],
    )
    land_fact_files(spark, source, warehouse)
    write_input_file(
        source, "csv_uploads", [(0, "orders", "b.csv", LOADED_AT, csv_text)]
    )
    landed_df = land_fact_files(spark, source, warehouse)
    assert rows_of(landed_df, "upload_id", "order_id", "on_time", "otif") == [
        (0, "o1", None, "y"),
        (1, "o1", None, "y"),
    ]
    assert rows_of(store.read("fact_refused_uploads"), "upload_id", "header_feed") == [
        (2, "orders")
    ]
    assert rows_of(store.read("fact_broken_upload_lines"), "upload_id", "line") == [
        (0, "broken"),
        (1, "broken"),
    ]


def test_warehouse_can_be_rebuilt_from_landed_files(spark, odd, warehouse):
    landed_count = (
        land_fact_files(spark, odd, warehouse).where("feed = 'order_lines'").count()
    )
    land_dimension_files(spark, odd, warehouse)
    counts = dict(
        rows_of(
            rebuild.warehouse_rebuild(spark, warehouse, warehouse),
            "table_name",
            "n_rows",
        )
    )
    assert (
        all(counts.values())
        and landed_count / 2 < counts[LINE_FACT.name] < landed_count
    )


def test_incomplete_repair_is_not_committed(spark, odd, warehouse, store, monkeypatch):
    hosted.hosted_flag_repair(spark, odd, warehouse)
    original_with_stored_flags = hosted.with_stored_flags
    monkeypatch.setattr(
        hosted,
        "with_stored_flags",
        lambda lines_df: original_with_stored_flags(lines_df).where(
            "order_line_id % 2 = 0"
        ),
    )
    with pytest.raises(hosted.IncompleteCopyError):
        hosted.hosted_flag_repair(spark, odd, warehouse)
    assert_matches_reference_sql(
        "hosted_flag_repair", store.read(hosted.REPAIRED_LINES), odd
    )


@pytest.mark.parametrize(
    "job", [hosted.hosted_flag_repair, hosted.hosted_flag_backfill]
)
def test_repair_and_backfill_add_new_hosted_lines_and_preserve_true_flags(
    spark, tmp_path, warehouse, job
):
    job(
        spark,
        write_staging_tables(
            tmp_path / "before",
            hosted_order_line=[{"order_line_id": 1, "otif_flag": "t"}],
        ),
        warehouse,
    )
    updated_source = write_staging_tables(
        tmp_path / "grown",
        hosted_order_line=[
            {"order_line_id": line_id, "otif_flag": "f"} for line_id in (1, 2)
        ],
    )
    assert rows_of(job(spark, updated_source, warehouse), "order_line_id", "otif") == [
        (1, True),
        (2, False),
    ]


def test_hosted_build_refuses_to_overwrite_main_line_fact(spark, odd, warehouse, store):
    with store.load() as load:
        load.define(LINE_FACT)
    with pytest.raises(ValueError, match="folder of its own"):
        hosted.hosted_warehouse_build(spark, odd, warehouse)


def test_spreadsheet_exports_are_imported_by_header_name(spark, tmp_path, warehouse):
    customers_csv, targets_csv, products_csv = (
        tmp_path / f"{name}.csv" for name in ("customers", "targets", "products")
    )
    customers_csv.write_bytes(
        b'City,customer_id,customer_name,currency\r\n"Sel, W",7,"A ""B""",USD\r\n'
    )
    targets_csv.write_bytes(
        b"customer_id,ontime_target%,infull_target%,otif_target%\r\n7,87,,70.5\r\n"
    )
    assert rows_of(import_csv_folder(spark, str(tmp_path), warehouse)) == [
        (CUSTOMERS.staging, 1),
        (TARGETS.staging, 1),
    ]
    assert rows_of(load_dim_customers(spark, warehouse, warehouse)) == [
        (7, 'A "B"', "Sel, W", "USD")
    ]
    assert rows_of(load_dim_targets(spark, warehouse, warehouse)) == [
        ("7", Decimal("0.87"), None, Decimal("0.705"))
    ]

    products_csv.write_bytes(targets_csv.read_bytes())
    with pytest.raises(HeaderMismatchError):
        import_csv_folder(spark, str(tmp_path), warehouse)
