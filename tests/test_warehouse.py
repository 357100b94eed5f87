"""Tests for atomic warehouse commits, table maintenance, and shared folder configuration."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallydock.plans.maintenance import compact, find_unused_folders
from tallydock.sources.files import HadoopFileSystem, get_shared_folder
from tallydock.sources.warehouse import ConcurrentLoadError, Table, Warehouse
from tests.support import rows_of

UNPARTITIONED_TABLE = Table("plain", "id bigint")
OTHER_TABLE = Table("other", "id bigint")
MONTHLY_TABLE = Table("monthly", "id bigint, month date", by_month=True)


@pytest.fixture
def store(spark, warehouse):
    return Warehouse(spark, warehouse)


def test_interrupted_load_commits_nothing(spark, store):
    with store.load() as load:
        load.replace(UNPARTITIONED_TABLE, spark.range(1))
    with pytest.raises(InterruptedError), store.load() as load:
        load.replace(UNPARTITIONED_TABLE, spark.range(5))
        load.replace(OTHER_TABLE, spark.range(5))
        assert load.read(UNPARTITIONED_TABLE).count() == 5
        raise InterruptedError
    assert rows_of(store.read(UNPARTITIONED_TABLE)) == [(0,)] and list(
        store.snapshot().tables()
    ) == ["plain"]


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, store):
    with store.load() as load:
        load.replace(UNPARTITIONED_TABLE, spark.range(2))
    snapshot_df = store.read(UNPARTITIONED_TABLE)
    with store.load() as load:
        load.define(UNPARTITIONED_TABLE)
    assert (snapshot_df.count(), store.read(UNPARTITIONED_TABLE).count()) == (2, 0)


def test_concurrent_loads_conflict_only_on_same_table(spark, store):
    with store.load() as outer_load:
        outer_load.replace(UNPARTITIONED_TABLE, spark.range(1))
        with store.load() as inner_load:
            inner_load.replace(OTHER_TABLE, spark.range(2))
    with pytest.raises(ConcurrentLoadError), store.load() as outer_load:
        outer_load.append(OTHER_TABLE, spark.range(10))
        with store.load() as inner_load:
            inner_load.append(OTHER_TABLE, spark.range(1))
    assert (
        store.read(UNPARTITIONED_TABLE).count(),
        store.read(OTHER_TABLE).count(),
    ) == (1, 3)


def test_append_rejects_schema_mismatch(spark, store):
    with store.load() as load:
        load.replace(UNPARTITIONED_TABLE, spark.range(1))
        with pytest.raises(ValueError, match="another schema"):
            load.append(Table("plain", "id string"), spark.range(1))


def test_compaction_preserves_rows_and_leaves_replaced_folders_unused(spark, store):
    rows = [(0, date(2024, 1, 1)), (1, None), (2, None), (3, None)]
    for row in rows:
        with store.load() as load:
            load.append(
                MONTHLY_TABLE, spark.createDataFrame([row], MONTHLY_TABLE.schema)
            )
            load.append(UNPARTITIONED_TABLE, spark.range(row[0], row[0] + 1))
    assert (
        compact(store, max_loads=2) == ["monthly", "plain"]
        and compact(store, max_loads=2) == []
    )
    assert (
        rows_of(store.read(MONTHLY_TABLE)) == rows
        and store.read(UNPARTITIONED_TABLE).count() == 4
    )
    assert [
        len(store.snapshot().folders(table))
        for table in (MONTHLY_TABLE, UNPARTITIONED_TABLE)
    ] == [2, 1]
    unused_folders = find_unused_folders(store)
    assert len(unused_folders) == 3 + 4 and all(
        Path(folder).is_dir() for folder in unused_folders
    )


def test_auto_compaction_limits_folder_count_without_rewriting_first_load(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tallydock.sources.warehouse.LOADS_PER_MERGE", 3)
    folder_listings = []
    for row_id in range(20):
        with store.load() as load:
            load.append(UNPARTITIONED_TABLE, spark.range(row_id, row_id + 1))
        folder_listings.append(store.snapshot().folders(UNPARTITIONED_TABLE))
    assert (
        max(map(len, folder_listings)) == 6
        and folder_listings[0][0] in folder_listings[-1]
    )
    assert rows_of(store.read(UNPARTITIONED_TABLE)) == [
        (row_id,) for row_id in range(20)
    ]


def test_exactly_one_concurrent_writer_creates_manifest(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = tmp_path / "1.json"
    with ThreadPoolExecutor(16) as pool:
        created = list(
            pool.map(
                lambda writer_id: fs.create_text(str(path), str(writer_id)), range(16)
            )
        )
    assert (
        created.count(True) == 1
        and path.read_text() == str(created.index(True))
        and list(tmp_path.iterdir()) == [path]
    )


def make_stub_session(master: str, conf: dict):
    """Return a stub SparkSession, since the tests have no cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "/shared/scratch"})
        )
        == "/shared/scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))
