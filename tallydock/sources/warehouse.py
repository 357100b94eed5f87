"""Parquet tables with atomic commits and snapshot isolation.

Each load writes to its own folders, ``<table>/load=<id>/[<partition>/]``. They become visible only when
the load commits a small manifest listing each table's current folders. A job that fails midway therefore
changes nothing, and since files are immutable, concurrent readers are unaffected.
"""

import copy
import json
import logging
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.sources.catalog import NULL_PARTITION, share_table
from tallydock.sources.files import (
    HadoopFileSystem,
    configure_file_stream,
    new_scratch_path,
)

_log = logging.getLogger(__name__)

Months = Collection[str | None]

# Key in ``marks`` for the catalog database and the tables to keep in sync with it.
SHARED = "shared"
LOADS_PER_MERGE = 8

_FIRST_LOAD_TIER = 3
_ROWS_PER_SORTED_PAGE = 256
_PUBLISH_LOCK = threading.Lock()


class ConcurrentLoadError(RuntimeError):
    """Raised when another job committed to the same table while this load was running."""


@dataclass(frozen=True)
class Table:
    """A warehouse table's name, schema and storage layout.

    ``by_month`` partitions by the ``month`` column, and ``by_day`` subpartitions by ``day``. ``rebalance`` shuffles
    before writing to produce evenly sized files; disable it when the input is already balanced. ``sort_by`` sorts
    each file by a column and uses small Parquet pages, so that filters on that column can skip most of the data.
    """

    name: str
    schema: str
    by_month: bool = False
    rebalance: bool = True
    by_day: bool = False
    sort_by: str | None = None

    @property
    def partitions(self) -> list[str]:
        return ["month"] * self.by_month + ["day"] * self.by_day

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        return self.struct.names


class WriteResult(NamedTuple):
    """The written rows, read back from storage, and their month partitions."""

    rows: DataFrame
    months: set[str | None]


def collect_month_partitions(df: DataFrame) -> set[str | None]:
    """Collect the distinct ``month`` partition values. Low cardinality makes this safe on the driver."""
    return {
        row[0]
        for row in df.select("month")
        .distinct()
        .select(F.col("month").cast("string"))
        .collect()
    }


def collect_folders(df: DataFrame) -> list[str]:
    """Collect the distinct folders from the result of ``Snapshot.locate``."""
    return sorted(row[0] for row in df.select("_folder").distinct().collect())


def _parse_folder_month(folder: str) -> str | None:
    value = folder.partition("/month=")[2].partition("/")[0]
    return None if value in ("", NULL_PARTITION) else value


def _parse_folder_tier(folder: str) -> int:
    """Return a folder's approximate size tier. Compaction merges ``LOADS_PER_MERGE`` folders into the next tier."""
    match = re.match(r"load=(\d+)-", folder)
    return int(match[1]) if match else 0


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


class Snapshot:
    """The warehouse tables as of one manifest version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    def __contains__(self, table: Table | str) -> bool:
        return _get_table_name(table) in self.manifest["tables"]

    @property
    def marks(self) -> dict:
        """Job metadata committed with the tables, such as the last processed micro-batch."""
        return self.manifest["marks"]

    def tables(self) -> dict[str, Table]:
        return {
            name: Table(**entry["table"])
            for name, entry in list(self.manifest["tables"].items())
        }

    def folders(self, table: Table | str, months: Months | None = None) -> list[str]:
        all_folders = self.manifest["tables"].get(
            _get_table_name(table), {"folders": []}
        )["folders"]
        return [
            folder
            for folder in all_folders
            if months is None or _parse_folder_month(folder) in months
        ]

    def generation(self, table: Table | str) -> int:
        """Return the number of times the table has been truncated for a full refresh."""
        return (
            self.manifest["tables"].get(_get_table_name(table), {}).get("generation", 0)
        )

    def read(self, table: Table | str, months: Months | None = None) -> DataFrame:
        """Read a table, optionally pruned to ``months``. A declared table that was never written is empty."""
        resolved_table = self.tables().get(_get_table_name(table), table)
        if isinstance(resolved_table, str):
            raise KeyError(f"no table named {table} in {self.root}")
        return self.scan(resolved_table, self.folders(resolved_table, months))

    def scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders of a table."""
        schema = table.struct
        if not folders:
            return (
                self.spark.range(1)
                .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
                .limit(0)
            )
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.schema}, load string").option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/{folder}" for folder in folders)
        ).selectExpr(*schema.names)

    def locate(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        months: Months | None = None,
    ) -> DataFrame:
        """Return the rows matching ``row_filter`` with their source ``_folder``. Requires at least one folder to scan."""
        df = self.read(table, months).withColumn("_file", F.col("_metadata.file_path"))
        return (
            row_filter(df)
            .withColumn("_folder", F.regexp_extract("_file", r".*/(load=.*)/", 1))
            .drop("_file")
        )

    def folders_holding(
        self,
        table: Table,
        row_filter: Callable[[DataFrame], DataFrame],
        months: Months | None = None,
    ) -> list[str]:
        """Return the table's folders that contain rows matching ``row_filter``."""
        return (
            collect_folders(self.locate(table, row_filter, months))
            if self.folders(table, months)
            else []
        )


class Load(Snapshot):
    """An uncommitted transaction that reads its own writes. ``before`` is its base snapshot.

    ``arrivals`` maps each table to the folders with appended rather than rewritten rows. Streams consume these.
    """

    def __init__(self, before: Snapshot, fs: HadoopFileSystem):
        super().__init__(before.spark, before.root, copy.deepcopy(before.manifest))
        self.before = before
        self.arrivals = defaultdict(list)
        self._files = fs

    def _enter(self, table: Table, folders: list[str], generation: int) -> None:
        self.manifest["tables"][table.name] = {
            "table": asdict(table),
            "folders": folders,
            "generation": generation,
        }

    def define(self, table: Table) -> None:
        """Create an empty table with the declared schema, replacing any existing table."""
        self._enter(table, [], self.generation(table) + bool(self.folders(table)))
        self.arrivals.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> WriteResult:
        """Overwrite the whole table with ``df``, using the given schema."""
        self.define(table)
        return self.append(table, df)

    def append(
        self, table: Table, df: DataFrame, replacing: Months = ()
    ) -> WriteResult:
        """Append ``df`` to a table, overwriting the month partitions in ``replacing``."""
        return self.rewrite(table, self.folders(table, replacing), df)

    def rewrite(
        self, table: Table, folders: Collection[str], df: DataFrame, tier: int = 0
    ) -> WriteResult:
        """Write ``df`` to a table, replacing the given folders."""
        current_folders = self.folders(table)
        replaced_folders = set(folders)
        if current_folders and self.tables()[table.name].struct != table.struct:
            raise ValueError(
                f"{table.name} is stored with another schema; replace it instead"
            )
        folder = (
            f"load={tier if current_folders else _FIRST_LOAD_TIER}-{uuid.uuid4().hex}"
        )
        added_folders = self._write(table, df, folder)
        retained_folders = [
            name for name in current_folders if name not in replaced_folders
        ]
        self._enter(table, retained_folders + added_folders, self.generation(table))
        if not replaced_folders:
            self.arrivals[table.name].append(folder)
        return WriteResult(
            self.scan(table, added_folders),
            {_parse_folder_month(name) for name in added_folders},
        )

    def merge(self, table: Table, folders: Collection[str]) -> None:
        """Compact folders into one per partition, with evenly sized files. The data is unchanged."""
        tier = max(map(_parse_folder_tier, folders)) + 1
        self.rewrite(
            replace(table, rebalance=True), folders, self.scan(table, folders), tier
        )

    def merge_small_loads(self, table: Table) -> None:
        """Run size-tiered compaction on partitions with at least ``LOADS_PER_MERGE`` folders in one tier.

        Folders per partition and write amplification then grow only logarithmically with the number of loads.
        """
        compaction_groups = defaultdict(list)
        for folder in self.folders(table):
            compaction_groups[
                _parse_folder_tier(folder), folder.partition("/")[2]
            ].append(folder)
        candidates = [
            folder
            for folders in compaction_groups.values()
            if len(folders) >= LOADS_PER_MERGE
            for folder in folders
        ]
        if candidates:
            lowest_tier = min(map(_parse_folder_tier, candidates))
            self.merge(
                table,
                [
                    folder
                    for folder in candidates
                    if _parse_folder_tier(folder) == lowest_tier
                ],
            )
            self.merge_small_loads(table)

    def _write(self, table: Table, df: DataFrame, folder: str) -> list[str]:
        base_path = f"{self.root}/{table.name}"
        schema = table.struct
        options = {}
        df = df.selectExpr(*schema.names).to(schema)
        if table.rebalance:
            df = df.hint("rebalance", *table.partitions)
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partitions, table.sort_by)
            options["parquet.page.row.count.limit"] = _ROWS_PER_SORTED_PAGE
        df.write.options(**options).partitionBy(*table.partitions).parquet(
            f"{base_path}/{folder}"
        )
        return self._files.partitions_in(base_path, folder, table.partitions)


class Warehouse:
    """A folder of tables whose commits are tracked by versioned manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, or a new one in the cluster's shared folder if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        return self._snapshot(self._latest_version())

    def read(self, table: Table | str, months: Months | None = None) -> DataFrame:
        return self.snapshot().read(table, months)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        load = Load(self.snapshot(), self.files)
        yield load
        for table in load.tables().values():
            if load.folders(table) != load.before.folders(table):
                load.merge_small_loads(table)
        with _PUBLISH_LOCK:
            while load.manifest != load.before.manifest and not self._publish(load):
                continue
            if SHARED in load.marks:
                self._update_catalogue()

    def _update_catalogue(self) -> None:
        snapshot = self.snapshot()
        database, table_names = snapshot.marks[SHARED]
        if not self.spark.catalog.databaseExists(database):
            _log.warning(
                "this session has no database %s, so its views lag until the next load that has",
                database,
            )
            return
        for table in (
            table for name, table in snapshot.tables().items() if name in table_names
        ):
            location = f"{self.root}/{table.name}"
            folders = snapshot.folders(table)
            share_table(
                self.spark,
                database,
                table.name,
                table.struct,
                table.partitions,
                location,
                folders,
            )

    def arrivals(self, loads_per_batch: int | None = None) -> DataFrame:
        """Stream one row per committed load, with its ``arrivals`` and the generations of its ``tables``."""
        schema = "arrivals map<string, array<string>>, tables map<string, struct<generation: int>>"
        reader = self.spark.readStream.schema(schema).option("pathGlobFilter", "*.json")
        return configure_file_stream(reader, loads_per_batch).json(
            f"{self.root}/_manifests"
        )

    def _publish(self, load: Load) -> bool:
        """Commit the load on top of the latest manifest. Return False if another job wrote the next version first."""
        version = self._latest_version()
        manifest = self._snapshot(version).manifest
        for section, entries in load.manifest.items():
            for name, entry in entries.items():
                base_entry = load.before.manifest[section].get(name)
                if entry == base_entry:
                    continue
                if manifest[section].get(name) != base_entry:
                    raise ConcurrentLoadError(
                        f"{name} changed while this load ran; run it again"
                    )
                manifest[section][name] = entry
        manifest_json = json.dumps(manifest | {"arrivals": load.arrivals})
        return self.files.create_text(self._manifest_path(version + 1), manifest_json)

    def _snapshot(self, version: int) -> Snapshot:
        manifest = (
            json.loads(self.files.read_text(self._manifest_path(version)))
            if version
            else {}
        )
        return Snapshot(
            self.spark,
            self.root,
            {section: manifest.get(section, {}) for section in ("tables", "marks")},
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no file listing is needed."""
        version, step = 0, 1
        while step:
            if self.files.exists(self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
