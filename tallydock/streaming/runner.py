"""Write a stream to a warehouse with exactly-once micro-batch processing.

Each micro-batch is one load, and its batch id is committed atomically with its rows. If the job stops before the commit,
the batch has no effect and is retried; if it stops just after, Spark replays the batch and it is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tallydock.sources.staging import Staging
from tallydock.sources.warehouse import Load, Warehouse


class StreamSource(NamedTuple):
    """A streaming DataFrame and a function that resolves each micro-batch to its new rows, or None if there are none."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame | None]
    name_suffix: str = ""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _get_added_folders(loads: list[Row], table_name: str, generation: int) -> list[str]:
    """Return the folders that ``loads`` added to the given generation of a table."""
    table_loads = (load for load in loads if table_name in (load.arrivals or {}))
    generation_loads = (
        load
        for load in table_loads
        if (load.tables[table_name].generation or 0) == generation
    )
    return [folder for load in generation_loads for folder in load.arrivals[table_name]]


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings: run indefinitely at the ``every`` interval, or process the available data and stop.

    ``files_per_batch`` splits a backlog into micro-batches; if unset, each batch reads all new files.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def follow(
        self,
        spark: SparkSession,
        source: str,
        *table_names: str,
        prepare: Callable[..., DataFrame] = _identity,
    ) -> StreamSource:
        """Return a stream source that applies ``prepare`` to the new rows of the given staging tables.

        For a staging folder it reads new files. For a warehouse it reads newly committed loads, so that the
        stream never sees a failed load, rows overwritten by a later import, or rows whose files were only compacted.
        """
        store = Warehouse(spark, source)
        snapshot = store.snapshot()
        if not all(name in snapshot for name in table_names):
            streams = (
                Staging(spark, source).stream(name, self.files_per_batch)
                for name in table_names
            )
            return StreamSource(prepare(*streams), _identity)

        def read_new_rows(loads_df: DataFrame) -> DataFrame | None:
            committed_loads = loads_df.collect()
            latest_snapshot = store.snapshot()
            folders = {
                name: _get_added_folders(
                    committed_loads, name, latest_snapshot.generation(name)
                )
                for name in table_names
            }
            tables = (
                snapshot.scan(snapshot.tables()[name], folders[name])
                for name in table_names
            )
            return prepare(*tables) if any(folders.values()) else None

        return StreamSource(
            store.arrivals(self.files_per_batch), read_new_rows, "_from_warehouse"
        )


AVAILABLE_NOW = Pace()
EVERY_15_MINUTES = Pace(every="15 minutes")


class MissingCheckpointError(RuntimeError):
    """Raised when a stream has already written to the warehouse but has no checkpoint to resume from."""


def run_stream(
    store: Warehouse,
    name: str,
    stream_source: StreamSource,
    process_batch: Callable[[Load, DataFrame], None],
    trigger: Pace,
) -> None:
    """Pass each micro-batch to ``process_batch``, resuming from the named stream's checkpoint."""
    name += stream_source.name_suffix
    last_batch_key = f"last_batch:{name}"
    checkpoint = f"{store.root}/_checkpoints/{name}"
    if last_batch_key in store.snapshot().marks and not store.files.exists(checkpoint):
        raise MissingCheckpointError(
            f"{name} has stored rows, but its checkpoint {checkpoint} is gone"
        )

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with store.load() as load:
            if (
                batch_id > load.marks.get(last_batch_key, -1)
                and (rows := stream_source.rows_of(batch_df)) is not None
            ):
                process_batch(load, rows)
                load.marks[last_batch_key] = batch_id

    writer = stream_source.stream.writeStream.foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
