"""Incremental upserts whose cost scales with the incoming rows rather than the size of the target table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.operators.joins import KeySet, build_range_filter
from tallydock.sources.files import materialize
from tallydock.sources.warehouse import (
    Load,
    Table,
    collect_folders,
    collect_month_partitions,
)

RECENT_DAYS = 45
MATCHED_KEY_BYTES = 16 << 20


def recent_day_partition(
    time_col: str, staged: DataFrame, lookback_days: int = RECENT_DAYS
) -> Column:
    """Return the ``day`` partition value: the row's date if it is recent, and null otherwise.

    A date is recent if it is at most ``lookback_days`` before, and not after, the latest ``loaded_at`` in ``staged``.
    Most updates affect recent rows, so these get small daily partitions while the rest of each month shares one.
    """
    latest_load_date = F.lit(
        staged.selectExpr("string(date(max(loaded_at)))").collect()[0][0]
    ).cast("date")
    day = F.col(time_col).cast("date")
    return F.when(day.between(latest_load_date - lookback_days, latest_load_date), day)


def upsert(
    load: Load,
    table: Table,
    incoming: DataFrame,
    keys: Sequence[str],
    resolve_conflicts: Callable[[DataFrame], DataFrame] | None = None,
    day: Column | None = None,
) -> None:
    """Upsert rows with unique keys into a table, rewriting only the folders that contain matching keys.

    An incoming row replaces the existing row unless ``resolve_conflicts`` is given to merge the two; the result may
    move to another month partition. If ``month`` is a key, other months are pruned. If the table is sorted by a key,
    only ranges around the incoming values are searched. ``day`` is the partition value for tables partitioned by day.
    As long as the matched keys fit in ``MATCHED_KEY_BYTES``, unmatched rows are shuffled only for the write.
    """
    affected_folders, months = [], None
    if load.folders(table):
        incoming = materialize(
            incoming.select([name for name in table.columns if name != "day"])
        )
        months = collect_month_partitions(incoming) if "month" in keys else None
    if load.folders(table, months):
        incoming_keys = KeySet(incoming, keys)
        range_filter = (
            build_range_filter(incoming, table.sort_by)
            if table.sort_by in keys
            else F.lit(True)
        )
        matched_df = load.locate(
            table, lambda df: incoming_keys.among(df.where(range_filter)), months
        )
        match_locations = materialize(matched_df.select(*keys, "_folder"))
        affected_folders = collect_folders(match_locations)
    if affected_folders:
        matched_keys = KeySet(match_locations, keys, MATCHED_KEY_BYTES)
        existing = load.scan(table, affected_folders).drop("day")
        if resolve_conflicts:
            resolved = resolve_conflicts(
                matched_keys.among(existing.where(range_filter).unionByName(incoming))
            )
            incoming = matched_keys.outside(incoming).unionByName(resolved)
        incoming = matched_keys.outside(existing).unionByName(incoming)
    load.rewrite(
        table,
        affected_folders,
        incoming.withColumn("day", day) if table.by_day else incoming,
    )
