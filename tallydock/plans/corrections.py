"""Current-state order line table, in which resent or corrected lines replace their earlier versions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tallydock.functions.service import sum_columns
from tallydock.model.inputs import Inputs
from tallydock.model.lines import clean_lines
from tallydock.operators.keys import (
    DuplicateKeyFilter,
    deduplicate_by_key,
    prefer_latest,
    prefer_smallest,
)
from tallydock.operators.upsert import recent_day_partition, upsert
from tallydock.plans.ledger import HALF_YEAR_START, IngestionLedger, split_history_load
from tallydock.session import run_in_parallel
from tallydock.sources.staging import (
    LINE_DATES,
    LINE_QUANTITIES,
    SCHEMAS,
    TYPED_LINE_SCHEMA,
)
from tallydock.sources.warehouse import Load, Table, Warehouse

LINE_KEY = ("order_id", "product_id")
CURRENT_LINES = Table(
    "current_order_line",
    f"{TYPED_LINE_SCHEMA}, otif boolean, loaded_at timestamp_ntz, versions bigint, month date, day date",
    by_month=True,
    by_day=True,
    sort_by="order_id",
)
KEYLESS_LINES = Table("current_order_line_set_aside", SCHEMAS["stg_fact_order_line"])

_DETAIL_COLUMNS = ("customer_id", *LINE_DATES, *LINE_QUANTITIES)
_HAS_KEY = "(order_id IS NOT NULL AND product_id IS NOT NULL)"


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently loaded version per order and product. Can be reapplied to merge results across loads."""
    order_by = prefer_latest("loaded_at") + prefer_smallest(*_DETAIL_COLUMNS)
    return deduplicate_by_key(
        versions,
        LINE_KEY,
        [*_DETAIL_COLUMNS, "otif", "loaded_at", "month"],
        order_by,
        *sum_columns("versions"),
    )


def _upsert_latest_lines(
    load: Load, batch: DataFrame, duplicate_filter: DuplicateKeyFilter, day: Column
) -> None:
    """Upsert the latest version of each line and quarantine lines with null keys.

    Only possible duplicates are sorted and shuffled for deduplication.
    """
    unique_lines, possible_duplicates = (
        clean_lines(df).selectExpr("*", "1L AS versions")
        for df in duplicate_filter.split(batch.where(_HAS_KEY))
    )
    deduplicated = latest_versions(possible_duplicates)
    incoming = unique_lines.select(deduplicated.columns).unionByName(deduplicated)
    run_in_parallel(
        load.spark,
        lambda: upsert(load, CURRENT_LINES, incoming, LINE_KEY, latest_versions, day),
        lambda: load.append(KEYLESS_LINES, batch.where(f"NOT {_HAS_KEY}")),
    )


def merge_line_corrections(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    history_before: date | None = HALF_YEAR_START,
) -> DataFrame:
    """Merge staged order lines, keeping the latest version of each and a count of the versions received.

    Only unprocessed staged files are read, regardless of their load timestamps, so reruns are idempotent. A new table
    is first backfilled with the lines loaded before ``history_before``, and the rest are then merged incrementally.
    The result does not depend on the cutoff date.
    """
    staged = Inputs(spark, source).staged("stg_fact_order_line")
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        if (
            new_lines := IngestionLedger(CURRENT_LINES).take_new(load, staged)
        ) is not None:
            duplicate_filter = DuplicateKeyFilter(new_lines, LINE_KEY)
            day = recent_day_partition("order_placement_date", new_lines)
            for batch in split_history_load(
                new_lines, None if CURRENT_LINES in load else history_before
            ):
                _upsert_latest_lines(load, batch, duplicate_filter, day)
    return store.read(CURRENT_LINES).selectExpr(
        *LINE_KEY, *_DETAIL_COLUMNS, "otif", "loaded_at", "versions"
    )
