"""Full and incremental loads of the order line and order fact tables, with unparseable rows quarantined.

Full rebuilds and incremental refreshes write to the same two tables. Each fact table tracks the files it was rebuilt
from and the uploads it has ingested, so a stream that reads them later does not ingest them again.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.periods import truncate_to_month
from tallydock.model.inputs import Inputs
from tallydock.model.lines import (
    IS_DROPPED,
    IS_REJECTED,
    clean_lines,
    invalid_column_names,
    parse_lines,
    get_rejected_lines,
)
from tallydock.model.orders import clean_orders, get_rejected_reports, winning_reports
from tallydock.model.tables import (
    LINE_FACT,
    LINE_QUARANTINE,
    ORDER_FACT,
    ORDER_QUARANTINE,
)
from tallydock.operators.joins import KeySet
from tallydock.operators.running import (
    assign_file_blocks,
    number_rows,
    with_file_position,
)
from tallydock.operators.upsert import recent_day_partition, upsert
from tallydock.plans.bookkeeping import summary_to_dict, report
from tallydock.plans.stored_kpis import FACT_KPIS
from tallydock.quality.census import date_bounds
from tallydock.quality.flags import count_null_flags
from tallydock.session import run_in_parallel
from tallydock.sources.files import materialize
from tallydock.sources.staging import LINE_COLUMNS
from tallydock.sources.warehouse import SHARED, Load, Table, Warehouse, WriteResult

_LAST_LINE_ID = f"last_id:{LINE_FACT.name}"
_MAX_PUSHDOWN_ORIGINS = 10_000


class LineTally(NamedTuple):
    """A single-pass profile of staged lines: rejected rows, plus the row count and date range per block of valid rows."""

    staged: DataFrame
    rejected: DataFrame
    blocks: DataFrame

    @classmethod
    def of(cls, staged: DataFrame) -> "LineTally":
        """Profile staged lines that have the columns from ``with_file_position``."""
        date_col = "order_placement_date_value"
        row_struct = F.struct(
            *LINE_COLUMNS,
            "loaded_at",
            "source_file",
            "source_row",
            invalid_column_names().alias("bad_columns"),
        )
        profile = materialize(
            assign_file_blocks(
                parse_lines(staged).where(f"NOT {IS_DROPPED}"),
                truncate_to_month(date_col),
            )
            .groupBy("block", F.when(F.expr(IS_REJECTED), row_struct).alias("rejected"))
            .agg(F.expr("count(*) AS n_rows"), *date_bounds(date_col))
        )
        return cls(
            staged,
            profile.where("rejected IS NOT NULL").select("rejected.*"),
            profile.where("rejected IS NULL"),
        )

    def figures(self) -> dict:
        """Return the number of valid lines and their earliest and latest placement dates."""
        bounds = "min(first_date) AS first_date", "max(last_date) AS last_date"
        return summary_to_dict(
            self.blocks.selectExpr("zeroifnull(sum(n_rows)) AS n_rows", *bounds)
        )

    def numbered(self, last_id: int) -> DataFrame:
        """Return the valid lines with consecutive ``order_line_id`` values starting at ``last_id + 1``."""
        lines = assign_file_blocks(clean_lines(self.staged), F.col("month"))
        return number_rows(lines, self.blocks, "order_line_id", last_id)


def with_origin(scan: DataFrame) -> DataFrame:
    """Add the file position columns and ``origin``, which identifies each row's upload if available, or else its file."""
    origin = (
        F.xxhash64("upload_id", "loaded_at")
        if "upload_id" in scan.columns
        else F.col("source_file")
    )
    return with_file_position(scan).withColumn("origin", origin)


def _get_origins_table(fact: Table) -> Table:
    return Table(f"{fact.name}_origins", "origin bigint", rebalance=False)


def _record_origins(load: Load, fact: Table, staged: DataFrame) -> None:
    load.append(_get_origins_table(fact), staged.select("origin").distinct())


def skip_rebuilt_files(store: Warehouse, fact: Table, scan: DataFrame) -> DataFrame:
    """Apply ``with_origin`` to a scan and prune the files that the fact table was rebuilt from.

    This is only an I/O optimization. Each load still filters out any remaining rows that were already ingested.
    """
    snapshot = store.snapshot()
    origins_table = _get_origins_table(fact)
    df = with_origin(scan)
    if "upload_id" in scan.columns or origins_table not in snapshot:
        return df
    ingested_origins = ", ".join(
        f"{row.origin}L"
        for row in snapshot.read(origins_table).take(_MAX_PUSHDOWN_ORIGINS)
    )
    return df.where(f"origin NOT IN ({ingested_origins})") if ingested_origins else df


def _claim_new_rows(load: Load, fact: Table, staged: DataFrame) -> DataFrame:
    """Return the rows not yet ingested and record their uploads, since two streams can deliver the same upload."""
    origins_table = _get_origins_table(fact)
    new_rows = (
        KeySet(load.read(origins_table), ["origin"]).outside(staged)
        if origins_table in load
        else staged
    )
    if "upload_id" in staged.columns:
        _record_origins(load, fact, new_rows)
    return new_rows


def _write_lines(load: Load, staged: DataFrame) -> WriteResult:
    tally = LineTally.of(staged)
    last_id = load.marks.get(_LAST_LINE_ID, 0)
    write_result, metrics, _ = run_in_parallel(
        load.spark,
        lambda: load.append(LINE_FACT, tally.numbered(last_id)),
        tally.figures,
        lambda: load.append(LINE_QUARANTINE, tally.rejected),
    )
    report(load, LINE_FACT, metrics)
    load.marks[_LAST_LINE_ID] = last_id + metrics["n_rows"]
    return write_result


def replace_line_fact(load: Load, staged: DataFrame) -> None:
    """Overwrite the line fact and quarantine tables, and rebuild the stored KPIs if shared views read them.

    Line IDs are consecutive from 1 and remain stable until the next rebuild.
    """
    for table in (LINE_FACT, LINE_QUARANTINE, _get_origins_table(LINE_FACT)):
        load.define(table)
    load.marks[_LAST_LINE_ID] = 0
    FACT_KPIS.discard(load)
    run_in_parallel(
        load.spark,
        lambda: _write_lines(load, with_file_position(staged)),
        lambda: _record_origins(load, LINE_FACT, with_origin(staged)),
    )
    if SHARED in load.marks:
        FACT_KPIS.catch_up(load)


def add_to_line_fact(load: Load, staged: DataFrame) -> None:
    """Append new lines from ``with_origin`` to the fact and quarantine tables, and update the stored KPIs."""
    FACT_KPIS.add(load, _write_lines(load, _claim_new_rows(load, LINE_FACT, staged)))


def replace_order_fact(load: Load, staged: DataFrame) -> None:
    """Overwrite the order fact and quarantine tables. Daily partitions are only created by later upserts."""

    def write_fact() -> None:
        written_df = load.replace(
            ORDER_FACT, clean_orders(staged).selectExpr("*", "date(NULL) AS day")
        ).rows
        report(load, ORDER_FACT, summary_to_dict(count_null_flags(written_df)))

    load.define(_get_origins_table(ORDER_FACT))
    run_in_parallel(
        load.spark,
        write_fact,
        lambda: load.replace(ORDER_QUARANTINE, get_rejected_reports(staged)),
        lambda: _record_origins(load, ORDER_FACT, with_origin(staged)),
    )


def add_to_order_fact(load: Load, staged: DataFrame) -> None:
    """Upsert new reports from ``with_origin``, using the same deduplication rule as a full rebuild."""
    staged = _claim_new_rows(load, ORDER_FACT, staged)
    day = recent_day_partition("order_placement_date", staged)
    run_in_parallel(
        load.spark,
        lambda: upsert(
            load, ORDER_FACT, clean_orders(staged), ["order_id"], winning_reports, day
        ),
        lambda: load.append(ORDER_QUARANTINE, get_rejected_reports(staged)),
    )


def load_order_line_fact(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build the typed line fact table from raw order lines, adding service flags and consecutive line IDs."""
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        replace_line_fact(load, Inputs(spark, source).staged("stg_fact_order_line"))
    return store.read(LINE_FACT).drop("loaded_at", "month")


def load_order_fact(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build the typed order fact table from raw carrier reports, deduplicated to one report per order."""
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        replace_order_fact(load, Inputs(spark, source).staged("stg_fact_aggregate"))
    return store.read(ORDER_FACT).drop("loaded_at", "versions", "month", "day")


def quarantine_order_lines(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine staged lines with unparseable dates or quantities, recording which columns are invalid."""
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        load.replace(
            LINE_QUARANTINE,
            get_rejected_lines(Inputs(spark, source).staged("stg_fact_order_line")),
        )
    return store.read(LINE_QUARANTINE)
