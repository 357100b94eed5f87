"""Track which staged rows a table has ingested, so that a batch job processes each load once.

Previously processed files are skipped. Rows in a new file count as new even if they match stored rows, since
duplicates are valid data. The exception is when files have been removed from staging: a new file may then be a renamed
or extended version of an old one, so its rows are deduplicated one-for-one against those of the removed files.
"""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.functions.periods import (
    REPORTING_DATE,
    timestamp_ntz_literal,
    truncate_to_month,
    month_start,
)
from tallydock.operators.columns import row_hash
from tallydock.operators.running import (
    FILE_ID_EXPR,
    add_grouped_running_totals,
    with_file_position,
)
from tallydock.session import run_in_parallel
from tallydock.sources.files import materialize
from tallydock.sources.warehouse import Load, Table, collect_month_partitions

HALF_YEAR_START = month_start(REPORTING_DATE, -5)

_ROW_KEY = ["loaded_at", "digest"]


def split_history_load(staged: DataFrame, cutoff_date: date | None) -> list[DataFrame]:
    """Split rows into those loaded before ``cutoff_date`` and the rest. Without a cutoff, return a single batch."""
    if cutoff_date is None:
        return [staged]
    is_history = F.col("loaded_at") < timestamp_ntz_literal(cutoff_date)
    return [staged.where(is_history), staged.where(~is_history)]


class IngestionLedger:
    """Tracks the files ingested into a table, with a compact ledger entry for each of their rows."""

    def __init__(self, table: Table):
        self._files = Table(f"{table.name}_files", "source_file bigint")
        self._receipts = Table(
            f"{table.name}_receipts",
            "source_file bigint, loaded_at timestamp_ntz, digest bigint, taken boolean, month date",
            by_month=True,
            rebalance=False,
        )

    def _set_off(
        self, load: Load, rows: DataFrame, current_files: DataFrame
    ) -> DataFrame:
        """Set ``taken`` to false on as many copies of each row as were already ingested from since-removed files."""
        skip_count = F.expr("count_if(taken) - count(path) AS credit")
        ledger_entries = load.read(self._receipts, collect_month_partitions(rows)).join(
            current_files, "source_file", "left"
        )
        skip_counts = materialize(
            ledger_entries.groupBy(*_ROW_KEY).agg(skip_count).where("credit > 0")
        )
        numbered = add_grouped_running_totals(
            rows, _ROW_KEY, ["source_file", "source_row"], {"copy": "1L"}
        )
        flagged = numbered.join(skip_counts, _ROW_KEY, "left").withColumn(
            "taken", F.expr("copy > zeroifnull(credit)")
        )
        return materialize(flagged.drop("copy", "credit"))

    def take_new(self, load: Load, staged: DataFrame) -> DataFrame | None:
        """Return the rows of a Parquet scan that have not been ingested yet, or None if it has no new files.

        The rows include the ``with_file_position`` columns, and count as ingested once the load commits.
        """
        spark = load.spark
        paths = [unquote(path) for path in staged.inputFiles()]
        if not paths:
            return None
        current_files = spark.read.load(paths, "binaryFile").selectExpr(
            "path", f"{FILE_ID_EXPR} AS source_file"
        )
        processed_files = load.read(self._files)
        new_files = current_files.join(processed_files, "source_file", "anti")
        if not (new_paths := [row.path for row in new_files.collect()]):
            return None
        ledger_columns = {
            "digest": row_hash(staged.columns),
            "month": truncate_to_month("loaded_at"),
            "taken": F.lit(True),
        }
        rows = with_file_position(
            spark.read.schema(staged.schema).parquet(*new_paths)
        ).withColumns(ledger_columns)
        if not processed_files.join(current_files, "source_file", "anti").isEmpty():
            rows = self._set_off(load, rows, current_files)
        run_in_parallel(
            spark,
            lambda: load.append(self._files, new_files),
            lambda: load.append(self._receipts, rows),
        )
        return rows.where("taken").drop(*ledger_columns)
