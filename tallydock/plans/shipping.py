"""Append cleaned lines to the hosted line fact table with stable surrogate keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.inputs import Inputs
from tallydock.model.tables import REJECTED_LINE_SCHEMA
from tallydock.operators.keys import validate_primary_key
from tallydock.plans.bookkeeping import get_last_load_metrics, report
from tallydock.plans.facts import LineTally
from tallydock.plans.hosted import IncompleteCopyError
from tallydock.plans.ledger import HALF_YEAR_START, IngestionLedger, split_history_load
from tallydock.session import run_in_parallel
from tallydock.sources.staging import TYPED_LINE_SCHEMA
from tallydock.sources.warehouse import Load, Table, Warehouse

EXPORTED_LINES = Table(
    "hosted_fact_order_line",
    f"order_line_id bigint, {TYPED_LINE_SCHEMA}, in_full boolean, on_time boolean, otif boolean, appended boolean",
    rebalance=False,
)
EXPORT_QUARANTINE = Table("hosted_fact_order_line_set_aside", REJECTED_LINE_SCHEMA)

_ID_RANGE_BITS = 48
_NUM_ID_RANGES = 1 << 63 - _ID_RANGE_BITS


def _initialize_export(load: Load, hosted_lines: DataFrame) -> None:
    """Copy the hosted lines, and record an id followed by a large unused range (usually the maximum id)."""
    written = load.replace(
        EXPORTED_LINES, hosted_lines.withColumn("appended", F.lit(False))
    ).rows
    id_range = F.shiftright("order_line_id", _ID_RANGE_BITS)
    max_id_by_range = dict(
        written.where("order_line_id >= 0")
        .groupBy(id_range)
        .agg(F.max("order_line_id"))
        .collect()
    )
    start_range = next(
        index for index in range(_NUM_ID_RANGES - 1) if index + 1 not in max_id_by_range
    )
    n_rows = validate_primary_key(written, "order_line_id", EXPORTED_LINES.name)
    report(
        load,
        EXPORTED_LINES,
        {"n_rows": n_rows, "last_id": max_id_by_range.get(start_range, 0)},
    )


def _export_batch(load: Load, staged: DataFrame) -> None:
    """Append one batch. Only the new id range is validated, since earlier ids were already checked."""
    previous_metrics = get_last_load_metrics(load, EXPORTED_LINES)
    line_tally = LineTally.of(staged)
    batch_metrics, *_ = run_in_parallel(
        load.spark,
        line_tally.figures,
        lambda: load.append(
            EXPORTED_LINES,
            line_tally.numbered(previous_metrics["last_id"]).withColumn(
                "appended", F.lit(True)
            ),
        ),
        lambda: load.append(EXPORT_QUARANTINE, line_tally.rejected),
    )
    expected_metrics = {
        name: value + batch_metrics["n_rows"]
        for name, value in previous_metrics.items()
    }
    exported = load.read(EXPORTED_LINES)
    new_lines = exported.where(
        F.col("order_line_id").between(
            previous_metrics["last_id"] + 1, expected_metrics["last_id"]
        )
    )
    n_new = validate_primary_key(new_lines, "order_line_id", EXPORTED_LINES.name)
    n_rows = exported.count()
    if (n_new, n_rows) != (batch_metrics["n_rows"], expected_metrics["n_rows"]):
        raise IncompleteCopyError(
            f"{EXPORTED_LINES.name}: {n_new} new ids in {n_rows} rows, but expected {expected_metrics}"
        )
    report(load, EXPORTED_LINES, expected_metrics)


def ship_lines_to_hosted(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    history_before: date | None = HALF_YEAR_START,
) -> DataFrame:
    """Append the clean staged lines to a stored copy of the hosted lines, assigning each a new, stable id.

    Previously exported files are skipped. On the first run, lines loaded before ``history_before`` form one batch
    and the rest another. Returns the fact table, with ``appended`` false on the original hosted rows.
    """
    inputs = Inputs(spark, source)
    store = Warehouse.at(spark, warehouse)
    with store.load() as load:
        if is_first_run := EXPORTED_LINES not in load:
            _initialize_export(load, inputs.hosted_lines())
        if (
            new_lines := IngestionLedger(EXPORTED_LINES).take_new(
                load, inputs.staged("stg_fact_order_line")
            )
        ) is not None:
            for batch in split_history_load(
                new_lines, history_before if is_first_run else None
            ):
                _export_batch(load, batch)
    return store.read(EXPORTED_LINES)
