"""Apply target changes to the stored targets, either insert-only or as an upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.model.dimensions import TARGET_CHANGES, TARGET_NAMES, TARGETS
from tallydock.model.inputs import Inputs
from tallydock.operators.keys import validate_primary_key
from tallydock.plans.bookkeeping import report
from tallydock.plans.dimensions import replace_dimension
from tallydock.session import run_in_parallel
from tallydock.sources.warehouse import Load, Warehouse

_TARGETS_STRUCT = f"struct({', '.join(TARGET_NAMES)})"


def _select_change_per_customer(changes: DataFrame, agg_func: str) -> DataFrame:
    """Return each customer's targets from its earliest (``min``) or latest (``max``) change."""
    selected = changes.groupBy("customer_id").agg(
        F.expr(f"{agg_func}(change) AS change")
    )
    return selected.select("customer_id", "change.*").drop("loaded_at")


def get_new_targets(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the earliest change for each customer that has no targets yet."""
    return _select_change_per_customer(changes, "min").join(
        existing, "customer_id", "anti"
    )


def get_updated_targets(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the targets with each customer's latest change upserted, overwriting all three values even with nulls."""
    latest = _select_change_per_customer(changes, "max")
    return existing.join(latest, "customer_id", "anti").unionByName(latest)


def _prepare_target_load(load: Load, inputs: Inputs) -> DataFrame:
    """Quarantine invalid changes and return the stored targets, loading them first if the table does not exist."""
    invalid_changes = TARGET_CHANGES.judge(inputs.staged(TARGET_CHANGES.staging)).where(
        "verdict <> 'usable'"
    )
    steps = [lambda: load.replace(TARGET_CHANGES.set_aside_table, invalid_changes)]
    if TARGETS.table not in load:
        steps.append(lambda: replace_dimension(load, inputs, TARGETS))
    run_in_parallel(load.spark, *steps)
    return load.read(TARGETS.table)


def _finalize_target_load(load: Load, before: DataFrame) -> DataFrame:
    """Validate the primary key, and return the stored targets with each row's previous values, if any, in ``before``."""
    after = load.read(TARGETS.table)
    report(
        load,
        TARGETS.table,
        {"n_rows": validate_primary_key(after, TARGETS.key, TARGETS.name)},
    )
    return after.join(
        before.selectExpr("customer_id", f"{_TARGETS_STRUCT} AS before"),
        "customer_id",
        "left",
    )


def append_targets(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Insert targets for customers that have none. Existing rows are unchanged, so reruns are idempotent.

    Returns the resulting table, with ``appended`` true on the rows that this run inserted.
    """
    inputs = Inputs(spark, source)
    with Warehouse.at(spark, warehouse).load() as load:
        existing = _prepare_target_load(load, inputs)
        load.append(TARGETS.table, get_new_targets(existing, inputs.target_changes()))
        comparison = _finalize_target_load(load, existing)
    return comparison.selectExpr("* EXCEPT (before)", "before IS NULL AS appended")


def merge_target_changes(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert new and revised targets into the stored table, so that each customer has its latest values.

    Returns the resulting table, with ``outcome`` marking each row as inserted, updated or unchanged by this run.
    """
    inputs = Inputs(spark, source)
    with Warehouse.at(spark, warehouse).load() as load:
        existing = _prepare_target_load(load, inputs)
        load.replace(
            TARGETS.table, get_updated_targets(existing, inputs.target_changes())
        )
        comparison = _finalize_target_load(load, existing)
    outcome = f"CASE WHEN before IS NULL THEN 'inserted' WHEN before = {_TARGETS_STRUCT} THEN 'unchanged' ELSE 'updated' END"
    return comparison.selectExpr("* EXCEPT (before)", f"{outcome} AS outcome")
