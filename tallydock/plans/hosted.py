"""Jobs on the hosted order line table: build a star schema, and repair or backfill its manually entered flags."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallydock.model.dimensions import CUSTOMERS, DIMENSIONS, PRODUCTS
from tallydock.model.hosted import with_backfilled_flags, with_stored_flags
from tallydock.model.inputs import Inputs
from tallydock.model.lines import trim_and_filter_ids
from tallydock.model.tables import FLAGGED_LINE_SCHEMA
from tallydock.operators.columns import union_with_label
from tallydock.operators.keys import validate_primary_key
from tallydock.plans.bookkeeping import report
from tallydock.plans.dimensions import replace_dimension
from tallydock.quality.census import summarize_table
from tallydock.reports.customers import orders_per_customer
from tallydock.reports.monthly import KPI_VIEW, register_temp_view, monthly_kpis
from tallydock.reports.products import revenue_by_product
from tallydock.session import run_in_parallel
from tallydock.sources.staging import SCHEMAS, TYPED_LINE_SCHEMA
from tallydock.sources.warehouse import Load, Table, Warehouse

_FLAGS_SCHEMA = "in_full boolean, on_time boolean, otif boolean"

HOSTED_FACT = Table(
    "fact_order_line",
    f"order_line_id bigint, {FLAGGED_LINE_SCHEMA}, month date",
    by_month=True,
)
REPAIRED_LINES = Table(
    "hosted_order_line",
    f"order_line_id bigint, {TYPED_LINE_SCHEMA}, {_FLAGS_SCHEMA}",
    rebalance=False,
)
BACKFILLED_LINES = Table(
    "hosted_order_line_backfilled",
    f"{SCHEMAS['hosted_order_line']}, {_FLAGS_SCHEMA}, flags_filled int",
    rebalance=False,
)
CUSTOMER_REPORT = Table(
    "customer_report",
    "customer_id string, customer_name string, total_orders bigint, total_delivery_qty decimal(28,4)",
    rebalance=False,
)
PRODUCT_REPORT = Table(
    "product_report",
    """product_name string, category string, total_orders bigint, total_quantity_sold decimal(28,4),
    total_revenue_inr decimal(28,4), total_revenue_usd decimal(28,4)""",
    rebalance=False,
)


class IncompleteCopyError(RuntimeError):
    """Raised when a rewritten table does not have the expected row count."""


def _replace_hosted_lines(load: Load, table: Table, lines: DataFrame) -> int:
    """Overwrite a hosted line table, validate its primary key, and return the row count."""
    n_rows = validate_primary_key(
        load.replace(table, lines).rows, "order_line_id", table.name
    )
    report(load, table, {"n_rows": n_rows})
    return n_rows


def _rewrite_hosted_table(
    store: Warehouse,
    inputs: Inputs,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the warehouse's copy of the hosted lines, committing only if the row count matches.

    The first run creates that copy. Later runs keep the stored version of every line still in the input and add the
    input's new lines. The input itself is never modified.
    """
    hosted_lines = inputs.staged("hosted_order_line")
    is_first_run = table not in store.snapshot()
    if is_first_run:
        with store.load() as load:
            load.replace(
                replace(table, schema=SCHEMAS["hosted_order_line"]), hosted_lines
            )
    with store.load() as load:
        current = load.read(table)
        transformed = transform(current)
        if not is_first_run:
            new_lines = transform(hosted_lines.join(current, "order_line_id", "anti"))
            transformed = transformed.join(
                hosted_lines, "order_line_id", "semi"
            ).unionByName(new_lines)
        n_written, n_expected = run_in_parallel(
            store.spark,
            lambda: _replace_hosted_lines(load, table, transformed),
            hosted_lines.count,
        )
        if n_written != n_expected:
            raise IncompleteCopyError(
                f"{table.name}: wrote {n_written} of {n_expected} rows"
            )
    return store.read(table)


def hosted_flag_repair(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Convert the hosted lines' string flags to booleans, true only for 't'. The repair is idempotent."""
    return _rewrite_hosted_table(
        Warehouse.at(spark, warehouse),
        Inputs(spark, source),
        REPAIRED_LINES,
        with_stored_flags,
    )


def hosted_flag_backfill(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Add boolean flag columns to the hosted lines, backfilling values that were never recorded."""
    backfilled = _rewrite_hosted_table(
        Warehouse.at(spark, warehouse),
        Inputs(spark, source),
        BACKFILLED_LINES,
        with_backfilled_flags,
    )
    return backfilled.select(
        "order_line_id", "in_full", "on_time", "otif", "flags_filled"
    )


def hosted_warehouse_build(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Build a star schema on the hosted lines, with its KPI view and its customer and product reports.

    It reuses the main warehouse's table names, so it needs a separate folder. All tables are committed atomically.
    Returns the row count of each table, view and report, read back from storage.
    """
    inputs = Inputs(spark, source)
    store = Warehouse.at(spark, warehouse)
    star_tables = [*(dimension.table for dimension in DIMENSIONS), HOSTED_FACT]
    with store.load() as load:
        if "loaded_at" in load.read(HOSTED_FACT).columns:
            raise ValueError(
                f"{store.root} holds the main warehouse; the hosted one needs a folder of its own"
            )
        for table in star_tables:
            load.define(table)
        run_in_parallel(
            spark,
            partial(_replace_hosted_lines, load, HOSTED_FACT, inputs.hosted_lines()),
            *(
                partial(replace_dimension, load, inputs, dimension)
                for dimension in DIMENSIONS
            ),
        )
        lines, customers, products = map(
            load.read, (HOSTED_FACT, CUSTOMERS.table, PRODUCTS.table)
        )
        run_in_parallel(
            spark,
            lambda: load.replace(
                CUSTOMER_REPORT, orders_per_customer(lines, customers)
            ),
            lambda: load.replace(
                PRODUCT_REPORT,
                revenue_by_product(trim_and_filter_ids(lines, "product_id"), products),
            ),
        )
    snapshot = store.snapshot()
    outputs = {table.name: snapshot.read(table) for table in star_tables}
    outputs[KPI_VIEW] = register_temp_view(
        monthly_kpis(outputs[HOSTED_FACT.name]), KPI_VIEW
    )
    outputs |= {
        table.name: snapshot.read(table) for table in (CUSTOMER_REPORT, PRODUCT_REPORT)
    }
    return union_with_label({name: summarize_table(df) for name, df in outputs.items()})
