"""Test helpers for writing small input tables and comparing results against reference SQL."""

import itertools
import math
import os
import time
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallydock.sources.staging import SCHEMAS
from tallydock.statements import build_standalone_sql, load_statements

STATEMENTS = load_statements()

# Jobs with one column that the reference SQL does not specify: (statement for the other columns, excluded column).
PARTIAL_SQL_REFERENCES = {
    "load_order_line_fact": ("line_fact_without_ids", "order_line_id"),
    "ship_lines_to_hosted": ("shipped_lines_without_ids", "order_line_id"),
    "executive_summary": ("executive_summary_figures", "summary"),
    "monthly_report_outbox": ("outbox_figures", "message"),
    "table_previews": ("preview_row_ids", "row_json"),
}

# Simulate the query plans used for large tables by disabling auto-broadcast joins and shuffle partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_file_times = itertools.count(int(time.time()) - 100_000)


def write_input_file(folder, table_name: str, rows) -> Path:
    """Append rows (an Arrow table, dicts or tuples) to an input table as one Parquet file with the latest mtime."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows],
            schema,
        )
    mtime = next(_file_times)
    path = Path(folder) / f"{table_name}.parquet" / f"part-{mtime}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, path)
    os.utime(path, (mtime, mtime))
    return path


def write_staging_tables(folder, **tables) -> str:
    """Write all staging tables to the folder and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_input_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def run_staging_sql(folder, statement: str) -> pa.Table:
    """Run a named statement or SQL text against a staging folder in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(
            STATEMENTS.get(statement) or build_standalone_sql(statement)
        ).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in itertools.zip_longest(
        rows_of(actual, *sort_columns), rows_of(expected, *sort_columns)
    ):
        assert actual_row == expected_row or (
            actual_row
            and expected_row
            and all(map(_values_equal, actual_row, expected_row))
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def line(**overrides) -> dict:
    """Build a staging order line that is on time and in full by default."""
    return {
        "order_id": "o1",
        "customer_id": "7",
        "product_id": "p1",
        "order_placement_date": "05-03-2024",
        "agreed_delivery_date": "08-03-2024",
        "actual_delivery_date": "08-03-2024",
        "order_qty": "10",
        "delivery_qty": "10",
        "loaded_at": datetime(2024, 3, 9),
    } | overrides


def assert_matches_reference_sql(job_name: str, result_df: DataFrame, folder) -> int:
    """Assert that a job's output matches its reference SQL, ignoring any unspecified column. Return the row count."""
    statement, *excluded_columns = PARTIAL_SQL_REFERENCES.get(job_name, [job_name])
    expected = run_staging_sql(folder, statement)
    assert_tables_equal(result_df.toArrow().drop_columns(excluded_columns), expected)
    return expected.num_rows


def find_connected_components(edges) -> list[set]:
    """Return the connected components as sets of nodes, merging sets one edge at a time."""
    component_by_node = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (
                component_by_node.setdefault(src, {src}),
                component_by_node.setdefault(dst, {dst}),
            ),
            key=len,
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
