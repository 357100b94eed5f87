"""Helpers for adding, casting and parsing columns."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.functions.parsing import parse_day_month_year, readable_number

_CALENDAR_START = date(2015, 1, 1)
_CALENDAR_END = date(2035, 1, 1)


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how many downstream filters use them.

    Predicate pushdown inlines a projected expression into every filter that references it. A generator prevents this.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def _build_date_lookup(spark: SparkSession) -> DataFrame:
    date_expr = f"date_add(DATE'{_CALENDAR_START}', CAST(id AS INT))"
    day_offsets = spark.range(
        0, (_CALENDAR_END - _CALENDAR_START).days, numPartitions=1
    )
    return day_offsets.selectExpr(f"date_format({date_expr}, 'dd-MM-yyyy')", date_expr)


def parse_columns(
    df: DataFrame, dates: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Add ``<name>_value`` for each given string column, holding the parsed date or number, or null if invalid.

    Dates in ``dd-MM-yyyy`` format are resolved with a broadcast lookup table covering twenty years, at a quarter of
    the cost of parsing. All other values fall back to the parser, so the lookup only affects performance.
    """
    date_lookup = _build_date_lookup(df.sparkSession)
    parsed_columns, temp_columns = {}, []
    for name in dates:
        text_col = f"_{name}_text"
        date_col = f"_{name}_day"
        df = df.join(
            F.broadcast(date_lookup.toDF(text_col, date_col)),
            F.expr(f"{name} = {text_col}"),
            "left",
        )
        parsed_columns[f"{name}_value"] = F.coalesce(
            date_col, parse_day_month_year(name)
        )
        temp_columns += [text_col, date_col]
    parsed_columns |= {f"{name}_value": readable_number(name) for name in numbers}
    return compute_once(df, parsed_columns).drop(*temp_columns)


def unreadable(name: str) -> str:
    """Return a SQL predicate on ``parse_columns`` output that matches non-null values that failed to parse."""
    return f"({name} IS NOT NULL AND {name}_value IS NULL)"


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add missing columns as typed nulls, leaving existing columns unchanged."""
    existing = set(df.columns)
    return df.withColumns(
        {
            name: F.lit(None).cast(dtype)
            for name, dtype in column_types.items()
            if name not in existing
        }
    )


def retype_columns(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    converter: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Apply ``converter`` to each column and cast it to ``data_type``, skipping columns already of that type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: converter(name).cast(data_type)
            for name in columns
            if dtypes[name] != data_type
        }
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns that is sensitive to the position of nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})"
    )


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union tables by column name, with the source table name as the first column. Missing columns are null."""
    labeled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
