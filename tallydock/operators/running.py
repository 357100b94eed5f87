"""Distributed running totals (prefix sums) for sequences too large for a single task.

Rows are partitioned into numbered blocks. Running totals are computed within each block and then offset by the total
of the preceding blocks, so the global step only processes one row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.operators.skew import HOT_KEY_ROW_THRESHOLD, HotKeys
from tallydock.session import get_shuffle_partitions
from tallydock.sources.files import materialize

SortOrder = Sequence[Column | str]
NamedExpressions = Mapping[str, str]

# Identifies a file within a table regardless of the path used to read it. Changes when the file is rewritten.
FILE_ID_EXPR = "xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time)"

_ROWS_PER_RUN = 1 << 17


def assign_range_blocks(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a ``block`` ID by range-partitioning on ``order_by``, giving similar-sized blocks even for skewed values.

    Spark samples the data to choose range boundaries, so the result is materialized to keep it stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def _build_aggregates(
    sum_exprs: NamedExpressions, min_exprs: NamedExpressions | None
) -> dict[str, tuple[Callable, Column]]:
    agg_specs = [(F.sum, sum_exprs), (F.min, min_exprs or {})]
    return {
        name: (agg_fn, F.expr(expr))
        for agg_fn, exprs in agg_specs
        for name, expr in exprs.items()
    }


def _build_window_aggregates(
    partition_by: Sequence[str],
    order_by: SortOrder,
    sum_exprs: NamedExpressions,
    min_exprs: NamedExpressions | None,
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return {
        name: agg_fn(expr).over(window)
        for name, (agg_fn, expr) in _build_aggregates(sum_exprs, min_exprs).items()
    }


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    sum_exprs: NamedExpressions,
    min_exprs: NamedExpressions | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and minimums of SQL expressions, globally or per non-null ``partition_by`` key.

    Rows are ordered by ``block`` and then by ``order_by``. The input is scanned twice.
    """
    aggregates = _build_aggregates(sum_exprs, min_exprs)
    keys = [*partition_by, "block"]
    preceding_blocks = (
        Window.partitionBy(*partition_by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*keys)
        .agg(*(agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregates.items()))
        .select(
            *keys,
            *(
                agg_fn(name).over(preceding_blocks).alias(f"_{name}")
                for name, (agg_fn, _) in aggregates.items()
            ),
        )
    )
    running_totals = {
        name: (
            value + F.zeroifnull(f"_{name}")
            if name in sum_exprs
            else F.least(value, f"_{name}")
        )
        for name, value in _build_window_aggregates(
            keys, order_by, sum_exprs, min_exprs
        ).items()
    }
    return (
        df.join(offsets, keys, "left")
        .withColumns(running_totals)
        .drop("block", *(f"_{name}" for name in aggregates))
    )


def add_grouped_running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: SortOrder,
    sum_exprs: NamedExpressions,
    min_exprs: NamedExpressions | None = None,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add running totals for many non-null keys. Only hot keys are split into blocks; the rest use a regular window."""
    hot_keys = HotKeys(df, partition_by, hot_key_threshold)
    window_aggs = _build_window_aggregates(partition_by, order_by, sum_exprs, min_exprs)
    if not hot_keys.exist():
        return df.withColumns(window_aggs)
    flagged = hot_keys.mark(df)
    hot_df = assign_range_blocks(
        flagged.where("_key_rows IS NOT NULL"), [*partition_by, *order_by]
    )
    non_hot_df = flagged.where("_key_rows IS NULL").withColumns(window_aggs)
    return non_hot_df.unionByName(
        add_running_totals(hot_df, order_by, sum_exprs, min_exprs, partition_by)
    ).drop("_key_rows")


def with_file_position(scan: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``source_row`` to a Parquet scan, forming a row ID that is stable across task retries."""
    return scan.selectExpr(
        "*", f"{FILE_ID_EXPR} AS source_file", "_metadata.row_index AS source_row"
    )


def assign_file_blocks(df: DataFrame, partition_col: Column) -> DataFrame:
    """Add a ``block`` ID to rows that have the columns from ``with_file_position``.

    Blocks are based on file position rather than values, so even identical rows are evenly distributed. Each block
    has a single ``partition_col`` value, so a subsequent write partitioned by it needs no additional shuffle.
    """
    bucket_expr = f"pmod(xxhash64(source_file, source_row DIV {_ROWS_PER_RUN}), {get_shuffle_partitions(df.sparkSession)})"
    return df.withColumn("block", F.xxhash64(partition_col, F.expr(bucket_expr)))


def number_rows(
    df: DataFrame, block_sizes: DataFrame, id_col: str, last_id: int = 0
) -> DataFrame:
    """Assign consecutive IDs, starting at ``last_id + 1``, to the output of ``assign_file_blocks``.

    ``block_sizes`` must contain ``n_rows`` for each block.
    """
    cumulative_count = F.sum("n_rows").over(Window.orderBy("block"))
    offsets = block_sizes.select(
        "block", (cumulative_count - F.col("n_rows") + last_id).alias("_before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("block").orderBy("source_file", "source_row")
    )
    return (
        df.join(offsets, "block", "left")
        .withColumn(id_col, F.col("_before") + row_number)
        .drop("block", "_before")
    )
