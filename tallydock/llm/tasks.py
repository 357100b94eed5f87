"""Helpers for running NumPy code inside Spark tasks on blocks of bounded size."""

import io
import itertools
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallydock
from tallydock.llm.arrays import lengths_to_offsets, run_offsets
from tallydock.session import get_shuffle_partitions
from tallydock.sources.files import HadoopFileSystem, new_scratch_path

BLOCK_BYTES = 4 << 20

# Output columns by name, as Arrow arrays, NumPy arrays or lists. Missing columns are filled with nulls.
Columns = Mapping[str, Any]


@cache
def _ship_package(context: SparkContext) -> None:
    """Ship this package to the executors so that it only needs to be installed on the driver."""
    package_dir = Path(tallydock.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'tallydock')}.zip"
    HadoopFileSystem(spark, path).create(path, buffer.getvalue())
    context.addPyFile(path)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        if field.name not in columns:
            return pa.nulls(len(next(iter(columns.values()))), field.type)
        values = columns[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([build_column(field) for field in schema], schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a generator function to the batches of each partition."""
    _ship_package(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into blocks whose string and binary data exceeds ``block_bytes`` by at most one row."""
    for batch in batches:
        row_sizes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(row_sizes)
        num_blocks = math.ceil(offsets[-1] / block_bytes)
        for start, end in itertools.pairwise(
            run_offsets(offsets[:-1] * num_blocks // max(offsets[-1], 1))
        ):
            yield batch.slice(start, end - start)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply a function to the rows, one block at a time."""
    return map_partitions(
        df, lambda batches: map(func, blocks(batches, block_bytes)), schema
    )


def choose_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Choose a partition count that respects ``max_partition_size``, raising it to use idle cores when worthwhile."""
    parallelism = min(
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        16 * total_size // max_partition_size,
    )
    return max(math.ceil(total_size / max_partition_size), parallelism, 1)


def locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and path for use inside a task."""
    if location.startswith("file:") or "://" not in location:
        return LocalFileSystem(), location.removeprefix("file:").removeprefix("//")
    return FileSystem.from_uri(location)
