"""Intermediate tables in the shared folder that truncate lineage and survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallydock.sources.files import new_scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[..., DataFrame]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def create_folder(spark: SparkSession, location: str) -> str:
    """Create a folder, failing if it exists. Return its fully qualified path, which is valid in every process."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files on query completion, for queries both created and executed within this context."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def stored(
    rows: DataFrame, folder: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared folder, and read it back.

    Upstream shuffle files are cleaned up immediately, since they are no longer needed for recomputation.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    with releasing_shuffles(spark):
        rows.write.parquet(folder, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes temporary tables to a new scratch folder, which is deleted on exit."""
    folder = create_folder(spark, new_scratch_path(spark, "scratch"))
    table_ids = count()
    try:
        yield lambda rows, partition_by=None: stored(
            rows, f"{folder}/{next(table_ids)}", partition_by
        )
    finally:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)
