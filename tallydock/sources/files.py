"""File utilities for any Hadoop-compatible file system. Existing files are never modified."""

import os
import tempfile
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader


def _create_local_exclusive(path: Path, content: bytes) -> bool:
    """Create a local file atomically. Return False if it already exists.

    Uses a hard link, which fails if the target exists, because a rename would overwrite another process's file.
    """
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{uuid.uuid4().hex}.draft")
    temp_path.write_bytes(content)
    try:
        os.link(temp_path, path)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def address(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def partitions_in(
        self, base_path: str, folder: str, columns: Sequence[str]
    ) -> list[str]:
        """List the leaf ``column=value`` partition folders under ``folder``, relative to ``base_path``."""
        if not columns:
            return [folder]
        names = sorted(
            name
            for name in self.names_in(f"{base_path}/{folder}")
            if name.startswith(f"{columns[0]}=")
        )
        return [
            partition
            for name in names
            for partition in self.partitions_in(
                base_path, f"{folder}/{name}", columns[1:]
            )
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        return self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> bool:
        """Create a file atomically. Return False if it already exists."""
        if (qualified_path := self.address(path)).startswith("file:"):
            return _create_local_exclusive(
                Path(qualified_path.removeprefix("file:")), content
            )
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self.exists(path) and self._system.rename(temp_path, self._path(path)):
            return True
        if not self.exists(path):
            raise OSError(f"could not create {path}")
        return False


def configure_file_stream(
    reader: DataStreamReader, files_per_batch: int | None
) -> DataStreamReader:
    """Configure a file stream that reads oldest files first. By default, a micro-batch includes all new files."""
    # Spark's default maxFileAge silently skips files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="tallydock-")
        )
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
