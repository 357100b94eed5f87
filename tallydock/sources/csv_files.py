"""Read and write spreadsheet-compatible CSV files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class HeaderMismatchError(ValueError):
    """Raised when a CSV header does not match the target table's columns."""


def read_csv(
    spark: SparkSession, path: str, headers: Mapping[str, str], multi_line: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as string columns.

    ``headers`` maps output column names to lowercase CSV headers. Large files are split across tasks unless
    ``multi_line`` allows newlines in quoted fields. A record with the wrong number of fields fails the read.
    """
    df = spark.read.csv(
        path, enforceSchema=False, mode="FAILFAST", multiLine=multi_line, **_CSV_OPTIONS
    )
    actual_headers = [name.lower() for name in df.columns]
    if sorted(actual_headers) != sorted(headers.values()):
        raise HeaderMismatchError(
            f"{path} has the columns {df.columns}, not {list(headers.values())}"
        )
    return df.toDF(*actual_headers).select(
        [F.col(header).alias(column) for column, header in headers.items()]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files. An existing folder is never overwritten."""
    df.write.csv(path, lineSep="\r\n", **_CSV_OPTIONS)
