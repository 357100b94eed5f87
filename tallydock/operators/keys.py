"""Deduplication by key and validation of primary keys, which Spark does not enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydock.sources.files import materialize

BITMAP_WORDS = 1 << 20


class KeyConstraintError(ValueError):
    """Raised when a table has null or duplicate keys."""


def validate_primary_key(rows: DataFrame, key: str, table_name: str) -> int:
    """Raise unless ``key`` is non-null and unique. Return the row count, which the check already computes."""
    row_count, distinct_count = rows.selectExpr(
        "count(*)", f"count(DISTINCT {key})"
    ).collect()[0]
    if row_count != distinct_count:
        raise KeyConstraintError(
            f"{table_name}: {row_count - distinct_count} of {row_count} rows have a null or repeated {key}"
        )
    return row_count


def with_uniqueness_check(rows: DataFrame, key: str, table_name: str) -> DataFrame:
    """Add a lazy uniqueness assertion, so a duplicate key fails the query instead of causing join fan-out."""
    is_first = F.row_number().over(Window.partitionBy(key).orderBy(key)) == 1
    error_message = F.expr(
        f"concat_ws(' ', '{table_name} repeats {key}', CAST({key} AS STRING))"
    )
    return (
        rows.withColumn("_first", is_first)
        .where(F.assert_true("_first", error_message).isNull())
        .drop("_first")
    )


def prefer_smallest(*columns: str) -> list[str]:
    """Return sort expressions that order by each column ascending, nulls last."""
    return [expr for name in columns for expr in (f"{name} IS NULL", name)]


def prefer_latest(*time_columns: str) -> list[str]:
    """Return sort expressions that order by each date or timestamp column descending, nulls first."""
    return [
        f"TIMESTAMP_NTZ'2000-01-01 00:00:00' - CAST({name} AS TIMESTAMP_NTZ)"
        for name in time_columns
    ]


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from each key's first row by ``order_by``, plus any ``aggregates`` over all of its rows.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    first_row = F.expr(
        f"min_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS _best"
    )
    grouped = rows.groupBy(*keys).agg(first_row, *aggregates)
    return grouped.select(*keys, "_best.*", *grouped.columns[len(keys) + 1 :])


class DuplicateKeyFilter:
    """A Bloom-style filter that separates unique keys from possible duplicates, shuffling only key hashes.

    Each duplicate hash sets a bit in a broadcast bitmap of at most ``words`` 64-bit words. False positives are
    harmless: the unique key is simply treated as a possible duplicate.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], words: int = BITMAP_WORDS):
        self._hash = F.xxhash64(*keys).alias("_hash")
        self._word = F.expr(f"pmod(shiftright(_hash, 6), {words})")
        duplicate_hashes = rows.groupBy(self._hash).count().where("count > 1")
        bitmask = F.expr("bit_or(shiftleft(1L, int(_hash & 63))) AS _bits")
        self._words = materialize(
            duplicate_hashes.groupBy(self._word.alias("_word")).agg(bitmask)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a subset of the original table into rows with unique keys and possible duplicates."""
        joined = rows.select("*", self._hash).join(
            F.broadcast(self._words), self._word == F.col("_word"), "left"
        )
        maybe_duplicate = F.expr("bit_get(_bits, int(_hash & 63)) <=> 1")
        return joined.where(~maybe_duplicate).select(rows.columns), joined.where(
            maybe_duplicate
        ).select(rows.columns)
