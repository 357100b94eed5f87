"""Skew-aware joins between a large table and a keyed lookup table."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from tallydock.operators.skew import HOT_KEY_ROW_THRESHOLD, HotKeys
from tallydock.session import get_shuffle_partitions

JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

SALT_BUCKETS_PER_TASK = 4
MAX_PUSHDOWN_RANGES = 128

_BYTES_PER_FIELD = 16
_MAX_COMPRESSION_RATIO = 100
_IGNORED_SUFFIX_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 1 << 30)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether a DataFrame fits in ``max_bytes``, which defaults to the session's broadcast threshold.

    Spark's size estimate is based on compressed file sizes, so it is only trusted when far below the limit.
    Otherwise the size is measured by scanning the data.
    """
    if max_bytes is None:
        max_bytes = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    if max_bytes < 0:
        return False
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        * _MAX_COMPRESSION_RATIO
        <= max_bytes
    ):
        return True
    variable_width_columns = [
        f.name
        for f in df.schema
        if f.dataType == StringType() or not isinstance(f.dataType, AtomicType)
    ]
    length_exprs = [
        f"coalesce(octet_length(CAST({name} AS STRING)), 0)"
        for name in variable_width_columns
    ]
    row_bytes = " + ".join([str(_BYTES_PER_FIELD * len(df.columns)), *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0] <= max_bytes


def _broadcast_join(
    rows: DataFrame, keyed: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    return rows.join(F.broadcast(keyed), list(on), how)


def sliced_join(
    rows: DataFrame,
    keyed: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Perform a shuffle join (inner, left, semi or anti), salting hot keys.

    The ``keyed`` row for a hot key is replicated to each salt bucket. The salt is derived from the input partition
    ID, so it distributes even exact duplicates and is deterministic across task retries.
    """
    if rows.select(*on).dtypes != keyed.select(*on).dtypes:
        raise TypeError(
            f"{', '.join(on)} must have the same types on both sides, since keys are sliced by their hash"
        )
    hot_keys = HotKeys(rows, on, rows_per_slice)
    max_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    num_buckets = F.expr(
        f"least(coalesce(ceil(_key_rows / {rows_per_slice}), 1), {max_buckets})"
    )
    left = (
        hot_keys.mark(rows)
        .withColumn("_slice", F.spark_partition_id() % num_buckets)
        .drop("_key_rows")
    )
    right = (
        hot_keys.mark(keyed)
        .withColumn("_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .drop("_key_rows")
    )
    return left.join(right, [*on, "_slice"], how).drop("_slice")


def choose_join_strategy(
    keyed: DataFrame, broadcast_bytes: int | None = None
) -> JoinFunction:
    """Choose a broadcast or salted join based on the size of ``keyed``. In loops, call once and reuse the result."""
    return _broadcast_join if fits_broadcast(keyed, broadcast_bytes) else sliced_join


def skew_aware_join(
    rows: DataFrame, keyed: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``keyed`` is small enough, and a salted shuffle join otherwise."""
    return choose_join_strategy(keyed)(rows, keyed, on, how)


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    *columns: str,
    how: str = "left",
    hot_keys: bool = False,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Add dimension columns (names or SQL), joining the trimmed ``key`` to the dimension's key cast to string.

    The default, intended for aggregated rows, leaves the join strategy and skewed partition splitting to Spark. Set
    ``hot_keys`` for raw rows: the dimension is broadcast if it fits in ``broadcast_bytes``, or else the join is salted.
    """
    lookup = dimension.selectExpr(f"CAST({key} AS STRING) AS _member", *columns)
    join_fn = (
        choose_join_strategy(lookup, broadcast_bytes) if hot_keys else DataFrame.join
    )
    return join_fn(
        rows.withColumn("_member", F.trim(key)), lookup, ["_member"], how
    ).drop("_member")


def build_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a pushdown predicate for Parquet page skipping that covers every value of a string column in ``rows``.

    Values are grouped into ranges by prefix, dropping the shortest suffix that limits the number of ranges to about
    ``MAX_PUSHDOWN_RANGES``. Consecutive recent IDs collapse into a few ranges, and each outlier gets a narrow one.
    """
    prefixes = [
        F.expr(f"left({column}, length({column}) - {suffix_length})")
        for suffix_length in _IGNORED_SUFFIX_LENGTHS
    ]
    cardinalities = rows.select(
        [F.approx_count_distinct(prefix) for prefix in prefixes[:-1]]
    ).collect()[0]
    range_key = next(
        (
            prefix
            for prefix, count in zip(prefixes, cardinalities)
            if count <= MAX_PUSHDOWN_RANGES
        ),
        prefixes[-1],
    )
    ranges = (
        rows.groupBy(range_key)
        .agg(F.min(column).alias("low"), F.max(column).alias("high"))
        .collect()
    )
    value = F.col(column)
    predicates = [
        value.isNull() if r.low is None else value.between(r.low, r.high)
        for r in ranges
    ]
    while len(predicates) > 1:
        predicates = [reduce(or_, pair) for pair in batched(predicates, 2)]
    return predicates[0] if predicates else F.lit(False)


class KeySet:
    """A set of keys for filtering other DataFrames with null-safe semi and anti joins. Input keys must be unique.

    The set is broadcast if it fits in ``broadcast_bytes``, so a large table can be filtered without a shuffle.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], broadcast_bytes: int | None = None
    ):
        keys_df = rows.selectExpr(*(f"{key} AS _wanted_{key}" for key in keys))
        self._wanted = (
            F.broadcast(keys_df)
            if fits_broadcast(keys_df, broadcast_bytes)
            else keys_df
        )
        self._is_match = F.expr(
            " AND ".join(f"{key} <=> _wanted_{key}" for key in keys)
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return rows.join(self._wanted, self._is_match, "semi")

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return rows.join(self._wanted, self._is_match, "anti")
