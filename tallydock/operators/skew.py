"""Detection of hot keys, which have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.sources.files import materialize

HOT_KEY_ROW_THRESHOLD = 10_000
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_HOT_KEY = 100


class HotKeys:
    """The keys of a table whose row count exceeds ``hot_key_threshold``, estimated from a sample.

    Only the top ``MAX_HOT_KEYS`` keys are kept, which bounds the broadcast size; any key beyond that limit has less
    than ``1 / MAX_HOT_KEYS`` of the rows. Callers produce exact results for both hot and non-hot keys, so the estimate
    only affects performance. It is materialized so that every use sees the same keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
    ):
        self._fingerprint = F.xxhash64(*keys)
        fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold, 1.0)
        self._sizes = materialize(
            rows.select(self._fingerprint.alias("_hot_key"))
            .sample(fraction, seed=0)
            .groupBy("_hot_key")
            .agg((F.count("*") / fraction).alias("_key_rows"))
            .where(F.col("_key_rows") > hot_key_threshold)
            .orderBy(F.desc("_key_rows"))
            .limit(MAX_HOT_KEYS)
        )

    def exist(self) -> bool:
        return not self._sizes.isEmpty()

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_key_rows``: the estimated row count for hot keys, and null for all other keys."""
        return rows.join(
            F.broadcast(self._sizes), self._fingerprint == F.col("_hot_key"), "left"
        ).drop("_hot_key")
