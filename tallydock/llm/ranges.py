"""Deterministic range partitioning that balances partitions by byte size rather than row count."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import lengths_to_offsets
from tallydock.llm.tasks import choose_num_partitions

MAX_RANGES = 100_000
RANGE_BYTES = 32 << 20

_SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class Ranges:
    """Up to ``MAX_RANGES`` contiguous ranges over a numeric column with few duplicate values."""

    column: str
    cuts: list[float]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, row_size: Column, range_size: int = RANGE_BYTES
    ) -> "Ranges":
        """Compute ranges of about ``range_size`` each from a hash-based sample weighted by ``row_size``."""
        total_size = df.select(F.sum(row_size)).collect()[0][0] or 0
        n_ranges = min(
            choose_num_partitions(df.sparkSession, total_size, range_size), MAX_RANGES
        )
        if n_ranges == 1:
            return cls(column, [])
        interval = math.ceil(total_size / (n_ranges * _SAMPLES_PER_RANGE))
        sample_df = df.where(
            F.pmod(F.xxhash64(column), F.lit(interval)) < row_size
        ).select(F.col(column).cast("double"))
        chunks = np.array_split(np.unique(sample_df.toArrow()[0].to_numpy()), n_ranges)
        return cls(column, [float(chunk[0]) for chunk in chunks[1:] if len(chunk)])

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column with the index of each row's range."""
        if not self.cuts:
            return df.withColumn("block", F.lit(0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=self.column,
            outputCol="block",
        )
        return bucketizer.transform(df).withColumn("block", F.col("block").cast("int"))

    def deal(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition into one partition per ``block``."""
        return labelled_df.repartitionById(len(self), "block")


def with_range_prefix_sum(
    labelled_df: DataFrame, agg_expr: Column, output_column: str
) -> DataFrame:
    """Add the sum of ``agg_expr`` over all preceding ranges. There is one sum per range, so they can be broadcast."""
    totals = labelled_df.groupBy("block").agg(agg_expr).toArrow().sort_by("block")
    prefix_sums = pa.table(
        {
            "block": totals[0],
            output_column: lengths_to_offsets(totals[1].to_numpy())[:-1],
        }
    )
    return labelled_df.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(prefix_sums)), "block"
    )
