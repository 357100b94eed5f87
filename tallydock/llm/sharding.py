"""Balanced, stable sharding using Maglev consistent hashing.

Follows Eisenbud et al., "Maglev" (2016). Each shard's name determines a permutation of the lookup table slots, and the
shards claim their most preferred free slot in round-robin order. Slot counts differ by at most one between shards, and
adding or removing a shard reassigns few other slots. Assigning a row takes one hash and one lookup.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1_000_003


def shard_names(n_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(n_shards)]


def _iter_slot_preferences(shard_name: str, size: int) -> Iterator[int]:
    """Iterate over the slots in this shard's preference order. ``size`` is prime, so any step visits each slot once."""
    digest = hashlib.sha256(shard_name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    step = int.from_bytes(digest[16:]) % (size - 1) + 1
    return ((offset + rank * step) % size for rank in range(size))


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of ``shards``."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime up to {MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= size or len(set(shards)) < len(shards):
        raise ValueError(f"give between 1 and {size} shards with different names")
    table = [None] * size
    round_robin = itertools.cycle(
        [(name, _iter_slot_preferences(name, size)) for name in sorted(shards)]
    )
    for name, preferences in itertools.islice(round_robin, size):
        table[next(slot for slot in preferences if table[slot] is None)] = name
    return table


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    *,
    by: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle, replacing any existing columns with those names.

    Rows with equal ``by`` values, including nulls, get the same slot. The lookup table is broadcast, and its size is
    bounded by ``MAX_TABLE_SIZE``.
    """
    lookup_table = pa.table(
        {"slot": range(table_size), "shard": build_lookup_table(shards, table_size)}
    )
    hashed_df = df.withColumn("slot", F.pmod(F.xxhash64(*by), F.lit(table_size))).drop(
        "shard"
    )
    sharded_df = hashed_df.join(
        F.broadcast(df.sparkSession.createDataFrame(lookup_table)), "slot"
    )
    return sharded_df.select(hashed_df["*"], "shard")


def write_shards(
    df: DataFrame,
    output_dir: str,
    shards: Sequence[str],
    *,
    by: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the rows to a new directory as Parquet partitioned by ``shard``, and read them back.

    A shard that is large or contains a hot key is written by multiple tasks as multiple files.
    """
    sharded_df = assign_shards(df, shards, by=by, table_size=table_size)
    sharded_df.hint("rebalance", "shard").write.parquet(
        output_dir, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
