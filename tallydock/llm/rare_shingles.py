"""Split oversized buckets into groups of texts that share a rare shingle, without missing any similar pair.

This is the prefix filter used in set-similarity joins: given a global shingle order, two texts within k edits of each
other have a shingle in common among the first k + 1 of each. This holds for any order. Sorting rare shingles first
keeps texts from becoming candidates just because they share boilerplate or the common core of many near duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.alignment import allowed_edits
from tallydock.llm.exchange import (
    CELL_SCHEMA,
    SHARD_ENTRIES,
    Exchange,
    compress_entries,
    decompress_entries,
)
from tallydock.llm.order_minhash import OrderMinHash, label_occurrences
from tallydock.llm.sieve import find_shared_entries
from tallydock.llm.tasks import Columns, map_blocks, choose_num_partitions

# Number of hash slots for shingle counts, which bounds the broadcast size. Collisions only make the frequency order
# less accurate.
COUNTER_SLOTS = 1 << 22

_MEMBER_COLUMNS = ("class", "key", "length")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64) & COUNTER_SLOTS - 1


def _count_shingles(
    texts: DataFrame, hasher: OrderMinHash, n_shingles: int
) -> np.ndarray:
    exchange = Exchange(
        choose_num_partitions(texts.sparkSession, n_shingles, SHARD_ENTRIES)
    )

    def emit_partial_counts(block: pa.RecordBatch) -> Columns:
        shingles = np.concatenate(
            [label_occurrences(text) for text in hasher.shingles(block["text"])]
        )
        slots, counts = np.unique(_slots(shingles), return_counts=True)
        return exchange.send([slots, counts], exchange.shard_of(slots))

    def merge_counts(_: int, entries: np.ndarray) -> Columns:
        slots, group_ids = np.unique(entries[0], return_inverse=True)
        return {
            "totals": [
                compress_entries(
                    np.array([slots, np.bincount(group_ids, entries[1])], np.int64)
                )
            ]
        }

    slot_counts = np.zeros(COUNTER_SLOTS, np.float32)
    for (totals,) in exchange.gather(
        map_blocks(texts, emit_partial_counts, CELL_SCHEMA),
        2,
        merge_counts,
        "totals binary",
    ).collect():
        slots, counts = decompress_entries(totals)
        slot_counts[slots] = counts
    return slot_counts


def build_rare_shingle_buckets(
    texts: DataFrame, hasher: OrderMinHash, threshold: float
) -> DataFrame:
    """Build candidate buckets such that every pair of similar texts from different classes shares a bucket.

    ``texts`` must be materialized and include the ``key``, ``class`` and ``length`` columns.
    """
    n_shingles = texts.select(F.sum("length")).collect()[0][0]
    slot_counts = texts.sparkSession.sparkContext.broadcast(
        _count_shingles(texts, hasher, n_shingles)
    )

    def select_rarest(shingles: np.ndarray) -> np.ndarray:
        order = np.lexsort((shingles, slot_counts.value[_slots(shingles)]))
        return shingles[order[: allowed_edits(len(shingles), threshold) + 1]]

    def extract_entries(block: pa.RecordBatch) -> list[np.ndarray]:
        prefixes = [
            select_rarest(label_occurrences(text))
            for text in hasher.shingles(block["text"])
        ]
        counts = [len(shingles) for shingles in prefixes]
        return [
            np.concatenate(prefixes),
            *(np.repeat(block[name].to_numpy(), counts) for name in _MEMBER_COLUMNS),
        ]

    return find_shared_entries(
        texts,
        extract_entries,
        fields=len(_MEMBER_COLUMNS),
        owner_fields=1,
        expected=n_shingles,
        report=lambda entries: dict(zip(("bucket", *_MEMBER_COLUMNS), entries)),
        schema="bucket long, key long, class long, length long",
    )
