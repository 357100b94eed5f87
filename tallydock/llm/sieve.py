"""An exact filter that drops corpus entries whose hash is not shared with another owner."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.llm.arrays import factorize, mix64
from tallydock.llm.exchange import CELL_SCHEMA, SHARD_ENTRIES, Exchange
from tallydock.llm.tasks import Columns, map_blocks, choose_num_partitions

_LARGE_GROUP_SIZE = 8


def find_shared_entries(
    documents: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    *,
    fields: int,
    owner_fields: int,
    expected: int,
    report: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Find the entries whose hash also occurs under another owner, and pass their hashes and fields to ``report``.

    ``extract_entries`` takes a block of keyed documents and returns the hashes followed by ``fields`` more arrays, the
    first ``owner_fields`` of which identify the owner. ``expected`` is the estimated entry count across all documents.

    A hash that is frequent within a block is treated as shared without checking its owners. Only one of its entries is
    sent to the hash's shard to flag it. The rest are salted by owner, so even very common hashes do not cause skew.
    """
    exchange = Exchange(
        choose_num_partitions(documents.sparkSession, expected, SHARD_ENTRIES // 2)
    )

    def partition_entries(block: pa.RecordBatch) -> Columns:
        hashes, *field_arrays = extract_entries(block)
        group_ids, representatives = factorize(hashes)
        is_hot_key = np.bincount(group_ids)[group_ids] > _LARGE_GROUP_SIZE
        shuffle_keys = np.where(
            is_hot_key, mix64(field_arrays[0] + np.arange(len(hashes)) // 1024), hashes
        )
        shuffle_keys[representatives] = hashes[representatives]
        return exchange.send(
            [hashes.view(np.int64), is_hot_key, *field_arrays],
            exchange.shard_of(shuffle_keys),
        )

    def filter_shared(_: int, entries: np.ndarray) -> Columns:
        group_ids, representatives = factorize(entries[0])
        owners = entries[2 : 2 + owner_fields]
        implies_shared = (entries[1] == 1) | (
            owners != owners[:, representatives[group_ids]]
        ).any(axis=0)
        return report(
            np.delete(
                entries[:, np.bincount(group_ids, implies_shared)[group_ids] > 0],
                1,
                axis=0,
            )
        )

    # Sort so that the blocks, and therefore the shuffle keys, are deterministic across task retries.
    return exchange.gather(
        map_blocks(
            documents.sortWithinPartitions("key"), partition_entries, CELL_SCHEMA
        ),
        2 + fields,
        filter_shared,
        schema,
    )
