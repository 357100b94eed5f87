from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallydock.llm.arrays import hash_words
from tallydock.llm.corpus import with_surrogate_key
from tallydock.llm.exchange import (
    CELL_SCHEMA,
    Exchange,
    compress_entries,
    decompress_entries,
)
from tallydock.llm.ranges import Ranges
from tallydock.llm.tasks import blocks, map_blocks
from tallydock.sources.files import HadoopFileSystem
from tallydock.sources.scratch import scratch
from tests.llm.support import (
    collect_row_counts,
    to_dataframe,
    sort_documents,
    make_edge_case_documents,
)


def test_word_hashes_match_iff_words_match():
    texts = [text for _, text in make_edge_case_documents()]
    texts.append(
        "a a\x00 abcdefgh ABCDEFGH abcdefghi 12345678abcdefgh abcdefgh12345678"
    )
    hashes, offsets = hash_words(pa.array(["skipped", *texts]).slice(1))
    words_per_text = [(text or "").encode().lower().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_compression_round_trips_int64_values():
    entries = np.array(
        [[0, 1, -1, 2**32 - 1, 2**32 - 2], [2**63 - 1, -(2**63), 2**32, 255, 256]]
    )
    assert (
        decompress_entries(compress_entries(entries)) == entries
    ).all() and decompress_entries(compress_entries(entries[:, :0])).shape == (2, 0)


@pytest.mark.parametrize("fan_out", [3, 256])
def test_exchange_routes_entries_to_their_shard_in_one_or_more_hops(spark, fan_out):
    exchange = Exchange(20, fan_out)
    cells_df = map_blocks(
        spark.range(500),
        lambda block: exchange.send([block[0]], block[0].to_numpy() % 19),
        CELL_SCHEMA,
    )
    schema = "shard int, ids array<long>"
    shards_df = exchange.gather(
        cells_df,
        1,
        lambda shard, entries: {"shard": [shard], "ids": [sorted(entries[0])]},
        schema,
    )
    assert dict(shards_df.collect()) == {
        shard: list(range(shard, 500, 19)) for shard in range(19)
    } | {19: []}


def test_blocks_are_bounded_by_bytes():
    batch = pa.record_batch({"text": ["x" * 9] * 100 + ["y" * 5000, None]})
    assert [len(block) for block in blocks([batch, batch.slice(0, 0)], 500)] == [
        47,
        46,
        8,
        1,
    ]


def test_surrogate_keys_rank_rows_with_null_or_duplicate_ids(spark):
    rows = (
        with_surrogate_key(to_dataframe(spark, make_edge_case_documents()))
        .orderBy("key")
        .collect()
    )
    assert [(row.id, row.text) for row in rows] == sort_documents(
        make_edge_case_documents()
    )
    assert [row.key for row in rows] == list(range(1, len(rows) + 1))


def test_ranges_are_balanced_by_size_not_row_count(spark):
    df = spark.range(20_000).withColumn("size", F.expr("IF(id < 1000, 100, 1)"))
    ranges = Ranges.of(df, "id", F.col("size"), 12_000)
    block_sizes = Counter()
    for (block, size), count in collect_row_counts(
        ranges.label(df), "block", "size"
    ).items():
        block_sizes[block] += size * count
    assert len(block_sizes) == 10 and max(block_sizes.values()) < 20_000
    assert ranges == Ranges.of(df.repartition(3), "id", F.col("size"), 12_000)


def test_scratch_tables_are_deleted_on_failure(spark):
    with pytest.raises(InterruptedError), scratch(spark) as store:
        path = store(spark.range(3)).inputFiles()[0]
        assert HadoopFileSystem(spark, path).exists(path)
        raise InterruptedError
    assert not HadoopFileSystem(spark, path).exists(path)
