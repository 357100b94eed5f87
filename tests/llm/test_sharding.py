from collections import Counter

import pytest

from tallydock.llm.queries import SHARDS, shard_placement
from tallydock.llm.sharding import (
    TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.support import (
    collect_row_counts,
    documents_in,
    to_dataframe,
    make_edge_case_documents,
)


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    lookup_table = build_lookup_table(shard_names(100))
    assert set(Counter(lookup_table).values()) == {
        TABLE_SIZE // 100,
        TABLE_SIZE // 100 + 1,
    }
    assert lookup_table == build_lookup_table(shard_names(100)[::-1])


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    assert (
        sum(old != new != "shard-00050" for old, new in zip(before, after))
        < 0.01 * TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a", "a"], 7), (["a"], 9), (list("abc"), 2), (["a"], 2**31 - 1)],
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_document_placement_matches_lookup_table(spark, corpus):
    rows = shard_placement(spark, corpus).collect()
    lookup_table = build_lookup_table(shard_names(SHARDS))
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert len({(row.doc_id, row.slot) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    expected = Counter((id_, len(text.encode())) for id_, text in documents_in(corpus))
    assert Counter((row.doc_id, row.n_bytes or 0) for row in rows) == expected


def test_write_shards_round_trips_rows(spark, tmp_path):
    documents_df = to_dataframe(spark, make_edge_case_documents())
    written_df = write_shards(
        documents_df, str(tmp_path / "shards"), ["007", "b"], by=["text"], table_size=11
    )
    assert collect_row_counts(written_df.drop("slot", "shard")) == collect_row_counts(
        documents_df.drop("slot", "shard")
    )
    assert set(collect_row_counts(written_df, "shard")) == {("007",), ("b",)}


def test_distributes_rows_evenly_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(80_000), shard_names(8), by=["id"])
    assert all(
        9_500 < count < 10_500
        for _, count in sharded_df.groupBy("shard").count().collect()
    )
    assert (
        "hashpartitioning"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
