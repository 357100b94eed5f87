import itertools
import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallydock.llm.arrays import lengths_to_offsets, to_binary
from tallydock.llm.bm25 import K1, B, Bm25Index, CorpusStatistics, TermSets
from tallydock.llm.neighbours import (
    CorpusSearch,
    CompactingSearch,
    _compute_top_ranks,
    _count_terms,
    _iter_shards,
)
from tallydock.llm.queries import END_ID, WORD_TOKENIZER, packed_pieces
from tallydock.llm.retrieval_packing import (
    assemble_sequences,
    plan_sequence_layout,
    pack_by_retrieval,
    retrieval_order,
)
from tallydock.llm.tokenizing import resolve_tokenizer_path
from tallydock.sources.scratch import stored
from tests.llm.support import (
    collect_row_counts,
    documents_in,
    to_dataframe,
    generate_text,
    get_reference_token_ids,
)

TOKENIZER = resolve_tokenizer_path(WORD_TOKENIZER)
TOPICS = [
    "sail wind harbour anchor tide",
    "flour oven butter sugar dough",
    "violin chord tempo choir drum",
]


def build_bm25_index(documents) -> Bm25Index:
    return Bm25Index(
        np.concatenate(documents).astype(np.uint16),
        lengths_to_offsets(list(map(len, documents))),
    )


def get_validated_sequence_lengths(pieces: list) -> list[int]:
    """Assert that sequence IDs and piece offsets are contiguous, then return each sequence's token count."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_each_token_belongs_to_exactly_one_piece(spark, corpus):
    documents = documents_in(corpus)
    pieces = packed_pieces(spark, corpus).collect()
    reference_ids = get_reference_token_ids(
        WORD_TOKENIZER, [text for _, text in documents]
    )
    encoded = [(id_, ids) for (id_, _), ids in zip(documents, reference_ids)]
    ids_by_doc = {(id_, len(ids)): np.array(ids, "<u4") for id_, ids in encoded}
    assert all(
        p.ids_crc32
        == zlib.crc32(ids_by_doc[p.doc_id, p.doc_tokens][p.start :][: p.length])
        for p in pieces
    )
    coverage = Counter(
        (p.doc_id, p.doc_tokens, p.start + i) for p in pieces for i in range(p.length)
    )
    assert coverage == Counter(
        (id_, len(ids), i) for id_, ids in encoded for i in range(len(ids))
    )
    assert set(get_validated_sequence_lengths(pieces)[:-1]) <= {4096}


def test_sharded_packing_with_duplicates_is_dense_and_deterministic(spark):
    rows = [(i, generate_text(i if i % 3 else "copy", 40)) for i in range(600)]
    forward_df, reversed_df = (
        pack_by_retrieval(
            to_dataframe(spark, input_rows),
            TOKENIZER,
            END_ID,
            sequence_length=256,
            shard_tokens=2000,
        )
        for input_rows in (rows, rows[::-1])
    )
    lengths = get_validated_sequence_lengths(forward_df.collect())
    assert (
        max(lengths) == 256
        and 1 < sum(length < 256 for length in lengths) <= 8 < len(lengths) / 20
    )
    assert collect_row_counts(forward_df) == collect_row_counts(reversed_df)


def test_adjacent_documents_in_sequence_share_topic(spark):
    rows = [
        (i, " ".join(random.Random(i).choices(TOPICS[i % 3].split(), k=20)))
        for i in range(90)
    ]
    packed_df = pack_by_retrieval(
        to_dataframe(spark, rows), TOKENIZER, END_ID, sequence_length=100
    )
    sorted_df = packed_df.orderBy("sequence_id", "offset")
    adjacent_pairs = [
        (a, b)
        for a, b in itertools.pairwise(sorted_df.collect())
        if a.sequence_id == b.sequence_id
    ]
    assert (
        sum(a.doc_id % 3 != b.doc_id % 3 for a, b in adjacent_pairs)
        <= 4
        < len(adjacent_pairs) / 10
    )


def test_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    documents = [
        (rng.zipf(1.3, rng.integers(1, 80)) % 5000).tolist() for _ in range(50)
    ]
    doc_freqs = Counter(term for document in documents for term in set(document))
    avg_doc_length = np.mean([len(document) for document in documents])

    def score_term(term: int, document: list) -> float:
        idf = math.log(1 + (50 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        tf = document.count(term)
        return (
            idf
            * tf
            * (K1 + 1)
            / (tf + K1 * (1 - B + B * len(document) / avg_doc_length))
        )

    for query in range(0, 50, 7):
        expected = [
            sum(score_term(term, document) for term in set(documents[query]))
            for document in documents
        ]
        assert build_bm25_index(documents).scores(query) == pytest.approx(
            expected, rel=1e-5
        )


def test_scores_in_duplicate_heavy_shard_match_full_corpus(spark):
    rng = np.random.default_rng(1)
    documents = [[900, 901, 2]] * 9 + [
        (rng.zipf(1.3, rng.integers(1, 80)) % 5000).tolist() for _ in range(60)
    ]
    rows = [(np.array(ids, "<u2").tobytes(), len(ids)) for ids in documents]
    stats = CorpusStatistics.of(
        spark.createDataFrame(rows, "ids binary, doc_tokens long"), np.dtype("<u2")
    )
    shard = documents[:12]
    index = Bm25Index(
        np.concatenate(shard).astype(np.uint16),
        lengths_to_offsets(list(map(len, shard))),
        stats,
    )
    for query in (0, 10):
        assert index.scores(query) == pytest.approx(
            build_bm25_index(documents).scores(query)[:12], rel=1e-5
        )


def test_retrieves_top_neighbours_across_shards(spark):
    texts = [generate_text(i, 15) for i in range(60)]
    packed_df = pack_by_retrieval(
        to_dataframe(spark, list(enumerate(texts))),
        TOKENIZER,
        END_ID,
        sequence_length=500,
        shard_tokens=200,
    )
    seed, *neighbours = [
        piece.doc_id
        for piece in packed_df.where("sequence_id = 0").orderBy("offset").collect()
    ]
    ranking = np.argsort(
        -build_bm25_index(get_reference_token_ids(WORD_TOKENIZER, texts)).scores(seed),
        kind="stable",
    )
    assert (
        len(neighbours) > 5
        and neighbours == ranking[ranking != seed][: len(neighbours)].tolist()
    )


@pytest.mark.parametrize("depth", [10, 1000])
def test_sharded_search_matches_single_index(spark, depth):
    rng = np.random.default_rng(2)
    documents = [
        (rng.zipf(1.3, rng.integers(1, 80)) % 5000).tolist() for _ in range(200)
    ] * 2
    rows = [
        (doc_index, np.array(ids, "<u2").tobytes(), len(ids))
        for doc_index, ids in enumerate(documents)
    ]
    df = spark.createDataFrame(rows, "number long, ids binary, doc_tokens long")
    dtype = np.dtype("<u2")
    seeds = rng.permutation(400)[:300].tolist()
    unused = rng.random(400) < 0.7
    full_index = build_bm25_index(documents)
    neighbours = CorpusSearch.of(
        df, CorpusStatistics.of(df, dtype), dtype, 500, stored
    ).best(seeds, unused, depth)
    rankings = [np.argsort(-full_index.scores(seed), kind="stable") for seed in seeds]
    assert neighbours.tolist() == [
        ranking[unused[ranking]][:depth].tolist() for ranking in rankings
    ]


def build_corpus_search(spark, documents) -> CorpusSearch:
    rows = [
        (doc_index, np.array(ids, "<u2").tobytes(), len(ids))
        for doc_index, ids in enumerate(documents)
    ]
    df = spark.createDataFrame(rows, "number long, ids binary, doc_tokens long")
    dtype = np.dtype("<u2")
    return CorpusSearch.of(df, CorpusStatistics.of(df, dtype), dtype, 20, stored)


def test_prunes_shards_by_score_upper_bound(spark, monkeypatch):
    search = build_corpus_search(
        spark,
        [[i % 50, 2] for i in range(380)] + [list(range(i, 60)) for i in range(20)],
    )
    table = search.counted.toArrow().sort_by([("ceiling", "descending")])
    scored_sizes = []
    scores_for = Bm25Index.scores_for
    search_args = search.corpus, search.dtype, table["terms"].combine_chunks()[:3]
    expected = np.sort(
        _compute_top_ranks(*search_args, table.combine_chunks().to_batches(), 5)
    )
    monkeypatch.setattr(
        Bm25Index,
        "scores_for",
        lambda index, *args: scored_sizes.append(index.size)
        or scores_for(index, *args),
    )
    assert (
        np.sort(_compute_top_ranks(*search_args, table.to_batches(20), 5)).tolist()
        == expected.tolist()
    )
    assert scored_sizes == [20]


def test_requeries_task_when_neighbours_exceed_its_quota(spark):
    rng = np.random.default_rng(5)
    documents = [rng.integers(0, 200, rng.integers(1, 40)).tolist() for _ in range(300)]
    search = build_corpus_search(spark, documents)
    skewed_search = replace(search, counted=search.counted.coalesce(2), task_share=0.01)
    rankings = [
        np.argsort(-build_bm25_index(documents).scores(seed), kind="stable")[
            :100
        ].tolist()
        for seed in (7, 3)
    ]
    assert skewed_search.best([7, 3], np.ones(300, bool), 100).tolist() == rankings


def find_neighbours_sharded(
    documents, n_seeds: int, shard_size: int, depth: int
) -> list[list[int]]:
    """Return the top neighbours of the first `n_seeds` documents using a single task's sharded search."""
    dtype = np.dtype("<u2")
    offsets = lengths_to_offsets(list(map(len, documents)))
    stats = CorpusStatistics(
        len(documents),
        offsets[-1],
        np.bincount(np.concatenate(list(map(np.unique, documents)))),
    )
    columns = {
        "number": np.arange(len(documents)),
        "ids": to_binary(np.concatenate(documents).astype(dtype), offsets),
    }
    table = pa.table(_count_terms(stats, dtype, pa.record_batch(columns)))
    shards = table.sort_by([("ceiling", "descending")]).to_batches(shard_size)
    ranks = _compute_top_ranks(
        stats, dtype, table["terms"].combine_chunks()[:n_seeds], shards, depth
    )
    return (~np.sort(ranks)[:, ::-1] & 0xFFFFFFFF).tolist()


def find_neighbours_brute_force(documents, n_seeds: int, depth: int) -> list[list[int]]:
    index = build_bm25_index(documents)
    return [
        np.argsort(-index.scores(seed), kind="stable")[:depth].tolist()
        for seed in range(n_seeds)
    ]


def test_skips_scoring_documents_with_disjoint_vocabularies(monkeypatch):
    rng = np.random.default_rng(6)
    score_arrays = []
    scores_for = Bm25Index.scores_for
    documents = [rng.integers(0, 100, 40) + i % 4 * 100 for i in range(3000)]
    expected = find_neighbours_brute_force(documents, 600, 10)
    monkeypatch.setattr(
        Bm25Index,
        "scores_for",
        lambda *args: score_arrays.append(scores_for(*args)) or score_arrays[-1],
    )
    assert find_neighbours_sharded(documents, 600, 500, 10) == expected
    assert sum(scores.size for scores in score_arrays) < 600 * 3000 / 3


def test_weights_are_not_reread_per_vocabulary(monkeypatch):
    rng = np.random.default_rng(11)
    read_sizes = []
    original_init = Bm25Index.__init__
    documents = [rng.permutation(30)[:20] + i % 12 * 30 for i in range(2400)]
    expected = find_neighbours_brute_force(documents, 600, 10)

    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, key):
            values = np.asarray(self)[key]
            read_sizes.append(values.size)
            return values

    def init_with_read_tracking(index, *args):
        original_init(index, *args)
        index._weights = index._weights.view(ReadTrackingArray)

    monkeypatch.setattr(Bm25Index, "__init__", init_with_read_tracking)
    assert find_neighbours_sharded(documents, 600, 800, 10) == expected
    assert 0 < sum(read_sizes) <= 2 * 2400 * 20


@pytest.mark.parametrize("n_sets", [1, 5, 63])
def test_overlapping_term_sets_are_summed_exactly(n_sets):
    rng = np.random.default_rng(12)
    index = build_bm25_index(
        [np.arange(900)]
        + [rng.integers(0, 900, rng.integers(0, 90)) for _ in range(2000)]
    )
    masks = [rng.random(900) < density for density in np.linspace(1, 0, n_sets)]
    assert index.totals(TermSets(masks)).tolist() == [
        index.total(mask).tolist() for mask in masks
    ]


@pytest.mark.parametrize(
    ("n_seeds", "shard_size", "depth"),
    [(700, 900, 1), (700, 300, 9), (300, 50, 200), (1, 99, 5)],
)
def test_pruned_search_matches_brute_force_on_overlapping_documents(
    n_seeds, shard_size, depth
):
    rng = np.random.default_rng(7)
    base_docs = [
        rng.zipf(1.2, rng.integers(1, 300)) % 3000 + i % 3 * 2900 for i in range(1500)
    ]
    concatenated_docs = [np.concatenate(base_docs[i : i + 2]) for i in range(60)]
    excerpts = [ids[: len(ids) // 3 + 1] for ids in base_docs[:200]]
    high_tf_docs = [
        np.append(base_docs[0], [8999] * tf) for tf in (254, 255, 256, 300, 70_000)
    ]
    documents = (
        base_docs + concatenated_docs + excerpts + high_tf_docs * 3 + base_docs[:2] * 60
    )
    random.Random(7).shuffle(documents)
    assert find_neighbours_sharded(
        documents, n_seeds, shard_size, depth
    ) == find_neighbours_brute_force(documents, n_seeds, depth)


def test_documents_used_for_initial_thresholds_are_scored_once(monkeypatch):
    rng = np.random.default_rng(9)
    score_counts = Counter()
    scores_for = Bm25Index.scores_for
    documents = [np.arange(100)] * 400 + [
        rng.integers(0, 100, rng.integers(1, 60)) for _ in range(600)
    ]
    expected = find_neighbours_brute_force(documents, 400, 20)
    monkeypatch.setattr(
        Bm25Index,
        "scores_for",
        lambda *args: score_counts.update(args[-1].tolist()) or scores_for(*args),
    )
    assert find_neighbours_sharded(documents, 400, 1000, 20) == expected
    assert set(score_counts.values()) == {1}


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(0, []), (15, [15]), (70, [40, 10, 10, 10])]
)
def test_initial_shards_of_task_are_merged(n_rows, sizes):
    batch = pa.record_batch(
        {"terms": pa.array([bytes([i]) * 999 for i in range(n_rows)], pa.binary())}
    )
    shards = list(_iter_shards([batch], 10_100))
    assert list(map(len, shards)) == sizes
    assert [row for shard in shards for row in shard.to_pylist()] == batch.to_pylist()


def test_search_compacts_to_unused_documents_and_handles_released_documents(spark):
    rng, compacted_dfs = np.random.default_rng(8), []
    documents = [rng.integers(0, 200, rng.integers(1, 40)).tolist() for _ in range(90)]
    search = CompactingSearch(
        build_corpus_search(spark, documents),
        lambda df: compacted_dfs.append(stored(df)) or compacted_dfs[-1],
        0,
    )
    rankings = np.array(find_neighbours_brute_force(documents, 2, 90))
    for first_unused in (10, 50, 40, 80):
        unused = np.arange(90) >= first_unused
        assert search.best([0, 1], unused, 8).tolist() == [
            row[unused[row]][:8].tolist() for row in rankings
        ]
    assert [compacted_df.count() for compacted_df in compacted_dfs] == [42, 12]


def pack_into_sequences(documents, sequence_length: int, *limits: int) -> list:
    index = build_bm25_index(documents)

    def search(seeds, unused, depth):
        rankings = [np.argsort(-index.scores(seed), kind="stable") for seed in seeds]
        return np.array([ranking[unused[ranking]][:depth] for ranking in rankings])

    pieces = plan_sequence_layout(
        search, np.array(list(map(len, documents))), sequence_length, *limits
    )
    return list(pieces.to_pandas().itertuples())


def test_searches_again_when_seed_exhausts_its_candidates():
    rng = np.random.default_rng(3)
    documents = [rng.integers(0, 40, rng.integers(1, 30)).tolist() for _ in range(80)]
    order = [
        piece.number
        for piece in pack_into_sequences(documents, 100, 1, 1, 2)
        if piece.start == 0
    ]
    assert order == retrieval_order(
        build_bm25_index(documents), list(map(len, documents)), 100
    )


def test_adaptive_search_depth_fetches_fewer_candidates_for_same_layout():
    rng, result_sizes = np.random.default_rng(10), []
    documents = [rng.integers(0, 300, rng.integers(20, 60)) for _ in range(900)] + [
        [300]
    ] * 90
    lengths = np.array(list(map(len, documents)))
    rankings = np.array(find_neighbours_brute_force(documents, 990, 990))

    def search(seeds, unused, depth):
        candidates = np.array(
            [ranking[unused[ranking]][:depth] for ranking in rankings[seeds]]
        )
        result_sizes.append(candidates.size)
        return candidates

    full_depth_layout = plan_sequence_layout(
        lambda seeds, unused, _: search(seeds, unused, 2400 // len(seeds)),
        lengths,
        100,
        1,
        8,
        2400,
    )
    baseline_passes = len(result_sizes)
    baseline_candidates = sum(result_sizes)
    result_sizes.clear()
    assert plan_sequence_layout(search, lengths, 100, 1, 8, 2400) == full_depth_layout
    assert (
        len(result_sizes) > baseline_passes
        and sum(result_sizes) < baseline_candidates / 3
    )


@pytest.mark.parametrize(
    ("sequence_length", "last_chains"),
    [(1, 1), (16, 1), (16, 3), (200, 2), (100_000, 4)],
)
def test_chains_contending_for_duplicates_pack_each_token_once(
    sequence_length, last_chains
):
    rng = np.random.default_rng(4)
    documents = [
        rng.integers(0, 40, rng.integers(1, 60)).tolist() for _ in range(100)
    ] + [[1, 2, 3, 4]] * 100
    pieces = pack_into_sequences(documents, sequence_length, last_chains, 16, 48)
    coverage = Counter((p.number, p.start + i) for p in pieces for i in range(p.length))
    assert coverage == Counter(
        (doc_index, i)
        for doc_index, ids in enumerate(documents)
        for i in range(len(ids))
    )
    lengths = get_validated_sequence_lengths(pieces)
    assert (
        max(lengths) <= sequence_length
        and sum(length < sequence_length for length in lengths) <= last_chains
    )


def test_packs_top_unused_neighbours_and_seeds_next_sequence_with_overflow():
    documents = [[1, 2, 3], [7, 7, 7], [1, 8, 9], [1, 2, 4], [8, 9, 9]]
    assert retrieval_order(build_bm25_index(documents), [3] * 5, sequence_length=8) == [
        0,
        3,
        2,
        4,
        1,
    ]
    assert retrieval_order(build_bm25_index(documents), [3] * 5, sequence_length=9) == [
        0,
        3,
        2,
        1,
        4,
    ]


@pytest.mark.parametrize(("words", "last_size"), [(19, 4), (20, 16)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, last_size):
    (ids,) = get_reference_token_ids(WORD_TOKENIZER, ["tide " * words])
    packed_df = pack_by_retrieval(
        to_dataframe(spark, [(1, "tide " * words)]),
        TOKENIZER,
        END_ID,
        sequence_length=16,
    )
    rows = (
        assemble_sequences(packed_df, pad_id=200, sequence_length=16)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        ids[:16],
        (ids[16:] + [200] * 16)[:last_size],
    ]
