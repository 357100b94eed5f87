"""Exact BM25 top-k search over a corpus: seed queries are broadcast to every task and the per-task results are merged.

A document's *ceiling*, the sum of its term weights, is an upper bound on its score for any query. Tasks scan documents
in descending ceiling order, and a seed skips a shard once its whole top-k list beats every ceiling in that shard. Seeds
with similar terms, such as those in one language, are clustered. A document's *partial bound* is the sum of its weights
for a cluster's common terms. The document is pruned for seeds whose remaining terms cannot raise that bound to their
top-k threshold. When few documents still qualify, cheap upper bounds prefilter them. Pruning never changes the results.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    expand_spans,
    run_offsets,
    to_binary,
)
from tallydock.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    QueryIndex,
    TermSets,
    count_term_frequencies,
)
from tallydock.llm.tasks import (
    Columns,
    blocks,
    map_blocks,
    map_partitions,
    choose_num_partitions,
)
from tallydock.sources.scratch import Store, releasing_shuffles

_SEEDS_PER_GROUP = 256
_SHARDS_PER_TASK = 64
_WARMUP_SHARDS = 4
_MERGE_BYTES = 16 << 20
_MARGIN_STDDEVS = 6
_COMPACTION_THRESHOLD = 2 / 3
_SMALL_CORPUS_DOCUMENTS = 20_000

# Prefiltering by upper bound pays off once less than this fraction of the scores reach the top-k threshold.
_PREFILTER_THRESHOLD = 1 / 100

_MAX_CLUSTERS = 32
_CLUSTER_TERMS = 512
_CLUSTER_ITERATIONS = 5
_CLUSTER_COSINE_THRESHOLD = 0.7

# Per-document costs, relative to one in-cluster score: building its layout for a cluster, and scoring an unbatched seed.
_LAYOUT_COST, _LONE_COST = 150, 2

# ``times`` stores one byte per term. Frequencies at or above this value are also stored in full in ``many``.
_TERM_FREQUENCY_OVERFLOW = 255
_TERM_COUNTS_SCHEMA = (
    "number long, ceiling float, terms binary, times binary, many binary"
)

# A rank packs the score into the high bits and this value minus the document number into the low bits. Higher is better.
_MAX_DOCUMENT_NUMBER = 0xFFFFFFFF
_NO_RANK = -1


def _count_terms(
    corpus: CorpusStatistics, dtype: np.dtype, block: pa.RecordBatch
) -> Columns:
    terms, offsets, frequencies = count_term_frequencies(
        *from_binary(block["ids"], dtype)
    )
    ceilings = np.bincount(
        offsets_to_row_indices(offsets),
        corpus.weights(terms, offsets, frequencies),
        len(block),
    )
    overflow_indices = np.flatnonzero(frequencies >= _TERM_FREQUENCY_OVERFLOW)
    return {
        "number": block["number"],
        "ceiling": ceilings.astype(np.float32),
        "terms": to_binary(terms.astype(dtype), offsets),
        "times": to_binary(
            np.minimum(frequencies, _TERM_FREQUENCY_OVERFLOW).astype(np.uint8), offsets
        ),
        "many": to_binary(
            frequencies[overflow_indices].astype("<u4"),
            np.searchsorted(overflow_indices, offsets),
        ),
    }


def _build_shard_index(
    corpus: CorpusStatistics, dtype: np.dtype, shard: pa.RecordBatch
) -> Bm25Index:
    capped_frequencies = from_binary(shard["times"])[0]
    frequencies = capped_frequencies.astype(np.uint32)
    frequencies[capped_frequencies == _TERM_FREQUENCY_OVERFLOW] = from_binary(
        shard["many"], "<u4"
    )[0]
    return Bm25Index(*from_binary(shard["terms"], dtype), corpus, frequencies)


def _encode_ranks(scores: np.ndarray, doc_numbers: np.ndarray) -> np.ndarray:
    ranks = np.left_shift(scores.astype(np.float32).view(np.int32), 32, dtype=np.int64)
    ranks |= _MAX_DOCUMENT_NUMBER - doc_numbers
    return ranks


def _merge_top_ranks(top_ranks: np.ndarray, new_ranks: np.ndarray) -> np.ndarray:
    """Return the top k ranks per row across both arrays, with the minimum first. k is the width of ``top_ranks``."""
    ranks = np.hstack([top_ranks, new_ranks])
    depth = top_ranks.shape[1]
    ranks.partition(-depth)
    return ranks[:, -depth:]


def _kinds(terms: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Cluster seeds by spherical k-means on their most frequent terms, dropping centroids close to a larger cluster's."""
    doc_freqs = np.bincount(terms)
    n_seeds = len(offsets) - 1
    term_to_column = np.minimum(
        np.argsort(np.argsort(-doc_freqs, kind="stable")), _CLUSTER_TERMS
    )
    vectors = np.zeros((n_seeds, _CLUSTER_TERMS + 1), np.float32)
    idf = np.log((n_seeds + 1) / (doc_freqs + 1), dtype=np.float32)
    vectors.ravel()[
        offsets_to_row_indices(offsets) * (_CLUSTER_TERMS + 1)
        + term_to_column.take(terms)
    ] = idf.take(terms)
    vectors[:, -1] = 1
    centroids = vectors[:: math.ceil(n_seeds / _MAX_CLUSTERS)]
    for _ in range(_CLUSTER_ITERATIONS):
        centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
        centroids = centroids[
            ~np.tril(centroids @ centroids.T > _CLUSTER_COSINE_THRESHOLD, -1).any(
                axis=1
            )
        ]
        assignments = (vectors @ centroids.T).argmax(axis=1)
        cluster_ids, sizes = np.unique(assignments, return_counts=True)
        membership = assignments == cluster_ids[np.argsort(-sizes), None]
        centroids = membership.astype(np.float32) @ vectors
    return list(map(np.flatnonzero, membership))


class _TopKLists:
    """Tracks a task's top-k ranks per seed in ``best``. Scores below a seed's threshold (``_floors``) cannot qualify."""

    def __init__(
        self, corpus: CorpusStatistics, dtype: np.dtype, terms: pa.Array, depth: int
    ):
        self.best = np.full((len(terms), depth), _NO_RANK)
        self._floors = np.zeros(len(terms), np.float32)
        self._corpus = corpus
        self._dtype = dtype
        self._terms = terms
        self._depth = depth

    @cached_property
    def _kinds(self) -> list[tuple[np.ndarray, QueryIndex]]:
        return [
            (seeds, self._queries(seeds))
            for seeds in _kinds(*from_binary(self._terms, self._dtype))
        ]

    @cached_property
    def _common_terms(self) -> TermSets:
        return TermSets([queries.is_common for _, queries in self._kinds])

    def meet(self, shard: pa.RecordBatch) -> None:
        """Update the top-k lists with a shard's documents, first by cluster and then for the remaining seeds."""
        doc_numbers = shard["number"].to_numpy()
        is_pending = (
            self.best[:, 0]
            < _encode_ranks(shard["ceiling"].to_numpy(), doc_numbers).max()
        )
        if not is_pending.any():
            return
        index = _build_shard_index(self._corpus, self._dtype, shard)
        for (seeds, queries), bounds in zip(
            self._kinds, index.totals(self._common_terms)
        ):
            if not is_pending[seeds].any():
                continue
            selected = np.flatnonzero(is_pending[seeds])
            documents = np.argsort(-bounds)
            scores = self._sound(index, queries, seeds, selected, documents)
            batch, n_candidates = _select_seed_batch(
                (self._floors[seeds] - queries.slack)[selected], bounds[documents]
            )
            query_ids = selected[batch]
            n_scored = scores.shape[1]
            self._enter(
                seeds[query_ids], doc_numbers[documents[:n_scored]], scores[batch]
            )
            self._score(
                shard,
                index,
                queries,
                seeds,
                query_ids,
                documents[n_scored:n_candidates],
                bounds,
                queries.slack,
            )
            is_pending[seeds[query_ids]] = False
        if is_pending.any():
            seeds = np.flatnonzero(is_pending)
            queries = self._queries(seeds)
            bounds = index.total(queries.is_asked)
            documents = np.argsort(-bounds)[
                : np.count_nonzero(bounds >= self._floors[seeds].min())
            ]
            self._score(
                shard,
                index,
                queries,
                seeds,
                np.arange(len(seeds)),
                documents,
                bounds,
                np.zeros(len(seeds)),
            )

    def _queries(self, seeds: np.ndarray) -> QueryIndex:
        return QueryIndex(
            *from_binary(self._terms.take(seeds), self._dtype), self._corpus
        )

    def _lift_floors(self, seeds: np.ndarray, scores: np.ndarray) -> None:
        """Raise the thresholds to just below ``scores``, since a lower score may round to the same rank."""
        self._floors[seeds] = np.maximum(
            self._floors[seeds], np.nextafter(scores.astype(np.float32), 0)
        )

    def _sound(
        self,
        index: Bm25Index,
        queries: QueryIndex,
        seeds: np.ndarray,
        query_ids: np.ndarray,
        documents: np.ndarray,
    ) -> np.ndarray:
        """Initialize thresholds by scoring a warm-up prefix of ``documents``. Return its scores (empty if skipped)."""
        n_warmup = 3 * self._depth // 2
        if (
            self.best[seeds[query_ids], 0] != _NO_RANK
        ).all() or 3 * n_warmup >= index.size:
            return np.empty((len(query_ids), 0))
        chunks = np.array_split(
            documents[:n_warmup], math.ceil(n_warmup / queries.documents_at_once)
        )
        scores = np.hstack(
            [index.scores_for(queries, query_ids, chunk) for chunk in chunks],
            dtype=np.float32,
        )
        self._lift_floors(
            seeds[query_ids], np.partition(scores, -self._depth)[:, -self._depth]
        )
        return scores

    def _score(
        self,
        shard: pa.RecordBatch,
        index: Bm25Index,
        queries: QueryIndex,
        seeds: np.ndarray,
        query_ids: np.ndarray,
        documents: np.ndarray,
        bounds: np.ndarray,
        slack: np.ndarray,
    ) -> None:
        """Score ``documents`` (sorted by descending bound) for the ``query_ids`` whose thresholds they can reach."""
        doc_numbers = shard["number"].to_numpy()
        ceilings = shard["ceiling"].to_numpy()
        use_prefilter = (self.best[seeds[query_ids], 0] != _NO_RANK).all()
        for start in range(0, len(documents), queries.documents_at_once):
            chunk = documents[start : start + queries.documents_at_once]
            max_scores = np.minimum(
                bounds[chunk[0]] + slack[query_ids], ceilings[chunk].max()
            )
            active = query_ids[max_scores >= self._floors[seeds[query_ids]]]
            n_pairs = len(active) * len(chunk)
            if n_pairs and use_prefilter:
                is_candidate = (
                    index.bounds_for(queries, active, chunk)
                    >= self._floors[seeds[active], None]
                )
                active = active[is_candidate.any(axis=1)]
                chunk = chunk[is_candidate.any(axis=0)]
            if len(active):
                n_qualified = self._enter(
                    seeds[active],
                    doc_numbers[chunk],
                    index.scores_for(queries, active, chunk),
                )
                use_prefilter = n_qualified < n_pairs * _PREFILTER_THRESHOLD

    def _enter(
        self, seeds: np.ndarray, doc_numbers: np.ndarray, scores: np.ndarray
    ) -> int:
        """Merge the scores that reach their seed's threshold into the top-k lists and return their count."""
        flat_indices = np.flatnonzero(
            scores >= self._floors[seeds, None].astype(np.float64)
        )
        if not len(flat_indices):
            return 0
        rows = flat_indices // len(doc_numbers)
        row_offsets = run_offsets(rows)
        seeds = seeds[rows[row_offsets[:-1]]]
        counts = np.diff(row_offsets)
        new_ranks = np.full((len(seeds), counts.max()), _NO_RANK)
        ranks = _encode_ranks(
            scores.ravel()[flat_indices],
            doc_numbers[flat_indices - rows * len(doc_numbers)],
        )
        new_ranks.ravel()[
            expand_spans(np.arange(len(seeds)) * counts.max(), counts)
        ] = ranks
        self.best[seeds] = _merge_top_ranks(self.best[seeds], new_ranks)
        self._lift_floors(
            seeds,
            np.maximum(self.best[seeds, 0] >> 32, 0).astype(np.int32).view(np.float32),
        )
        return len(flat_indices)


def _select_seed_batch(
    thresholds: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the cluster's seeds that are cheapest to score as a batch, and the batch's candidate document count.

    ``bounds`` must be sorted in descending order. Excluded seeds have such low thresholds that they would add many
    candidates that no other seed needs.
    """
    seeds = np.argsort(-thresholds)
    sizes = np.arange(len(thresholds) + 1)
    doc_counts = np.append(0, np.searchsorted(-bounds, -thresholds[seeds], "right"))
    best_size = (
        (sizes + _LAYOUT_COST) * doc_counts
        + (len(thresholds) - sizes) * _LONE_COST * len(bounds)
    ).argmin()
    return seeds[:best_size], int(doc_counts[best_size])


def _compute_top_ranks(
    corpus: CorpusStatistics,
    dtype: np.dtype,
    queries: pa.Array,
    shards: Iterable[pa.RecordBatch],
    depth: int,
) -> np.ndarray:
    top_k = _TopKLists(corpus, dtype, queries, depth)
    for shard in shards:
        top_k.meet(shard)
    return top_k.best


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a task's shards, merging the first few so each cluster gets initial thresholds from its own documents."""
    shards = blocks(batches, shard_bytes)
    warmup_shards = []
    for shard in shards:
        warmup_shards.append(shard)
        if (
            sum(part.nbytes for part in warmup_shards)
            > (_WARMUP_SHARDS - 1) * shard_bytes
        ):
            break
    if warmup_shards:
        yield pa.concat_batches(warmup_shards)
    yield from shards


def _search(
    dtype: np.dtype,
    shard_tokens: int,
    depth: int,
    asked: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each seed's top ranks among a task's unused documents, indexing one shard at a time."""
    corpus, queries, unused = asked.value
    candidates = (batch.filter(unused[batch["number"].to_numpy()]) for batch in batches)
    top_ranks = _compute_top_ranks(
        corpus,
        dtype,
        queries,
        _iter_shards(candidates, shard_tokens * dtype.itemsize),
        depth,
    )
    for group, ranks in enumerate(
        np.split(top_ranks, range(_SEEDS_PER_GROUP, len(top_ranks), _SEEDS_PER_GROUP))
    ):
        yield {"group": [group], "seeds": [len(ranks)], "ranks": [ranks.tobytes()]}


def _merge_task_results(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each seed group's top-k documents, or null if a task's truncated results may have omitted one."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (group, n_seeds), task_results in itertools.groupby(
        rows, itemgetter("group", "seeds")
    ):
        top_ranks = np.full((n_seeds, depth), _NO_RANK)
        cutoffs = _NO_RANK
        for row in task_results:
            ranks = np.frombuffer(row["ranks"], np.int64).reshape(n_seeds, -1)
            top_ranks = _merge_top_ranks(top_ranks, ranks)
            cutoffs = np.maximum(cutoffs, ranks[:, 0])
        doc_numbers = (
            _MAX_DOCUMENT_NUMBER - (np.sort(top_ranks)[:, ::-1] & _MAX_DOCUMENT_NUMBER)
        ).astype("<u4")
        yield {
            "group": [group],
            "numbers": [
                doc_numbers.tobytes() if (cutoffs <= top_ranks[:, 0]).all() else None
            ],
        }


def _filter_block(is_kept: Broadcast, block: pa.RecordBatch) -> Columns:
    return dict(
        zip(
            block.column_names,
            block.filter(is_kept.value[block["number"].to_numpy()]).columns,
        )
    )


def _max_task_fraction(df: DataFrame) -> float:
    counts = df.groupBy(F.spark_partition_id().alias("task")).count()
    return counts.agg(F.max("count") / F.sum("count")).collect()[0][0] or 1.0


@dataclass(frozen=True)
class CorpusSearch:
    """Searches a materialized table of each document's ``number``, ``ceiling``, distinct ``terms`` and frequencies.

    ``task_share`` is the largest fraction of the documents read by one task. It only affects performance.
    """

    counted: DataFrame
    corpus: CorpusStatistics
    dtype: np.dtype
    shard_tokens: int
    task_share: float = 1.0

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        corpus: CorpusStatistics,
        dtype: np.dtype,
        shard_tokens: int,
        store: Store,
    ) -> "CorpusSearch":
        """Build a reusable search from documents with token ``ids`` and a contiguous, zero-based ``number``."""
        n_tasks = choose_num_partitions(
            documents.sparkSession, corpus.n_tokens, shard_tokens * _SHARDS_PER_TASK
        )
        counts_df = map_blocks(
            documents.select("number", "ids"),
            partial(_count_terms, corpus, dtype),
            _TERM_COUNTS_SCHEMA,
        )
        # Partition round-robin to avoid skew and spread each seed's neighbours evenly across tasks.
        partitioned_df = counts_df.repartitionById(
            n_tasks, (F.col("number") % n_tasks).cast("int")
        )
        stored_df = store(
            partitioned_df.sortWithinPartitions(F.desc("ceiling"), "number")
        )
        return cls(
            stored_df, corpus, dtype, shard_tokens, _max_task_fraction(stored_df)
        )

    def among(self, is_kept: np.ndarray, store: Store) -> "CorpusSearch":
        """Return a search over a materialized subset of the documents. Scores are unchanged."""
        broadcast_mask = self.counted.sparkSession.sparkContext.broadcast(is_kept)
        try:
            stored_df = store(
                map_blocks(
                    self.counted,
                    partial(_filter_block, broadcast_mask),
                    _TERM_COUNTS_SCHEMA,
                )
            )
        finally:
            broadcast_mask.destroy()
        return replace(
            self, counted=stored_df, task_share=_max_task_fraction(stored_df)
        )

    def _merged(
        self, asked: Broadcast, n_seeds: int, depth: int, task_depth: int
    ) -> pa.Array:
        search = partial(_search, self.dtype, self.shard_tokens, task_depth, asked)
        ranks_df = map_partitions(
            self.counted, search, "group int, seeds int, ranks binary"
        )
        n_bytes = 8 * n_seeds * task_depth / self.task_share
        n_partitions = math.ceil(
            min(n_seeds / _SEEDS_PER_GROUP, n_bytes / _MERGE_BYTES)
        )
        sorted_df = ranks_df.repartitionById(
            n_partitions, F.col("group") % n_partitions
        ).sortWithinPartitions("group")
        with releasing_shuffles(self.counted.sparkSession):
            merged = map_partitions(
                sorted_df,
                partial(_merge_task_results, depth),
                "group int, numbers binary",
            ).toArrow()
        return merged.sort_by("group")["numbers"].combine_chunks()

    def best(self, seeds: list[int], unused: np.ndarray, depth: int) -> np.ndarray:
        """Return one row per seed with its top ``depth`` unused documents, best first. ``seeds`` must be distinct.

        Tasks first return only their expected share of each top-k list, plus a margin. If the merge cannot prove the
        result complete, the search is rerun at full depth. Ties go to the lower document number. At least one document
        must be unused.
        """
        seeds_df = self.counted.where(
            f"number IN ({', '.join(map(str, seeds))})"
        ).select("number", "terms")
        queries = seeds_df.toArrow().sort_by("number")["terms"].combine_chunks()
        depth = min(depth, int(unused.sum()))
        task_depth = math.ceil(
            (math.sqrt(depth * self.task_share) + _MARGIN_STDDEVS / 2) ** 2
        )
        broadcast_inputs = self.counted.sparkSession.sparkContext.broadcast(
            (self.corpus, queries, unused)
        )
        try:
            merged = self._merged(
                broadcast_inputs, len(seeds), depth, min(task_depth, depth)
            )
            if merged.null_count:
                merged = self._merged(broadcast_inputs, len(seeds), depth, depth)
        finally:
            broadcast_inputs.destroy()
        return from_binary(merged, "<u4")[0].reshape(len(seeds), depth)[
            np.searchsorted(np.sort(seeds), seeds)
        ]


class CompactingSearch:
    """A search that periodically compacts its table as documents are used, so later passes scan only the remainder.

    Each compaction shrinks the table by at least a fixed fraction. Tables with at most ``small_corpus_size`` documents
    are not compacted further.
    """

    def __init__(
        self,
        full_search: CorpusSearch,
        store: Store,
        small_corpus_size: int = _SMALL_CORPUS_DOCUMENTS,
    ):
        self._whole = full_search
        self._store = store
        self._few = small_corpus_size
        self._n_stored = full_search.corpus.n_documents
        self._search, self._is_held = full_search, np.ones(self._n_stored, bool)

    def best(self, seeds: list[int], unused: np.ndarray, depth: int) -> np.ndarray:
        """Return the same results as ``CorpusSearch.best``. Used documents may be marked unused again."""
        is_needed = unused.copy()
        is_needed[seeds] = True
        if (is_needed & ~self._is_held).any():
            self._search, self._is_held = self._whole, np.ones_like(is_needed)
        if (
            self._n_stored > self._few
            and is_needed.sum() < self._n_stored * _COMPACTION_THRESHOLD
        ):
            self._search, self._is_held = (
                self._search.among(is_needed, self._store),
                is_needed,
            )
            self._n_stored = is_needed.sum()
        return self._search.best(seeds, unused, depth)
