"""Batch BM25 scoring of queries against one shard of tokenized documents, using corpus-wide statistics."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    from_binary,
    factorize,
    lengths_to_offsets,
    offsets_to_row_indices,
    expand_spans,
    run_offsets,
    to_binary,
)
from tallydock.llm.tasks import Columns, map_blocks

K1, B = 1.2, 0.75

# In a large batch, a matrix product is cheaper than postings lists for terms in over this fraction of the queries.
_DENSE_MIN_FRACTION = 1 / 32

# Weights are quantized to multiples of this unit, so sums are exact and scores do not depend on sharding.
_WEIGHT_UNIT = 2.0**-32

# For upper bounds, terms are bucketed into one column until about this fraction of the queries contains one of them.
_FOLD_FRACTION = 1 / 4

_CELLS_PER_CHUNK = 1 << 19
_ENTRIES_PER_CHUNK = 1 << 15


def _iter_ragged_chunks(
    offsets: np.ndarray, row_overhead: int = 0
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Split a ragged array into chunks that fit in CPU cache, yielding each one's row slice, value slice and offsets.

    Each row adds its length plus ``row_overhead`` to the chunk size.
    """
    cumulative_sizes = offsets[:-1] + row_overhead * np.arange(len(offsets) - 1)
    for start, end in itertools.pairwise(
        run_offsets(cumulative_sizes // _ENTRIES_PER_CHUNK)
    ):
        yield slice(start, end), slice(offsets[start], offsets[end]), offsets[
            start : end + 1
        ] - offsets[start]


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def _masked_matmul(
    mask: np.ndarray, row_indices: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the selected rows of ``mask`` by ``matrix.T`` and append an extra row of zeros."""
    product = np.empty((len(row_indices) + 1, len(matrix)), matrix.dtype)
    step = 4 * _CELLS_PER_CHUNK // mask.shape[1] + 1
    product[-1] = 0
    for start in range(0, len(row_indices), step):
        rows = (
            mask[row_indices[start : start + step], : matrix.shape[1]]
            .view(np.uint8)
            .astype(matrix.dtype)
        )
        np.matmul(rows, matrix.T, out=product[start : start + len(rows)])
    return product


def count_term_frequencies(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each document's distinct terms as a ragged array, along with their term frequencies."""
    n_documents = len(offsets) - 1
    n_terms = int(ids.max(initial=0)) + 1
    doc_term_keys = (
        np.repeat(
            np.arange(n_documents, dtype=np.min_scalar_type(n_documents * n_terms))
            * n_terms,
            np.diff(offsets),
        )
        + ids
    )
    doc_term_keys.sort()
    boundaries = run_offsets(doc_term_keys)
    term_offsets = np.searchsorted(boundaries, offsets)
    return (
        doc_term_keys[boundaries[:-1]].astype(np.int64)
        - offsets_to_row_indices(term_offsets) * n_terms,
        term_offsets,
        np.diff(boundaries),
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus size and per-term document frequencies (``holders``). Memory use is bounded by the vocabulary size."""

    n_documents: int
    n_tokens: int
    holders: np.ndarray

    @classmethod
    def of(cls, tokenized_df: DataFrame, dtype: np.dtype) -> "CorpusStatistics":
        """Compute statistics over all rows of a DataFrame with each document's ``ids`` and ``doc_tokens``."""

        def count_doc_freqs(batch: pa.RecordBatch) -> Columns:
            doc_freqs = np.bincount(
                count_term_frequencies(*from_binary(batch["ids"], dtype))[0]
            )
            return {
                "term": np.flatnonzero(doc_freqs),
                "holders": doc_freqs[doc_freqs > 0],
            }

        partial_counts_df = map_blocks(
            tokenized_df.select("ids"), count_doc_freqs, "term long, holders long"
        )
        terms, totals = (
            column.to_numpy()
            for column in partial_counts_df.groupBy("term")
            .sum("holders")
            .toArrow()
            .columns
        )
        doc_freqs = np.zeros(terms.max(initial=0) + 1, np.int64)
        doc_freqs[terms] = totals
        n_documents, n_tokens = tokenized_df.select(
            F.count("*"), F.sum("doc_tokens")
        ).collect()[0]
        return cls(n_documents, n_tokens or 0, doc_freqs)

    @cached_property
    def rarity(self) -> np.ndarray:
        return np.log1p((self.n_documents - self.holders + 0.5) / (self.holders + 0.5))

    def greatest_weights(self, terms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each term's BM25 weight, regardless of term frequency."""
        return np.ceil(self.rarity[terms] * (K1 + 1) / _WEIGHT_UNIT) * _WEIGHT_UNIT

    def weights(
        self, terms: np.ndarray, offsets: np.ndarray, times: np.ndarray
    ) -> np.ndarray:
        """Compute BM25 weights from the distinct terms and term frequencies (``times``) of complete documents."""
        weights = self.rarity.take(terms)
        times = times.astype(np.float64)
        length_norm = K1 * (
            1 - B + B * _row_sums(times, offsets) / (self.n_tokens / self.n_documents)
        )
        weights *= times
        weights *= (K1 + 1) / _WEIGHT_UNIT
        times += np.repeat(length_norm, np.diff(offsets))
        weights /= times
        return np.multiply(np.ceil(weights, out=weights), _WEIGHT_UNIT, out=weights)


class QueryIndex:
    """An inverted index of queries, built once from a ragged array of distinct terms and reused across shards.

    Common terms form the ``width`` columns of a dense matrix, and rare terms use postings lists. ``slack`` is an
    upper bound on the score from a query's rare terms. ``folded`` is a narrower matrix with terms bucketed per column.
    """

    def __init__(
        self, terms: np.ndarray, offsets: np.ndarray, corpus_stats: CorpusStatistics
    ):
        self.size = len(offsets) - 1
        query_indices = offsets_to_row_indices(offsets)
        query_freqs = np.bincount(terms, minlength=len(corpus_stats.holders))
        self.is_asked, self.is_common = (
            query_freqs > 0,
            query_freqs > self.size * _DENSE_MIN_FRACTION,
        )
        self.width = int(self.is_common.sum())
        # Rare terms map to one extra column, and terms that appear in no query map to another.
        self.column_of = np.where(
            self.is_common, self.is_common.cumsum() - 1, self.width + ~self.is_asked
        )
        columns = self.column_of.take(terms)
        self.asks = np.zeros((self.size, self.width + 1), bool)
        self.asks.ravel()[query_indices * (self.width + 1) + columns] = True
        rare_indices = np.flatnonzero(columns == self.width)
        rare_indices = rare_indices[np.argsort(terms[rare_indices], kind="stable")]
        self.holders = np.where(self.is_common, 0, query_freqs)
        self.starts = lengths_to_offsets(self.holders)
        self.askers = query_indices[rare_indices]
        self.slack = np.bincount(
            self.askers, corpus_stats.greatest_weights(terms[rare_indices]), self.size
        )

        query_terms = np.flatnonzero(query_freqs)
        query_terms = query_terms[np.argsort(query_freqs[query_terms])]
        fractions = query_freqs[query_terms] / self.size
        self.fold_of = np.zeros_like(query_freqs)
        self.fold_of[query_terms] = (
            1
            + np.minimum(
                np.minimum(fractions, 2 - 2 * fractions) / _FOLD_FRACTION, 1
            ).cumsum()
        )
        self.folded = np.zeros((self.size, self.fold_of.max() + 1), bool)
        self.folded.ravel()[
            query_indices * self.folded.shape[1] + self.fold_of.take(terms)
        ] = True

    @property
    def documents_at_once(self) -> int:
        """Document batch size for scoring, chosen to keep the intermediate matrices small."""
        return max(_CELLS_PER_CHUNK // max(self.size, self.width), 1)


class TermSets:
    """Up to 63 vocabulary masks. Terms in the same masks form an equivalence class whose sum those masks reuse."""

    def __init__(self, masks: list[np.ndarray]):
        self.class_of, representative_terms = factorize(
            sum(mask.astype(np.int64) << bit for bit, mask in enumerate(masks))
        )
        self.classes = np.array(
            [mask[representative_terms] for mask in masks], np.float64
        )


class Bm25Index:
    """A forward index of each document's distinct terms and their precomputed BM25 weights.

    If ``corpus_stats`` is omitted, the given documents are treated as the whole corpus. If term frequencies
    (``times``) are given, ``ids`` must already hold each document's distinct terms.
    """

    def __init__(
        self,
        ids: np.ndarray,
        offsets: np.ndarray,
        corpus_stats: CorpusStatistics | None = None,
        times: np.ndarray | None = None,
    ):
        self.size = len(offsets) - 1
        self._terms, self._offsets, times = (
            count_term_frequencies(ids, offsets)
            if times is None
            else (ids, offsets, times)
        )
        self._corpus = corpus_stats or CorpusStatistics(
            self.size, int(times.sum()), np.bincount(self._terms)
        )
        self._weights = np.empty(len(times))
        for _, entry_slice, chunk_offsets in _iter_ragged_chunks(self._offsets):
            self._weights[entry_slice] = self._corpus.weights(
                self._terms[entry_slice], chunk_offsets, times[entry_slice]
            )
        self._by_document = [
            to_binary(values, self._offsets) for values in (self._terms, self._weights)
        ]

    def total(self, query_mask: np.ndarray) -> np.ndarray:
        """Return every document's unrounded score for one query, given as a vocabulary mask."""
        query_vector = query_mask.astype(np.float64)
        scores = np.empty(self.size)
        for doc_slice, entry_slice, chunk_offsets in _iter_ragged_chunks(self._offsets):
            scores[doc_slice] = _row_sums(
                query_vector.take(self._terms[entry_slice])
                * self._weights[entry_slice],
                chunk_offsets,
            )
        return scores

    def totals(self, term_sets: TermSets) -> np.ndarray:
        """Compute ``total`` for every term set in a single pass over the weights."""
        n_classes = term_sets.classes.shape[1]
        scores = np.empty((len(term_sets.classes), self.size))
        for doc_slice, entry_slice, chunk_offsets in _iter_ragged_chunks(
            self._offsets, n_classes * _ENTRIES_PER_CHUNK // _CELLS_PER_CHUNK
        ):
            flat_indices = term_sets.class_of.take(self._terms[entry_slice])
            n_documents = len(chunk_offsets) - 1
            flat_indices += np.repeat(
                np.arange(n_documents) * n_classes, np.diff(chunk_offsets)
            )
            class_sums = np.zeros((n_documents, n_classes))
            np.add.at(class_sums.ravel(), flat_indices, self._weights[entry_slice])
            scores[:, doc_slice] = term_sets.classes @ class_sums.T
        return scores

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``query_doc`` as the query."""
        query_mask = np.zeros(len(self._corpus.holders), bool)
        query_mask[
            self._terms[self._offsets[query_doc] : self._offsets[query_doc + 1]]
        ] = True
        return self.total(query_mask).astype(np.float32)

    def _entries(
        self, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the terms, weights and distinct term counts of the given documents."""
        counts = self._offsets[doc_indices + 1] - self._offsets[doc_indices]
        (terms, weights), n_entries = (
            column.take(doc_indices).buffers()[-1] for column in self._by_document
        ), counts.sum()
        return (
            np.frombuffer(terms, self._terms.dtype, n_entries),
            np.frombuffer(weights, np.float64, n_entries),
            counts,
        )

    def bounds_for(
        self, queries: QueryIndex, query_indices: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return cheap upper bounds on ``scores_for`` by matching each query to all terms in its ``folded`` buckets."""
        (terms, weights, counts), width = (
            self._entries(doc_indices),
            queries.folded.shape[1],
        )
        matrix = np.zeros((len(doc_indices), width), np.float32)
        flat_indices = queries.fold_of.take(terms)
        flat_indices += np.repeat(np.arange(len(doc_indices)) * width, counts)
        # The margin allows for one float32 rounding error per term of the longest document.
        margin = 1 + (counts.max() + 2) * float(np.finfo(np.float32).eps)
        np.add.at(
            matrix.ravel(), flat_indices, np.multiply(weights, margin, dtype=np.float32)
        )
        return _masked_matmul(queries.folded, query_indices, matrix)[:-1]

    def scores_for(
        self, queries: QueryIndex, query_indices: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return unrounded scores with one row per selected query and one column per selected document."""
        terms, weights, counts = self._entries(doc_indices)
        width = queries.width
        flat_indices = queries.column_of.take(terms)
        matrix = np.zeros((len(doc_indices), width + 2))
        rare_indices = np.flatnonzero(flat_indices == width)
        flat_indices += np.repeat(np.arange(len(doc_indices)) * (width + 2), counts)
        matrix.ravel()[flat_indices] = weights
        # Postings for unselected queries accumulate in the extra row, which is discarded.
        scores = _masked_matmul(queries.asks, query_indices, matrix[:, :width])
        query_to_row = np.full(queries.size, len(query_indices))
        query_to_row[query_indices] = np.arange(len(query_indices))
        posting_starts = queries.starts.take(terms[rare_indices])
        posting_counts = queries.holders.take(terms[rare_indices])
        score_indices = (
            (query_to_row * len(doc_indices))
            .take(queries.askers)
            .take(expand_spans(posting_starts, posting_counts))
        )
        score_indices += np.repeat(
            flat_indices[rare_indices] // (width + 2), posting_counts
        )
        np.add.at(
            scores.ravel(),
            score_indices,
            np.repeat(weights[rare_indices], posting_counts),
        )
        return scores[:-1]
