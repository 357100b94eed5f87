"""Corpus word counts and the unigram baseline that a language model should outperform.

A text is tokenized into words with A-Z lowercased, followed by one end token. Words are identified by a 62-bit hash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import factorize, lengths_to_offsets, hash_words
from tallydock.llm.tasks import Columns, map_blocks
from tallydock.sources.scratch import Store, stored

WORD_COUNT_SCHEMA = "word long, count long"
MAX_FREQUENT_WORDS = 1 << 20

# A token id is the start-of-text marker, a frequent word's 1-based rank, or another word's hash with the flag bit set.
START = 0
_HASHED_WORD_FLAG = 1 << 62
_END = _HASHED_WORD_FLAG


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts)
    return np.insert(
        (hashes >> 2).view(np.int64) | _HASHED_WORD_FLAG, offsets[1:], _END
    ), offsets + np.arange(len(offsets))


def _count_block_words(block: pa.RecordBatch) -> Columns:
    words, _ = _words(block["text"])
    codes, unique_indices = factorize(words)
    return {"word": words[unique_indices], "count": np.bincount(codes)}


def count_words(texts: DataFrame, folder: str) -> DataFrame:
    """Count the occurrences of each word in the ``text`` column and materialize the result in ``folder``."""
    return stored(
        map_blocks(texts, _count_block_words, WORD_COUNT_SCHEMA)
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        folder,
    )


@dataclass(frozen=True)
class Vocabulary:
    """A DataFrame of all word ``counts``, plus a bounded broadcast of the most frequent words for assigning compact ids."""

    counts: DataFrame
    frequent: Broadcast
    n_tokens: int
    n_words: int

    @classmethod
    def of(
        cls, counts: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
    ) -> "Vocabulary":
        # Safe to collect: N tokens have at most sqrt(2N) distinct counts.
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*").alias("words"))
            .toArrow()
            .sort_by([("count", "descending")])
        )
        freqs, words_per_freq = (column.to_numpy() for column in histogram.columns)
        cutoff = freqs[words_per_freq.cumsum() > max_frequent_words].max(initial=0)
        top_words = counts.where(F.col("count") > int(cutoff)).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        frequent = pd.Series(
            top_words["count"].to_numpy(), top_words["word"].to_numpy()
        )
        return cls(
            counts,
            counts.sparkSession.sparkContext.broadcast(frequent),
            int(freqs @ words_per_freq),
            int(words_per_freq.sum()),
        )

    def ids_of(self, words: np.ndarray) -> np.ndarray:
        ranks = self.frequent.value.index.get_indexer(words)
        return np.where(ranks < 0, words, ranks + 1)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return an id matrix with one column for the n-gram ending at each token, and the offsets of the texts."""
        words, offsets = _words(texts)
        ngram_ids = np.empty((order, len(words)), np.int64)
        ngram_ids[-1] = self.ids_of(words)
        for row in reversed(range(order - 1)):
            ngram_ids[row, 1:] = ngram_ids[row + 1, :-1]
            ngram_ids[row, offsets[:-1]] = START
        return ngram_ids, offsets

    def baseline(self, documents: DataFrame, store: Store) -> DataFrame:
        """Return ``n_tokens``, in-vocabulary ``n_known`` and the add-half smoothed unigram log10 probability per document key."""

        def score_frequent_words(block: pa.RecordBatch) -> Columns:
            words, offsets = _words(block["text"])
            ranks = frequent.value.index.get_indexer(words)
            is_rare, starts = ranks < 0, offsets[:-1]
            log_counts = np.zeros(len(words))
            log_counts[~is_rare] = np.log10(
                frequent.value.to_numpy()[ranks[~is_rare]] + 0.5
            )
            return {
                "key": block["key"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(~is_rare, starts, dtype=np.int64),
                "log_counts": np.add.reduceat(log_counts, starts),
                "rare": pa.LargeListArray.from_arrays(
                    lengths_to_offsets(is_rare)[offsets], words[is_rare]
                ),
            }

        frequent = self.frequent
        schema = (
            "key long, n_tokens long, n_known long, log_counts double, rare array<long>"
        )
        partial_scores = store(
            map_blocks(documents.select("key", "text"), score_frequent_words, schema)
        )
        rare_words = partial_scores.select("key", F.explode("rare").alias("word")).join(
            self.counts, "word", "left"
        )
        rare_scores = rare_words.selectExpr(
            "key", "0L", "IF(count IS NULL, 0L, 1L)", "log10(coalesce(count, 0) + 0.5D)"
        )
        log_total = math.log10(self.n_tokens + 0.5 * (self.n_words + 1))
        return (
            partial_scores.drop("rare")
            .union(rare_scores)
            .groupBy("key")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("log_counts") - F.sum("n_tokens") * log_total).alias(
                    "base_score"
                ),
            )
        )

    def __getstate__(self) -> dict:
        """Exclude the ``counts`` DataFrame when pickling for executors."""
        return self.__dict__ | {"counts": None}
