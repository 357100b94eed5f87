"""Partitioning and per-partition lookups for the n-gram tables of a Katz model.

N-grams are partitioned by context, so each partition can normalize its probabilities locally. The exception is a
bounded list of salted contexts (``spread``) that are too frequent for a single task. Their n-grams are distributed
across all partitions, and their global totals are stored in the table metadata.
"""

from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tallydock.llm.arrays import GOLDEN_GAMMA, extend_hashes
from tallydock.llm.exchange import Exchange, decompress_entries
from tallydock.llm.tasks import locate

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram in a matrix with one n-gram per column. Also supports the empty context."""
    return reduce(extend_hashes, ngrams, np.full(ngrams.shape[1], GOLDEN_GAMMA))


def good_turing_discounts(count_of_counts: dict[int, int]) -> list[float]:
    """Compute discount factors for counts 0 to ``MAX_DISCOUNTED_COUNT + 1`` from the number of n-grams per count.

    Follows Katz (1987). A factor that is undefined or outside (0, 1] falls back to 1.
    """
    frequencies = np.array(
        [count_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)],
        float,
    )
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (MAX_DISCOUNTED_COUNT + 1) * frequencies[-1] / frequencies[1]
        factors = (
            (counts + 1) * frequencies[counts + 1] / (counts * frequencies[counts])
            - correction
        ) / (1 - correction)
    return [1.0, *np.where((factors > 0) & (factors <= 1), factors, 1.0).tolist(), 1.0]


@dataclass(frozen=True)
class NgramTable:
    """Metadata for the stored n-grams of one order. Each ``spread_*`` list has one total per context in ``spread``."""

    order: int
    folder: str
    partitions: int
    spread: list[int]
    discounts: list[float] = field(default_factory=list)
    spread_seen: list[float] = field(default_factory=list)
    spread_freed: list[float] = field(default_factory=list)
    spread_covered: list[float] = field(default_factory=list)

    @property
    def exchange(self) -> Exchange:
        return Exchange(self.partitions)

    @cached_property
    def spread_index(self) -> pd.Index:
        return pd.Index(np.array(self.spread, np.int64).view(np.uint64))

    def partition_of(self, ngrams: np.ndarray) -> np.ndarray:
        partition_keys = hash_ngrams(ngrams[:-1])
        salted_indices = np.flatnonzero(
            self.spread_index.get_indexer(partition_keys) >= 0
        )
        partition_keys[salted_indices] = extend_hashes(
            partition_keys[salted_indices], ngrams[-1, salted_indices]
        )
        return self.exchange.shard_of(partition_keys)

    def read(self, name: str, partition_id: int) -> bytes:
        filesystem, path = locate(f"{self.folder}/{name}/partition={partition_id}")
        return pq.read_table(
            path, filesystem=filesystem, columns=[name], use_threads=False
        )[name][0].as_py()


class NgramPartition:
    """A single partition of an n-gram table, loaded inside a task."""

    def __init__(self, table: NgramTable, number: int):
        self._table, self._number = table, number
        entries = decompress_entries(table.read("counts", number))
        entries[0] = entries[0].cumsum()
        self.grams, counts = entries[:-1], entries[-1]
        self._context_hashes = hash_ngrams(self.grams[:-1])
        self.context_of, self._contexts = pd.factorize(self._context_hashes)
        self.spread_number = table.spread_index.get_indexer(self._contexts)
        discounted_counts = (
            counts
            * np.array(table.discounts)[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )
        context_counts = self._completed(self.per_context(counts), table.spread_seen)
        reserved_counts = self._completed(
            self.per_context(counts - discounted_counts), table.spread_freed
        )
        # If discounting reserves no mass for a context, add a pseudocount for unseen words to avoid zero probabilities.
        context_counts = context_counts + (reserved_counts == 0)
        reserved_counts = reserved_counts + (reserved_counts == 0)
        self._probabilities = discounted_counts / context_counts[self.context_of]
        self._left_over = reserved_counts / context_counts

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context_of, values, len(self._contexts)).astype(float)

    def _completed(
        self, local_sums: np.ndarray, salted_totals: list[float]
    ) -> np.ndarray:
        """Return global totals for this partition's contexts, followed by the totals for all salted contexts."""
        totals = np.concatenate([local_sums, salted_totals])
        salted_indices = np.flatnonzero(self.spread_number >= 0)
        totals[salted_indices] = totals[
            len(local_sums) + self.spread_number[salted_indices]
        ]
        return totals

    @cached_property
    def _gram_index(self) -> pd.Index:
        return pd.Index(extend_hashes(self._context_hashes, self.grams[-1]))

    @cached_property
    def _weights(self) -> pd.Series:
        """Backoff weight per context: its leftover mass divided by the lower-order mass of its unseen words."""
        covered_mass = self._completed(
            np.frombuffer(self._table.read("covered", self._number)),
            self._table.spread_covered,
        )
        weights = pd.Series(
            self._left_over / (1 - covered_mass),
            np.concatenate([self._contexts, self._table.spread_index]),
        )
        return weights[
            np.concatenate(
                [self.spread_number < 0, np.ones(len(self._table.spread), bool)]
            )
        ]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the discounted probability of each n-gram's last word given its context, or zero if unseen."""
        indices = self._gram_index.get_indexer(hash_ngrams(ngrams))
        return pd.api.extensions.take(
            self._probabilities, indices, allow_fill=True, fill_value=0.0
        )

    def backoff_weights(self, contexts: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each context, defaulting to 1 for unseen contexts."""
        return self._weights.reindex(hash_ngrams(contexts), fill_value=1.0).to_numpy()
