"""Order MinHash sketches (Marçais, DeBlasio, Pandey and Kingsford, 2019).

A sketch contains the few lowest-ranked shingles of a text under a permutation, in their original order. Each shingle is
labelled with its occurrence index. Unlike plain MinHash, a sketch is therefore sensitive to reordered or repeated
passages, as edit similarity is.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

from tallydock.llm.arrays import (
    GOLDEN_GAMMA,
    extend_hashes,
    mix64,
    lengths_to_offsets,
    run_offsets,
    hash_words,
)

_RANK_BATCH_SIZE = 1 << 22


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Combine each shingle hash with its occurrence index so that duplicates become distinct."""
    offsets = run_offsets(np.sort(shingles))
    if len(offsets) > len(shingles):
        return shingles
    occurrence = np.empty(len(shingles), np.uint64)
    occurrence[np.argsort(shingles, kind="stable")] = np.arange(
        len(shingles)
    ) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.where(
        occurrence > 0, mix64(shingles + occurrence * GOLDEN_GAMMA), shingles
    )


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``sketches`` sketches per text, with ``minima`` shingles per sketch and ``words`` words per shingle.

    Two texts with edit similarity 0.8 share two thirds of their shingles in the worst case. With the defaults, the
    probability that they have no matching sketch is about 1 in 75,000.
    """

    words: int = 5
    minima: int = 3
    sketches: int = 32
    seed: int = 0

    @cached_property
    def _permutations(self) -> np.ndarray:
        """The XOR mask and odd multiplier that define each sketch's permutation."""
        params = mix64(
            mix64(np.array([self.seed]))
            + np.arange(1, 2 * self.sketches + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        return (params | 1).astype(np.uint32).reshape(2, self.sketches, 1)

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return each text's shingle hashes in order. Texts shorter than one shingle are padded to a single shingle."""
        hashes, offsets = hash_words(texts)
        padding = np.maximum(self.words - np.diff(offsets), 0)
        hashes = np.insert(hashes, np.repeat(offsets[1:], padding), 0)
        offsets += lengths_to_offsets(padding)
        n_windows = len(hashes) - self.words + 1
        shingles = reduce(
            extend_hashes,
            (hashes[i : i + n_windows] for i in range(self.words)),
            GOLDEN_GAMMA,
        )
        return (
            shingles[start : end - self.words + 1]
            for start, end in itertools.pairwise(offsets)
        )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per sketch. Sketches from different permutations never share a hash."""
        hashes, (masks, multipliers) = (label_occurrences(shingles) >> 32).astype(
            np.uint32
        ), self._permutations
        min_indices = np.empty((self.minima, self.sketches), int)
        batch_size = max(_RANK_BATCH_SIZE // len(hashes), 1)
        for start in range(0, self.sketches, batch_size):
            ranks = hashes ^ masks[start : start + batch_size]
            ranks *= multipliers[start : start + batch_size]
            for indices in min_indices[:, start : start + batch_size]:
                indices[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(indices)), indices] = 0xFFFFFFFF
        min_indices.sort(axis=0)
        return reduce(
            extend_hashes, shingles[min_indices], multipliers[:, 0].astype(np.uint64)
        )
