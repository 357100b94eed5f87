"""Document fingerprints from prefix polynomial hashes.

After one pass over a text, the hash of any span can be computed in constant time. Hash equality implies span equality
with negligible collision probability, so longest common extensions can be found by binary search. Positions are
zero-based code point offsets. The hashes are not cryptographic and do not resist deliberate collisions.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.corpus import type_of
from tallydock.llm.tasks import Columns, map_blocks

# The three largest primes below 2**31, and the polynomial base used with each.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (1_583_458_089, 950_706_376, 1_226_874_159)

_MODULI = np.array(PRIMES)[:, None]
_COMMON_LENGTH = 1 << 17


@lru_cache(maxsize=2)
def _powers(size: int) -> np.ndarray:
    """Return the first ``size`` powers of each base modulo its prime. ``size`` must be a power of two."""
    powers = np.ones((len(PRIMES), size), np.int64)
    for n_computed in (1 << bit for bit in range(size.bit_length() - 1)):
        multipliers = np.array(
            [pow(base, n_computed, prime) for base, prime in zip(BASES, PRIMES)]
        )[:, None]
        powers[:, n_computed : 2 * n_computed] = (
            powers[:, :n_computed] * multipliers % _MODULI
        )
    return powers


def _longest(limit: int, matches: Callable[[int], bool]) -> int:
    """Binary search for the longest matching length up to ``limit``, assuming all shorter lengths also match."""
    if limit < 1 or not matches(1):
        return 0
    return bisect_left(
        range(1, limit + 1), True, key=lambda length: not matches(length)
    )


class PrefixHashes:
    """Stores a text's prefix sums of ``(code_point + 1) * base**position`` for each prime modulus."""

    def __init__(self, text: str):
        self.length = len(text)
        self._powers = _powers(max(1 << self.length.bit_length(), _COMMON_LENGTH))
        terms = (
            (np.frombuffer(text.encode("utf-32-le"), "<i4") + 1)
            * self._powers[:, : self.length]
            % _MODULI
        )
        self._sums = np.zeros((len(PRIMES), self.length + 1), np.int64)
        np.cumsum(terms, axis=1, out=self._sums[:, 1:])

    def _shifted_hash(self, row: int, start: int, length: int) -> int:
        """Return a span's hash multiplied by ``base**start``, before modular reduction."""
        return self._sums.item(row, start + length) - self._sums.item(row, start)

    def fingerprint(self, start: int = 0, end: int | None = None) -> str:
        """Return the length and position-independent hashes of a span as hex. Defaults to the whole text."""
        start, end, _ = slice(start, end).indices(self.length)
        length = max(end - start, 0)
        hashes = (
            self._shifted_hash(row, start, length) * pow(base, -start, prime) % prime
            for row, (base, prime) in enumerate(zip(BASES, PRIMES))
        )
        return "".join(f"{value:08x}" for value in (length, *hashes))

    def same_span(
        self, start: int, other: "PrefixHashes", other_start: int, length: int
    ) -> bool:
        """Return whether two spans of the same length are equal. Out-of-bounds spans never match."""
        if (
            min(start, other_start, length) < 0
            or start + length > self.length
            or other_start + length > other.length
        ):
            return False
        for row, prime in enumerate(PRIMES):
            aligned_hash = self._shifted_hash(row, start, length) * other._powers.item(
                row, other_start
            )
            if (
                aligned_hash
                - other._shifted_hash(row, other_start, length)
                * self._powers.item(row, start)
            ) % prime:
                return False
        return True

    def common_extension(
        self, start: int, other: "PrefixHashes", other_start: int
    ) -> int:
        """Return the length of the longest common prefix starting at the given positions."""
        limit = min(self.length - start, other.length - other_start)
        return _longest(
            limit, lambda length: self.same_span(start, other, other_start, length)
        )

    def common_ending(self, end: int, other: "PrefixHashes", other_end: int) -> int:
        """Return the length of the longest common suffix ending just before the given positions."""
        return _longest(
            min(end, other_end),
            lambda n: self.same_span(end - n, other, other_end - n, n),
        )

    def likeness(self, other: "PrefixHashes") -> float:
        """Return the fraction of the longer text covered by the common prefix and suffix. Identical texts score 1."""
        overlap = self.common_extension(0, other, 0) + self.common_ending(
            self.length, other, other.length
        )
        min_length, max_length = sorted((self.length, other.length))
        return min(overlap, min_length) / max_length if max_length else 1.0


def _map_rows(
    df: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[str],
    func: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each row's ``inputs`` and return the ``keep`` columns plus the output fields in ``schema``."""
    input_df = df.select(F.struct(*keep), *inputs).toDF(
        "kept", *(f"input_{i}" for i in range(len(inputs)))
    )

    def apply(block: pa.RecordBatch) -> Columns:
        arguments = (column.to_pylist() for column in block.columns[1:])
        return {"kept": block["kept"], "made": list(map(func, *arguments))}

    return map_blocks(
        input_df, apply, f"kept {type_of(input_df, 'kept')}, made struct<{schema}>"
    ).select("kept.*", "made.*")


def fingerprint_texts(
    df: DataFrame,
    *,
    text_column: str = "text",
    compare_with: Sequence[str] = (),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each text's ``n_chars`` and ``fingerprint``.

    Each text column ``x`` in ``compare_with`` adds ``x_fingerprint`` and ``near_x``, its similarity to the text (see
    ``PrefixHashes.likeness``). Null is treated as empty text. Rows are processed independently, other columns are
    ignored, and no shuffle is required.
    """

    def fingerprint_row(*texts: str | None) -> tuple:
        reference, *others = (PrefixHashes(text or "") for text in texts)
        comparisons = (
            value
            for other in others
            for value in (other.fingerprint(), reference.likeness(other))
        )
        return reference.length, reference.fingerprint(), *comparisons

    comparison_fields = (
        f"`{name}_fingerprint` string, `near_{name}` double" for name in compare_with
    )
    schema = ", ".join(["n_chars long, fingerprint string", *comparison_fields])
    return _map_rows(df, keep, [text_column, *compare_with], fingerprint_row, schema)


def compute_common_extensions(
    df: DataFrame,
    left: str,
    right: str,
    positions: str,
    *,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the longest common extension of two texts for each pair in ``positions``.

    ``positions`` is an array of [left start, right start] arrays. Spans match up to the length given by their entry in
    ``extensions``. Null texts and arrays are treated as empty, and a null or out-of-bounds position has extension 0.
    """

    def compute_extensions(
        left_text: str | None, right_text: str | None, pairs: list | None
    ) -> tuple:
        a = PrefixHashes(left_text or "")
        b = PrefixHashes(right_text or "")
        return (
            [
                (
                    0
                    if not pair or None in pair
                    else a.common_extension(pair[0], b, pair[1])
                )
                for pair in pairs or ()
            ],
        )

    return _map_rows(
        df, keep, [left, right, positions], compute_extensions, "extensions array<long>"
    )
