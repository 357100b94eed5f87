"""A distributed merge sort for byte strings that exploits longest common prefixes (LCPs).

Tasks sort blocks into runs, partition them at sampled splitters and shuffle each part front-coded: a string is encoded
as the length of its LCP with the previous string plus the remaining suffix. Reducers merge the runs with an LCP-aware
loser tree, which skips prefixes known to be equal and so never compares a byte twice (Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting", 2020). All input strings must be distinct and of equal length.
"""

import itertools
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallydock.llm.arrays import mix64, run_offsets
from tallydock.llm.exchange import (
    CELL_SCHEMA,
    FAN_OUT,
    map_cells_by_shard,
    shards_per_hop,
)
from tallydock.llm.tasks import Columns, blocks, map_partitions, choose_num_partitions

RANGE_STRINGS = 1 << 17
MAX_RANGES = 1 << 15

_SAMPLES_PER_RANGE = 16
_RUN_STRINGS = 1 << 17
_EXHAUSTED = (-1, b"")

# A sorted run of (length of the LCP with the previous string, string) pairs.
Run = Iterator[tuple[int, bytes]]


def common_prefix_length(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the LCP length of two equal-length strings whose first ``start`` bytes are known to match."""
    return (
        len(a)
        - ((int.from_bytes(a[start:]) ^ int.from_bytes(b[start:])).bit_length() + 7)
        // 8
    )


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def sort_block(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix. Return the sorted rows and each row's LCP length with the previous row."""
    strings = strings[np.argsort(_as_strings(strings), kind="stable")]
    lcps = np.zeros(len(strings), np.uint16)
    lcps[1:] = (strings[1:] != strings[:-1]).argmax(axis=1)
    return strings, lcps


def front_encode(strings: np.ndarray, lcps: np.ndarray) -> bytes:
    lcps = np.concatenate([[0], lcps[1:]]).astype("<u2")
    suffixes = strings[np.arange(strings.shape[1], dtype=np.uint16) >= lcps[:, None]]
    return zstandard.compress(
        np.array(strings.shape, "<u4").tobytes() + lcps.tobytes() + suffixes.tobytes(),
        1,
    )


def read_run(cell: bytes) -> Run:
    content = zstandard.decompress(cell)
    count, width = np.frombuffer(content, "<u4", 2).tolist()
    string, end = b"", 8 + 2 * count
    for lcp in np.frombuffer(content, "<u2", count, 8).tolist():
        start, end = end, end + width - lcp
        string = string[:lcp] + content[start:end]
        yield lcp, string


def merge_runs(runs: list[Run]) -> Run:
    """Merge sorted runs with an LCP-aware loser tree.

    Each node stores the losing run and the LCP length of its string with the winner's. A run's next string replays the
    comparisons from its leaf to the root. All LCPs on that path are relative to the last emitted string, so the longer
    LCP wins without reading the strings. Bytes are compared only on a tie, starting after the common prefix.
    """
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, _EXHAUSTED) for run in runs] + [_EXHAUSTED] * (
        n_leaves - len(runs)
    )
    losers: list[tuple[int, bytes, int] | None] = [None] * n_leaves

    def sift_up(
        lcp: int, string: bytes, run_index: int
    ) -> tuple[int, bytes, int] | None:
        node = n_leaves + run_index
        while node := node >> 1:
            stored_loser = losers[node]
            if stored_loser is None:
                losers[node] = lcp, string, run_index
                return None
            if stored_loser[0] > lcp:
                losers[node], (lcp, string, run_index) = (
                    lcp,
                    string,
                    run_index,
                ), stored_loser
            elif stored_loser[0] == lcp >= 0:
                _, other, other_run_index = stored_loser
                pair_lcp = (
                    lcp
                    if string[lcp] != other[lcp]
                    else common_prefix_length(string, other, lcp + 1)
                )
                if other[pair_lcp] < string[pair_lcp]:
                    string, run_index, other, other_run_index = (
                        other,
                        other_run_index,
                        string,
                        run_index,
                    )
                losers[node] = pair_lcp, other, other_run_index
        return lcp, string, run_index

    lcp, string, run_index = [
        sift_up(*head, run_index) for run_index, head in enumerate(heads)
    ][-1]
    while lcp >= 0:
        yield lcp, string
        lcp, string = next(runs[run_index], _EXHAUSTED)
        lcp, string, run_index = sift_up(lcp, string, run_index)


def _coalesce_blocks(matrices: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for matrix in matrices:
        buffer.append(matrix)
        if sum(map(len, buffer)) >= _RUN_STRINGS:
            yield np.vstack(buffer)
            buffer = []
    if buffer:
        yield np.vstack(buffer)


@dataclass(frozen=True)
class SortedRange:
    """One range of the sorted output. ``before`` is the string immediately preceding the range, if any."""

    before: bytes | None
    strings: Run


def merge_sort(
    rows: DataFrame,
    strings_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    count: int,
    read_range: Callable[[SortedRange], Iterable[Columns]],
    schema: str,
    range_strings: int = RANGE_STRINGS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Sort the ``count`` strings that ``strings_of`` extracts from ``rows``, and pass each range to ``read_range``.

    ``rows`` must be materialized. Splitters come from a sample whose size is bounded by ``MAX_RANGES``. With more than
    ``fan_out`` ranges, runs are merged and repartitioned over several hops to limit the number of leaves per loser tree.
    """
    spark = rows.sparkSession
    n_ranges = min(choose_num_partitions(spark, count, range_strings), MAX_RANGES)
    interval = math.ceil(max(count, 1) / (n_ranges * _SAMPLES_PER_RANGE))

    def iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (matrix for block in blocks(batches) for matrix in strings_of(block))

    def sample_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for matrix in iter_matrices(batches):
            tails = np.ascontiguousarray(matrix[:, -16:]).view(np.uint64)
            yield {
                "string": [
                    row.tobytes()
                    for row in matrix[
                        mix64(mix64(tails[:, 0]) + tails[:, 1]) % interval == 0
                    ]
                ]
            }

    samples = (
        sorted(
            map_partitions(rows, sample_strings, "string binary")
            .toArrow()["string"]
            .to_pylist()
        )
        if n_ranges > 1
        else []
    )
    splitters = spark.sparkContext.broadcast(
        samples[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    )
    spans = shards_per_hop(len(splitters.value) + 1, fan_out)

    def emit_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for strings, lcps in map(sort_block, _coalesce_blocks(iter_matrices(batches))):
            bounds = np.array(
                splitters.value[spans[0] - 1 :: spans[0]], f"S{strings.shape[1]}"
            )
            shard_ids = np.searchsorted(bounds, _as_strings(strings))
            offsets = run_offsets(shard_ids)
            parts = [
                front_encode(strings[start:end], lcps[start:end])
                for start, end in itertools.pairwise(offsets)
            ]
            yield {"shard": shard_ids[offsets[:-1]], "cell": parts}

    def make_merge_stage(
        span: int,
    ) -> Callable[[int, Iterator[bytes]], Iterator[Columns]]:
        def merge_and_repartition(_: int, cells: Iterator[bytes]) -> Iterator[Columns]:
            merged = merge_runs([read_run(cell) for cell in cells])
            for shard_id, part in itertools.groupby(
                merged, lambda item: bisect_left(splitters.value, item[1]) // span
            ):
                lcps, strings = zip(*part)
                matrix = np.frombuffer(b"".join(strings), np.uint8).reshape(
                    len(strings), -1
                )
                yield {
                    "shard": [shard_id],
                    "cell": [front_encode(matrix, np.array(lcps))],
                }

        return merge_and_repartition

    def merge_range(range_index: int, cells: Iterator[bytes]) -> Iterable[Columns]:
        predecessor = splitters.value[range_index - 1] if range_index else None
        return read_range(
            SortedRange(predecessor, merge_runs([read_run(cell) for cell in cells]))
        )

    cells = map_partitions(rows, emit_sorted_runs, CELL_SCHEMA)
    for span, next_span in itertools.pairwise(spans):
        cells = map_cells_by_shard(
            cells, make_merge_stage(next_span), CELL_SCHEMA, lanes=span
        )
    return map_cells_by_shard(cells, merge_range, schema)
