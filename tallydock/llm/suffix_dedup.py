"""Exact substring deduplication using a suffix array, keeping only the first occurrence of each passage.

1. Split each text into anchored segments (see ``suffixes``). Segments with a unique anchor cannot contain a
   duplicate and are filtered out.
2. Merge-sort the suffixes at the remaining anchors (see ``string_sort``) into a sparse suffix array with longest
   common prefix (LCP) lengths. A segment equal to its predecessor is a full duplicate.
3. Where different segments share an anchor, sort all their suffixes and mark each window equal to its predecessor as
   a duplicate. This runs within the task, or in a second merge sort if the anchor group is large or crosses ranges.

Duplicates are confirmed by byte comparison, never by hash, and the result is the same as sorting every suffix.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.llm.arrays import (
    from_binary,
    hash_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from tallydock.llm.corpus import join_with_auto_broadcast, with_surrogate_key
from tallydock.llm.exchange import CELL_SCHEMA, SHARD_ENTRIES, Exchange
from tallydock.llm.sieve import find_shared_entries
from tallydock.llm.string_sort import (
    RANGE_STRINGS,
    SortedRange,
    common_prefix_length,
    merge_sort,
    sort_block,
)
from tallydock.llm.suffixes import Windows, decode_origins
from tallydock.llm.tasks import Columns, map_blocks, choose_num_partitions
from tallydock.sources.scratch import Store, scratch, stored

MIN_REPEAT_BYTES = 100

_SCAN_RESULT_SCHEMA = "key long, start long, end long, segment binary"
_LOCAL_SORT_BYTES = 16 << 20
_OUTPUT_BATCH_SIZE = 1 << 16


def _to_byte_matrix(strings: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(strings), np.uint8).reshape(len(strings), -1)


def _segments_per_batch(windows: Windows) -> int:
    """Return the number of segments a task expands into windows per batch."""
    return max(_LOCAL_SORT_BYTES // (windows.size * windows.most_lead), 2)


def _anchor_entries(windows: Windows, block: pa.RecordBatch) -> list[np.ndarray]:
    content, offsets = from_binary(block["text"])
    doc_indices, starts, anchors, ends = windows.segments(content, offsets)
    hashes = hash_spans(content, anchors, np.full(len(anchors), windows.anchor_bytes))
    return [
        hashes,
        block["key"].to_numpy()[doc_indices],
        starts - offsets[doc_indices],
        anchors - starts,
        ends - starts,
    ]


def _group_segments_by_document(_: int, entries: np.ndarray) -> Columns:
    keys, starts, anchor_offsets, lengths = entries[:, np.lexsort(entries[1::-1])]
    boundaries = run_offsets(keys)
    packed = starts << 32 | anchor_offsets << 16 | lengths
    return {
        "key": keys[boundaries[:-1]],
        "segments": pa.LargeListArray.from_arrays(boundaries, packed),
    }


def _candidate_strings(windows: Windows, block: pa.RecordBatch) -> Iterator[np.ndarray]:
    content, offsets = from_binary(block["text"])
    packed = block["segments"].flatten().to_numpy()
    doc_indices = offsets_to_row_indices(
        lengths_to_offsets(block["segments"].value_lengths().to_numpy())
    )
    starts = offsets[doc_indices] + (packed >> 32)
    segments = np.array(
        [
            doc_indices,
            starts,
            starts + (packed >> 16 & 0xFFFF),
            starts + (packed & 0xFFFF),
        ]
    )
    return windows.segment_strings(content, offsets, block["key"].to_numpy(), segments)


def _find_candidate_documents(
    texts_df: DataFrame, windows: Windows, store: Store
) -> DataFrame:
    """Return the documents that contain non-unique anchors, along with those anchors' segments."""
    expected_entries = (
        2
        * (texts_df.select(F.sum(F.octet_length("text"))).collect()[0][0] or 0)
        // windows.most_lead
    )
    exchange = Exchange(
        choose_num_partitions(texts_df.sparkSession, expected_entries, SHARD_ENTRIES)
    )
    shared_df = find_shared_entries(
        texts_df,
        partial(_anchor_entries, windows),
        fields=4,
        owner_fields=2,
        expected=expected_entries,
        report=lambda entries: exchange.send(
            entries[1:], exchange.shard_of(mix64(entries[1]))
        ),
        schema=CELL_SCHEMA,
    )
    segments_df = store(
        exchange.gather(
            shared_df, 4, _group_segments_by_document, "key long, segments array<long>"
        )
    )
    # Never broadcast the segments: their size grows with the amount of duplicated text.
    return store(
        join_with_auto_broadcast(texts_df, segments_df.select("key"), "semi").join(
            segments_df.hint("merge"), "key"
        )
    )


def _window_spans(windows: Windows, duplicates: np.ndarray) -> Columns:
    """Return the spans of duplicate windows, merging consecutive windows."""
    keys, starts = decode_origins(duplicates)
    order = np.lexsort((starts, keys))
    keys, starts = keys[order], starts[order]
    boundaries = np.union1d(
        run_offsets(keys), run_offsets(starts - np.arange(len(starts)))
    )
    return {
        "key": keys[boundaries[:-1]],
        "start": starts[boundaries[:-1]],
        "end": starts[boundaries[1:] - 1] + windows.size,
    }


class _SegmentScan:
    """Scans one range of the sparse suffix array for duplicates, buffering a bounded number of strings."""

    def __init__(self, windows: Windows):
        self._windows = windows
        self._limit = _segments_per_batch(windows)
        self._copies = []
        self._contested = []
        self._deferred = []

    def _report(self) -> Iterator[Columns]:
        windows = self._windows
        if self._copies:
            strings = _to_byte_matrix(self._copies)
            keys, starts = decode_origins(strings)
            yield {
                "key": keys,
                "start": starts,
                "end": starts + windows.parts_of(strings).sum(axis=0),
            }
        if self._contested:
            strings, lcp = sort_block(
                windows.window_strings(_to_byte_matrix(self._contested))
            )
            yield _window_spans(windows, strings[lcp >= windows.size])
        yield {"segment": self._deferred}
        self._copies, self._contested, self._deferred = [], [], []

    def __call__(self, suffixes: SortedRange) -> Iterator[Columns]:
        segment_bytes = self._windows.segment_bytes
        anchor_bytes = self._windows.anchor_bytes
        group, has_group_start = [], False
        for lcp, string in _iter_range_strings(suffixes):
            if lcp >= segment_bytes:
                self._copies.append(string)
            elif lcp >= anchor_bytes and len(group) < self._limit:
                group.append(string)
            else:
                if lcp >= anchor_bytes or not has_group_start:
                    self._deferred += group
                elif len(group) > 1:
                    self._contested += group
                group = [string]
                has_group_start = lcp < anchor_bytes
            if (
                len(self._contested) >= self._limit
                or len(self._copies) + len(self._deferred) >= _OUTPUT_BATCH_SIZE
            ):
                yield from self._report()
        self._deferred += group
        yield from self._report()


def _iter_range_strings(suffixes: SortedRange) -> Iterator[tuple[int, bytes]]:
    """Iterate over (LCP, string) pairs, computing the first LCP against the previous range's last string."""
    _, first = next(suffixes.strings)
    return itertools.chain(
        [
            (
                common_prefix_length(suffixes.before, first) if suffixes.before else 0,
                first,
            )
        ],
        suffixes.strings,
    )


def _expand_deferred_segments(
    windows: Windows, block: pa.RecordBatch
) -> Iterator[np.ndarray]:
    for segments in itertools.batched(
        block["segment"].to_pylist(), _segments_per_batch(windows)
    ):
        yield windows.window_strings(_to_byte_matrix(segments))


def _scan_windows(windows: Windows, suffixes: SortedRange) -> Iterator[Columns]:
    duplicates = (
        string for lcp, string in _iter_range_strings(suffixes) if lcp >= windows.size
    )
    for strings in itertools.batched(duplicates, _OUTPUT_BATCH_SIZE):
        yield _window_spans(windows, _to_byte_matrix(strings))


def _merge_overlapping_spans(block: pa.RecordBatch) -> Columns:
    """Merge adjacent or overlapping spans per document. Spans must be sorted, with start and end packed in a long."""
    packed = block["packed"].flatten().to_numpy()
    offsets = lengths_to_offsets(block["packed"].value_lengths().to_numpy())
    shifts = offsets_to_row_indices(offsets) << 32
    starts = packed >> 32
    max_ends = np.maximum.accumulate(shifts + (packed & 0xFFFFFFFF))
    boundaries = np.flatnonzero(
        np.concatenate([[True], (shifts + starts)[1:] > max_ends[:-1], [True]])
    )
    spans = pa.StructArray.from_arrays(
        [starts[boundaries[:-1]], (max_ends - shifts)[boundaries[1:] - 1]],
        ["start", "end"],
    )
    return {
        "key": block["key"],
        "spans": pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, offsets), spans
        ),
    }


def _with_repeated_spans(
    corpus_df: DataFrame, min_bytes: int, range_strings: int
) -> DataFrame:
    """Add the columns ``spans`` (duplicate byte ranges) and ``pieces`` (the bytes outside those ranges)."""
    windows = Windows(min_bytes)
    with scratch(corpus_df.sparkSession) as store:
        candidates_df = _find_candidate_documents(
            corpus_df.select("key", "text"), windows, store
        )
        num_strings = (
            candidates_df.select(F.sum(F.size("segments"))).collect()[0][0] or 0
        )
        sort = partial(
            merge_sort, schema=_SCAN_RESULT_SCHEMA, range_strings=range_strings
        )
        segment_scan_df = store(
            sort(
                candidates_df,
                partial(_candidate_strings, windows),
                num_strings,
                _SegmentScan(windows),
            )
        )
        deferred_df = store(
            segment_scan_df.where("segment IS NOT NULL")
            .select("segment")
            .repartition("segment")
        )
        num_strings = deferred_df.count() * (windows.most_lead + 1)
        window_scan_df = sort(
            deferred_df,
            partial(_expand_deferred_segments, windows),
            num_strings,
            partial(_scan_windows, windows),
        )
        packed = F.sort_array(
            F.collect_list(F.shiftleft("start", 32) + F.col("end"))
        ).alias("packed")
        grouped_df = (
            segment_scan_df.union(window_scan_df)
            .where("key IS NOT NULL")
            .groupBy("key")
            .agg(packed)
        )
        spans_df = stored(
            map_blocks(
                grouped_df,
                _merge_overlapping_spans,
                "key long, spans array<struct<start: int, end: int>>",
            )
        )
    annotated_df = join_with_auto_broadcast(corpus_df, spans_df, "left").withColumns(
        {
            "spans": F.coalesce("spans", F.array()),
            "content": F.col("text").cast("binary"),
        }
    )
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.length("content")))
    pieces = F.zip_with(
        starts, ends, lambda start, end: F.substring("content", start + 1, end - start)
    )
    return annotated_df.withColumn("pieces", pieces)


def find_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    range_strings: int = RANGE_STRINGS,
) -> DataFrame:
    """Return each row's id, ``n_bytes``, maximal duplicate UTF-8 byte ``spans`` and remaining bytes (``kept``).

    A byte is a duplicate if it lies in a substring of ``min_bytes`` that also occurs earlier: in a document with a
    smaller id, or at a lower offset in the same document. Matches never cross documents. Null text is treated as
    empty, null ids sort last, and ties on id are broken by text, so one of two identical rows counts as the duplicate.
    Other columns are ignored. ``range_strings`` controls the size of the sort tasks and does not affect the result.
    """
    annotated_df = _with_repeated_spans(
        with_surrogate_key(documents, id_column, text_column), min_bytes, range_strings
    )
    retained_bytes = F.array_join(F.col("pieces").cast("array<string>"), "").cast(
        "binary"
    )
    n_bytes = F.octet_length("text").cast("long")
    return annotated_df.select(
        F.col("id").alias(id_column),
        n_bytes.alias("n_bytes"),
        "spans",
        retained_bytes.alias("kept"),
    )


def remove_repeats(
    documents: DataFrame,
    *,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, including any partially covered characters.

    Rows whose entire text is removed are dropped. Rows without duplicates, including null and empty texts, are
    unchanged, as are all other columns.
    """
    annotated_df = _with_repeated_spans(
        with_surrogate_key(documents, id_column, text_column), min_bytes, RANGE_STRINGS
    )
    # Matches leading continuation bytes or a truncated final UTF-8 sequence, decoded as one character per byte.
    partial_char_pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"

    def trim_partial_chars(piece):
        trimmed = F.encode(
            F.regexp_replace(F.decode(piece, "ISO-8859-1"), partial_char_pattern, ""),
            "ISO-8859-1",
        )
        return F.coalesce(
            F.try_validate_utf8(piece.cast("string")), trimmed.cast("string")
        )

    deduplicated_text = F.array_join(F.transform("pieces", trim_partial_chars), "")
    is_full_duplicate = F.exists(
        "spans", lambda span: span["end"] - span["start"] == F.octet_length("text")
    )
    text = F.when(F.size("spans") > 0, deduplicated_text).otherwise(
        F.col("row")[text_column]
    )
    output_columns = (
        text if name.lower() == text_column.lower() else F.col("row")[name]
        for name in documents.columns
    )
    return (
        annotated_df.where(~is_full_duplicate)
        .select(*output_columns)
        .toDF(*documents.columns)
    )
