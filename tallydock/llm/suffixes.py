"""Select the suffixes that must be sorted to find every duplicate window, and encode them as byte strings.

Each window has an *anchor* (minimizer): the position within it with the lowest hash. Equal windows have the same
anchor offset, and adjacent windows usually share an anchor. A *segment* is the text covered by one anchor's windows.
Sorting one suffix per anchor therefore groups all equal windows, at a thirtieth of the cost of sorting every suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallydock.llm.arrays import GOLDEN_GAMMA, sliding_uint64, expand_spans

MIN_WINDOW, MAX_WINDOW = 20, 10_000

# Each string ends with its origin (document key and start offset), encoded so that byte order matches numeric order.
_ORIGIN_DTYPE = np.dtype([("key", ">u8"), ("start", ">u4")])
_SIGN_BIT = np.uint64(1 << 63)
_MATRIX_BYTES = 8 << 20


def _encode_origins(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    origins = np.empty(len(keys), _ORIGIN_DTYPE)
    origins["key"], origins["start"] = keys.view(np.uint64) ^ _SIGN_BIT, starts
    return origins.view(np.uint8).reshape(-1, _ORIGIN_DTYPE.itemsize)


def decode_origins(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the document key and start offset of each segment or window string."""
    origins = np.ascontiguousarray(strings[:, -_ORIGIN_DTYPE.itemsize :]).view(
        _ORIGIN_DTYPE
    )[:, 0]
    return (origins["key"] ^ _SIGN_BIT).view(np.int64), origins["start"].astype(
        np.int64
    )


def _padded_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    in_span = np.arange(width, dtype=np.int16) < lengths.astype(np.int16)[:, None]
    return sliding_window_view(content, width)[starts] * in_span


@dataclass(frozen=True)
class Windows:
    """Segmentation and encoding for sliding windows of ``size`` bytes.

    A segment is encoded as its suffix (from the anchor to its end), suffix length, prefix length, prefix (the text
    before the anchor) and origin. After sorting, equal segments are therefore adjacent, earliest first, and all
    segments with the same anchor are contiguous.
    """

    size: int

    def __post_init__(self):
        if not MIN_WINDOW <= self.size <= MAX_WINDOW:
            raise ValueError(f"windows must have {MIN_WINDOW} to {MAX_WINDOW} bytes")

    @property
    def anchor_bytes(self) -> int:
        return 2 * self.size // 5

    @property
    def most_lead(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.size - self.anchor_bytes

    @property
    def segment_bytes(self) -> int:
        """The length of an encoded segment, excluding its origin."""
        return self.size + 4 + self.most_lead

    def _anchors(self, content: np.ndarray) -> np.ndarray:
        """Return the anchor of the window at each position, choosing the leftmost on ties."""
        byte_ngrams = sliding_uint64(np.pad(content, (0, self.size)))
        num_candidates = self.most_lead + 1
        anchors = np.empty(len(content), np.int32)
        step = (1 << 16) - self.most_lead
        for start in range(0, len(content), step):
            hashes = (
                byte_ngrams[start : min(start + step, len(content)) + self.most_lead]
                * GOLDEN_GAMMA
            )
            rolling_min = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
                len(hashes), dtype=np.uint32
            )
            width = 1
            while shift := min(width, num_candidates - width):
                rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
                width = width + shift
            anchors[start : start + step] = (rolling_min & 0xFFFF) + start
        return anchors

    def segments(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the document index, start, anchor and end of each segment in a ragged array of texts."""
        anchors = self._anchors(content)
        start_limits = np.maximum(offsets[1:] - self.size + 1, offsets[:-1])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[offsets] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid = np.flatnonzero(boundaries[:-1] < start_limits[doc_indices])
        return (
            doc_indices[valid],
            boundaries[valid],
            anchors[boundaries[valid]].astype(np.int64),
            boundaries[valid + 1] + self.size - 1,
        )

    def segment_strings(
        self,
        content: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        segments: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Encode segments (rows of document index, start, anchor and end) as byte matrices of bounded size."""
        content = np.pad(content, (0, self.size))
        batch_size = _MATRIX_BYTES // self.segment_bytes
        for batch_start in range(0, segments.shape[1], batch_size):
            doc_indices, starts, anchors, ends = segments[
                :, batch_start : batch_start + batch_size
            ]
            yield np.hstack(
                [
                    _padded_spans(content, anchors, ends - anchors, self.size),
                    np.stack([ends - anchors, anchors - starts], axis=1)
                    .astype(">u2")
                    .view(np.uint8),
                    _padded_spans(content, starts, anchors - starts, self.most_lead),
                    _encode_origins(keys[doc_indices], starts - offsets[doc_indices]),
                ]
            )

    def parts_of(self, strings: np.ndarray) -> np.ndarray:
        """Return the suffix and prefix lengths of each encoded segment, in bytes."""
        return (
            np.ascontiguousarray(strings[:, self.size : self.size + 4])
            .view(">u2")
            .astype(np.int64)
            .T
        )

    def window_strings(self, strings: np.ndarray) -> np.ndarray:
        """Expand encoded segments into all their windows, each followed by its origin."""
        (suffix_lengths, prefix_lengths), (keys, starts) = self.parts_of(
            strings
        ), decode_origins(strings)
        texts = np.pad(
            strings[:, self.size + 4 : self.segment_bytes], ((0, 0), (0, self.size))
        )
        windows = sliding_window_view(texts, self.size, axis=1, writeable=True)
        windows[np.arange(len(strings)), prefix_lengths] = strings[:, : self.size]
        counts = prefix_lengths + suffix_lengths - self.size + 1
        segment_indices = np.repeat(np.arange(len(strings)), counts)
        offsets = expand_spans(np.zeros_like(counts), counts)
        return np.hstack(
            [
                windows[segment_indices, offsets],
                _encode_origins(
                    keys[segment_indices], starts[segment_indices] + offsets
                ),
            ]
        )
