"""Vectorized NumPy helpers for processing batches of text.

A ragged array is a flat array of values together with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.view(np.uint64)
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one 64-bit value to each sequence."""
    return mix64(hashes + values.view(np.uint64))


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as integers in order of first appearance. Return the codes and a representative index per code."""
    codes, uniques = pd.factorize(values)
    representative_indices = np.empty(len(uniques), np.int64)
    representative_indices[codes] = np.arange(len(values))
    return codes, representative_indices


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary column to a ragged array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_distinct_chunks(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
):
    """Split texts after the bytes marked in ``split_after`` and deduplicate the chunks so each is processed once.

    Return the distinct chunks, and the texts as a ragged array of chunk indices.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = sliding_uint64(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra_blocks)
        byte_offsets = 8 * expand_spans(np.ones_like(n_extra_blocks), n_extra_blocks)
        blocks = (
            windows[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split each text on whitespace and return a ragged array of 64-bit word hashes."""
    data, offsets = from_binary(texts)
    data = np.insert(data, offsets, 32)
    data |= (data - np.uint8(65) < 26).view(np.uint8) * np.uint8(32)
    space_mask = is_space(data)
    boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )
