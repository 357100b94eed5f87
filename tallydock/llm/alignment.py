"""Check whether two sequences are within a given edit distance using banded bit-parallel alignment."""

import numpy as np

from tallydock.llm.order_minhash import label_occurrences

_INITIAL_BAND_WIDTH = 128


def banded_edit_distance(longer: list, shorter: list, max_distance: int) -> int:
    """Return the edit distance if it is at most ``max_distance``, and otherwise some value above that limit.

    Uses the column recurrence of Myers (1999), restricted to the band of rows such an alignment can pass through.
    ``vp`` and ``vn`` are the band's positive and negative vertical deltas, and ``cost`` is the value just above it.
    """
    length_diff = len(longer) - len(shorter)
    if length_diff > max_distance or not shorter:
        return length_diff
    margin = (max_distance - length_diff) // 2
    width = length_diff + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_row_bit = 1 << width - 1
    match_masks = {}
    for row, symbol in enumerate(longer):
        first_row, bits = match_masks.get(symbol, (row, 0))
        match_masks[symbol] = first_row, bits | 1 << row - first_row
    vp = band_mask
    vn = 0
    cost = len(shorter)
    top_row = 0
    for column, symbol in enumerate(shorter):
        if column > margin:
            cost += (vp & 1) - (vn & 1)
            vp = vp >> 1 | last_row_bit
            vn = vn >> 1
            top_row = top_row + 1
        first_row, bits = match_masks.get(symbol, (0, 0))
        eq = (
            bits >> top_row - first_row
            if first_row <= top_row
            else bits << min(first_row - top_row, width)
        ) & band_mask
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (d0 & vp) << 1
        vp = (hn | ~(d0 | hp)) & band_mask
        vn = d0 & hp & band_mask
    row_mask = (1 << len(longer) - top_row) - 1
    return cost + (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def _strip_common_prefix(
    longer: np.ndarray, shorter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefix_length = np.append(longer[: len(shorter)] != shorter, True).argmax()
    return longer[prefix_length:], shorter[prefix_length:]


def allowed_edits(length: int, threshold: float) -> int:
    return int((1 - threshold) * length + 1e-9)


def is_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Return whether the edit similarity, ``1 - distance / max(len(a), len(b))``, is at least ``threshold``."""
    shorter, longer = sorted((a, b), key=len)
    max_edits = allowed_edits(len(longer), threshold)
    longer, shorter = _strip_common_prefix(longer, shorter)
    longer, shorter = _strip_common_prefix(longer[::-1], shorter[::-1])
    if len(longer) <= max_edits:
        return True
    n_unmatched = len(longer) - len(
        np.intersect1d(
            label_occurrences(longer), label_occurrences(shorter), assume_unique=True
        )
    )
    if n_unmatched > max_edits:
        return False
    longer, shorter, band_width = (
        longer.tolist(),
        shorter.tolist(),
        len(longer) - len(shorter) + _INITIAL_BAND_WIDTH,
    )
    while banded_edit_distance(longer, shorter, min(band_width, max_edits)) > max_edits:
        if band_width >= max_edits:
            return False
        band_width *= 4
    return True
