"""Banded alignment of two sequences of hashes."""

from collections import defaultdict

import numpy as np

COLUMNS_PER_BLOCK = 4096
ROUNDING_TOLERANCE = 1e-9


def are_similar(first: np.ndarray, second: np.ndarray, min_similarity: float) -> bool:
    """Return whether ``1 - edit distance / longer length`` is at least ``min_similarity``."""
    longer, shorter = sorted((first, second), key=len, reverse=True)
    max_edits = int((1 - min_similarity + ROUNDING_TOLERANCE) * len(longer))
    sorted_shorter = np.sort(shorter)
    unmatched = (
        sorted_shorter.take(np.searchsorted(sorted_shorter, longer), mode="clip")
        != longer
    )
    if np.count_nonzero(unmatched) > max_edits:
        return False
    return banded_edit_distance(longer, shorter, max_edits) <= max_edits


def banded_edit_distance(
    longer: np.ndarray, shorter: np.ndarray, max_edits: int
) -> int:
    """Return the edit distance if it is at most ``max_edits``, or else a value above that limit.

    Only diagonals reachable within ``max_edits`` are computed. Each column of the band is encoded
    as bit vectors of deltas between adjacent cells (Hyyrö, "A bit-vector algorithm for computing
    Levenshtein and Damerau edit distances"), and the distance is tracked along the diagonal that
    ends in the final cell.
    """
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return distance
    margin = (max_edits - distance) // 2
    band_width = distance + 2 * margin + 1
    band_mask = (1 << band_width) - 1
    final_diag_bit = 1 << (margin + distance)
    vert_neg = (1 << margin) - 1
    vert_pos = band_mask ^ vert_neg
    for start in range(0, len(shorter), COLUMNS_PER_BLOCK):
        columns = shorter[start : start + COLUMNS_PER_BLOCK].tolist()
        masks = _match_masks(
            longer, set(columns), start - margin, len(columns) + band_width
        )
        for offset, symbol in enumerate(columns):
            eq = (masks[symbol] >> offset) & band_mask
            diag_zero = (
                (((eq & vert_pos) + vert_pos) ^ vert_pos) | eq | vert_neg
            ) & band_mask
            if not diag_zero & final_diag_bit:
                distance += 1
                if distance > max_edits:
                    return distance
            horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
            vert_pos = (diag_zero & vert_pos) | (
                band_mask ^ ((diag_zero >> 1) | horiz_pos)
            )
            vert_neg = (diag_zero >> 1) & horiz_pos
    return distance


def _match_masks(
    rows: np.ndarray, symbols: set[int], start: int, n_rows: int
) -> dict[int, int]:
    """Build a bitmask per symbol, with bit ``i`` set if row ``start + i`` holds that symbol."""
    masks = defaultdict(int)
    for bit, symbol in enumerate(
        rows[max(start, 0) : start + n_rows].tolist(), max(-start, 0)
    ):
        if symbol in symbols:
            masks[symbol] |= 1 << bit
    return masks
