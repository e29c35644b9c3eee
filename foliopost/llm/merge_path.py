"""Merge two tokenizations of the same bytes in independent, equal-sized segments. Intended to run on executors.

Merging the two lists of token end offsets traces a monotonic path through the grid of all token pairs. A binary search
finds where this path crosses a diagonal without traversing it (Odeh et al., "Merge path: parallel merging made simple",
2012). Evenly spaced diagonals therefore partition it into segments with the same number of steps, regardless of skew in
text and token lengths. Each step is vectorized across all segments.
"""

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 64


class Overlaps(NamedTuple):
    """Token pairs that share at least one byte, in order: their indices ``a`` and ``b`` and their ``group``."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray


def split_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, return how many of the first d merged end offsets come from A. On ties, A comes first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_merged = a_ends[middle] <= b_ends[diagonals[active] - middle - 1]
        low[active[is_merged]], high[active[~is_merged]] = (
            middle[is_merged] + 1,
            middle[~is_merged],
        )
    return low


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = PIECE_STEPS
) -> Overlaps:
    """Find overlapping tokens, given two strictly increasing arrays of end offsets with the same last value.

    A group ends at every token boundary that both arrays share.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_steps)
    a = split_diagonals(a_ends, b_ends, diagonals)
    b = diagonals - a
    # Token n spans bounds n to n + 1. The last segment is padded with empty tokens, which overlap nothing.
    a_bounds, b_bounds = (
        np.pad(np.append(0, ends), (0, segment_steps), "edge")
        for ends in (a_ends, b_ends)
    )
    prev_end = np.maximum(a_bounds[a], b_bounds[b])
    group_counts = np.zeros(len(diagonals), np.int32)
    output = np.empty((3, segment_steps, len(diagonals)), np.int32)
    is_overlap = np.empty(output.shape[1:], bool)
    for step in range(segment_steps):
        a_end, b_end = a_bounds[a + 1], b_bounds[b + 1]
        end = np.minimum(a_end, b_end)
        output[:, step], is_overlap[step] = (a, b, group_counts), end > prev_end
        group_counts += is_overlap[step] & (a_end == b_end)
        a = a + (a_end <= b_end)
        b = b + (a_end > b_end)
        prev_end = end
    # Group ids start at 0 in each segment. Offset them by the number of groups completed in earlier segments, so that
    # a group spanning several segments gets a single id.
    output[2] += np.cumsum(group_counts) - group_counts
    return Overlaps(*(field.T[is_overlap.T] for field in output))
