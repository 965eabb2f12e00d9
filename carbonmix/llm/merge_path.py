"""Find overlaps between two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a path through the grid of all token pairs. A binary search
along a diagonal of that grid finds where the path crosses it, so evenly spaced diagonals split the merge into segments
of equal work, regardless of skew in token lengths. Segments are independent, so each step is vectorized across all of
them with NumPy.
"""

from typing import NamedTuple

import numpy as np

from carbonmix.llm.arrays import segment_starts

STEPS_PER_SEGMENT = 128


class Overlaps(NamedTuple):
    """The indices and alignment group of every token pair that shares at least one byte, in order."""

    a: np.ndarray
    b: np.ndarray
    group: np.ndarray

    def last_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each group's last token in A and in B. Both tokens have the same end offset."""
        last_indices = np.flatnonzero(np.diff(self.group, append=-1))
        return self.a[last_indices], self.b[last_indices]


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, segment_steps: int = STEPS_PER_SEGMENT
) -> Overlaps:
    """Merge two ascending arrays of token end offsets with the same last value. Each shared offset closes a group."""
    diagonals = np.arange(0, len(a_ends) + len(b_ends), segment_steps)
    a_splits = search_diagonals(a_ends, b_ends, diagonals)
    a, b, local_group, is_overlap, n_closed = _merge_segments(
        a_ends, b_ends, a_splits, diagonals - a_splits, segment_steps
    )
    # Convert to global group IDs. A group left open by one segment shares its ID with the next segment's first group.
    group = local_group + segment_starts(n_closed).astype(np.int32)
    return Overlaps(*(by_step.T[is_overlap.T] for by_step in (a, b, group)))


def search_diagonals(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged offsets come from A. On ties, A comes first."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        take_a = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[take_a]] = mid[take_a] + 1
        high[active[~take_a]] = mid[~take_a]
    return low


def _merge_segments(
    a_ends: np.ndarray, b_ends: np.ndarray, i: np.ndarray, j: np.ndarray, n_steps: int
) -> tuple:
    """Run `n_steps` merge steps in every segment, starting from token indices `i` and `j`.

    Returns the two token indices, the segment-local group ID and an overlap flag, each indexed by step and segment,
    followed by the number of groups closed in each segment.
    """
    n_bytes = a_ends[-1] if len(a_ends) else 0
    # Pad with sentinel tokens that overlap nothing, so the final segment can run past the last byte.
    a_bounds = np.concatenate([[0], a_ends, np.full(n_steps, n_bytes + 1)])
    b_ends = np.append(b_ends, [n_bytes] * n_steps)
    a, b, group = np.empty((3, n_steps, len(i)), np.int32)
    is_overlap = np.empty((n_steps, len(i)), bool)
    n_closed = np.zeros(len(i), np.int32)
    for step in range(n_steps):
        a_start = a_bounds[i]
        a_end = a_bounds[1:][i]
        b_end = b_ends[j]
        a[step], b[step], group[step], is_overlap[step] = (
            i,
            j,
            n_closed,
            a_start < b_end,
        )
        n_closed += a_end == b_end
        i, j = i + (a_end <= b_end), j + (a_end > b_end)
    return a, b, group, is_overlap, n_closed
