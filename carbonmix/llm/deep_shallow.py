"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets assigned to one task.

Multikey quicksort orders the suffixes by their leading bytes. Suffixes that are still tied share a long common
prefix, and each such group is sorted with a blind trie, which needs only one full comparison per suffix. Both
phases are vectorized across all groups, so every step is an array operation.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from carbonmix.llm.arrays import run_start_mask, uint64_windows, segment_starts

SHALLOW_DEPTH = 16
TRIE_LIMIT = 16

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def suffix_ranks(
    data: np.ndarray,
    positions: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
    trie_limit: int = TRIE_LIMIT,
) -> np.ndarray:
    """Rank the suffixes of `data` at `positions` by bucket (a small integer), then by their first `depth` bytes.

    Ranks are less than the number of suffixes and are equal only for ties, so their argsort is the suffix array.
    Quicksort continues past `shallow_depth` while a group has more than `trie_limit` suffixes.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ranks, is_deep = _multikey_quicksort(
        padded, positions, buckets, depth, shallow_depth, trie_limit
    )
    deep_indices = np.flatnonzero(is_deep)
    if len(deep_indices):
        deep_indices = deep_indices[np.argsort(ranks[deep_indices])]
        tails = sliding_window_view(padded, depth - shallow_depth)[
            positions[deep_indices] + shallow_depth
        ]
        ranks[deep_indices] += _BlindTries(
            tails, np.flatnonzero(run_start_mask(ranks[deep_indices]))
        ).ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray,
    positions: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int,
    trie_limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each suffix's group in the suffix array, and whether that group still needs a trie sort."""
    symbols = uint64_windows(data, ">")
    ranks = np.empty(len(positions), np.int64)
    is_deep = np.zeros(len(positions), bool)
    # Each group's pivot is its last element, so permute the suffixes to randomize the pivots.
    active = np.random.default_rng(0).permutation(len(positions))
    group = buckets[active]
    group_starts = segment_starts(np.bincount(buckets))
    prefix_lengths = np.zeros(len(group_starts), np.int64)
    while len(active):
        excess_bits = (8 * np.maximum(prefix_lengths + 8 - depth, 0)).astype(np.uint64)
        symbol = (
            symbols[positions[active] + prefix_lengths[group]] >> excess_bits[group]
        )
        pivots = np.zeros(len(group_starts), np.uint64)
        pivots[group] = symbol
        pivot = pivots[group]
        partition = 3 * group + (symbol >= pivot) + (symbol > pivot)

        sizes = np.bincount(partition, minlength=3 * len(group_starts))
        n_less, n_equal = sizes[::3], sizes[1::3]
        group_starts = np.column_stack(
            [group_starts, group_starts + n_less, group_starts + n_less + n_equal]
        ).ravel()
        prefix_lengths = np.column_stack(
            [prefix_lengths, prefix_lengths + 8, prefix_lengths]
        ).ravel()
        is_unsorted = (sizes > 1) & (prefix_lengths < depth)
        needs_trie = (
            is_unsorted & (prefix_lengths >= shallow_depth) & (sizes <= trie_limit)
        )
        needs_quicksort = is_unsorted & ~needs_trie

        is_active = needs_quicksort[partition]
        finished = np.flatnonzero(~is_active)
        remaining = np.flatnonzero(is_active)
        ranks[active[finished]] = group_starts[partition[finished]]
        is_deep[active[finished]] = needs_trie[partition[finished]]
        active = active[remaining]
        group = (np.cumsum(needs_quicksort) - 1)[partition[remaining]]
        group_starts = group_starts[needs_quicksort]
        prefix_lengths = prefix_lengths[needs_quicksort]
    return ranks, is_deep


class _BlindTries:
    """One binary Patricia trie per group of consecutive rows of bytes.

    With n rows, row i is leaf node i, and inserting it creates branch node n + i. A branch stores only the position
    of the first bit at which its children differ. The children are stored in slots 2 * branch and 2 * branch + 1.
    The first row of a group needs no branch, so its slot holds the root.
    """

    def __init__(self, rows: np.ndarray, group_starts: np.ndarray):
        self._rows = rows
        self._n = len(rows)
        self._end = 8 * rows.shape[1]
        self._bit = np.full(2 * self._n, self._end)
        self._n_leaves = np.ones(2 * self._n, np.int64)
        self._slots = np.zeros(4 * self._n, np.int64)
        sizes = np.diff(group_starts, append=self._n)
        self._root_slot = np.repeat(2 * (self._n + group_starts), sizes)
        self._slots[self._root_slot[group_starts]] = group_starts
        for offset in range(1, sizes.max()):
            self._insert(group_starts[sizes > offset] + offset)

    def ranks(self) -> np.ndarray:
        """Return each row's zero-based dense rank within its group."""
        ranks = np.zeros(self._n, np.int64)
        for active, branch, side in self._descend(
            np.arange(self._n), self._root_slot.copy(), self._end
        ):
            ranks[active] += side * self._n_leaves[self._slots[2 * branch]]
        return ranks

    def _insert(self, new_rows: np.ndarray) -> None:
        """Insert one row into each of several tries, skipping duplicates."""
        nearest_leaf = self._slots[self._root_slot[new_rows]]
        for active, branch, side in self._descend(
            new_rows, self._root_slot[new_rows], self._end
        ):
            nearest_leaf[active] = self._slots[2 * branch + side]
        difference = self._rows[new_rows] ^ self._rows[nearest_leaf]
        byte_index = (difference != 0).argmax(axis=1)
        mismatch = difference[np.arange(len(new_rows)), byte_index]
        new_rows = new_rows[mismatch != 0]
        bit = (8 * byte_index + _LEADING_ZEROS[mismatch])[mismatch != 0]

        slot = self._root_slot[new_rows]
        for _, ancestor, _ in self._descend(new_rows, slot, bit):
            self._n_leaves[ancestor] += 1
        branch = self._n + new_rows
        side = self._bit_of(new_rows, bit)
        sibling = self._slots[slot]
        self._bit[branch], self._n_leaves[branch] = bit, self._n_leaves[sibling] + 1
        self._slots[2 * branch + side], self._slots[2 * branch + 1 - side] = (
            new_rows,
            sibling,
        )
        self._slots[slot] = branch

    def _descend(
        self, rows: np.ndarray, slot: np.ndarray, stop_bit: np.ndarray | int
    ) -> Iterator[tuple]:
        """Advance each `slot` in place through the branches that test a bit before `stop_bit`.

        At each level, yields the indices into `rows` that are still descending, their branches and the sides taken.
        """
        stop_bit = np.broadcast_to(stop_bit, len(rows))
        active = np.arange(len(rows))
        while len(
            active := active[self._bit[self._slots[slot[active]]] < stop_bit[active]]
        ):
            branch = self._slots[slot[active]]
            side = self._bit_of(rows[active], self._bit[branch])
            slot[active] = 2 * branch + side
            yield active, branch, side

    def _bit_of(self, rows: np.ndarray, bit: np.ndarray) -> np.ndarray:
        return (self._rows[rows, bit >> 3] >> (7 - (bit & 7))) & 1
