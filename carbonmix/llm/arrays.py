"""NumPy helpers for ragged arrays: many short segments concatenated into one flat array."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# SplitMix64 constants.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def segment_starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, given the segment sizes."""
    return np.cumsum(sizes) - sizes


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(sizes), np.int64)
    sums[sizes > 0] = np.add.reduceat(
        values, segment_starts(sizes)[sizes > 0], dtype=np.int64
    )
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    return np.repeat(starts - segment_starts(sizes), sizes) + np.arange(sizes.sum())


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(start, end)
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
        )
    )


class HashGroups(NamedTuple):
    """Sorted distinct hashes (`keys`), each input's index into them (`key_of`), and a stable argsort (`order`)."""

    keys: np.ndarray
    key_of: np.ndarray
    order: np.ndarray


def group_hashes(hashes: np.ndarray) -> HashGroups:
    """Group equal uint64 hashes.

    A plain sort is several times faster than an argsort, so each hash's low bits are replaced with its index before
    sorting. A second sort fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    is_run_start = run_start_mask(sorted_hashes)
    key_indices = np.empty(len(hashes), np.int32)
    key_indices[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return HashGroups(
        sorted_hashes.compress(is_run_start), key_indices.astype(np.int64), order
    )


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a sliding-window view whose element i is the uint64 in bytes i to i + 7 of `data`."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=1)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[list[bytes], np.ndarray]:
    """Return the UTF-8 bytes and byte length of each text. Nulls are treated as empty."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return encoded, np.fromiter(map(len, encoded), np.int64, len(encoded))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their `len(texts) + 1` offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying; the inverse of `to_byte_buffer`. Offsets must be character boundaries."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold at most `max_bytes` of `text`, plus one more row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice]
            for row_slice in iter_run_slices(segment_starts(sizes) // max_bytes)
        )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd. Bytes are grouped by significance first, so small values compress well."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )
