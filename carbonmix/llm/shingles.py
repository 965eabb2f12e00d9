"""64-bit hashing of words and word shingles for batches of texts, ignoring ASCII case."""

import string

import numpy as np
import pyarrow as pa
import xxhash

from carbonmix.llm.arrays import (
    HASH_MULTIPLIER,
    run_start_mask,
    uint64_windows,
    concat_ranges,
    mix64,
    segment_starts,
    encode_utf8,
)

WHITE_SPACE = string.whitespace
WHITE_SPACE_AND_PUNCTUATION = string.whitespace + string.punctuation

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, separators: str = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the word count of each text."""
    encoded, sizes = encode_utf8(texts)
    translation_table = bytes(
        ord(" ") if chr(byte) in separators else byte for byte in range(256)
    ).lower()
    normalized = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
    data = np.frombuffer(normalized, np.uint8)
    boundaries = np.flatnonzero(run_start_mask(data == ord(" ")))[1:]
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    windows = uint64_windows(data)
    hashes = mix64(
        lengths.astype(np.uint64) * HASH_MULTIPLIER
        ^ windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_idx = np.flatnonzero(lengths > offset)
        chunk = (
            windows[starts[remaining_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[remaining_idx] - offset, 8)]
        )
        hashes[remaining_idx] = mix64(hashes[remaining_idx] ^ chunk)
    for word_idx in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            normalized[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.diff(np.searchsorted(starts, np.cumsum(sizes + 1)), prepend=0)


def shingle_hashes(
    texts: pa.Array | pa.ChunkedArray, width: int, separators: str = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle and the shingle count of each text.

    A text with at least one but fewer than `width` words produces a single shingle.
    """
    return shingles_from_word_hashes(*word_hashes(texts, separators), width)


def shingles_from_word_hashes(
    words: np.ndarray, n_words: np.ndarray, width: int, padding: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `shingle_hashes` from precomputed word hashes.

    `padding` right-pads each shingle with that many zeros, so it hashes like a text that is `padding` words too
    short to fill a wider shingle.
    """
    padded_sizes = np.maximum(n_words, width)
    starts = segment_starts(padded_sizes)
    total = padded_sizes.sum()
    padded = np.zeros(total + width, np.uint64)
    padded[concat_ranges(starts, n_words)] = words
    rolling_hashes = np.zeros(total, np.uint64)
    for offset in range(width):
        rolling_hashes *= HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset + total]
    for _ in range(padding):
        rolling_hashes *= HASH_MULTIPLIER
    n_shingles = np.where(n_words > 0, padded_sizes - width + 1, 0)
    return mix64(rolling_hashes[concat_ranges(starts, n_shingles)]), n_shingles


def to_sorted_sets(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the hashes within each text, returning them with the distinct count per text."""
    hashes = hashes.copy()
    starts = segment_starts(sizes)
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        hashes[start : start + size].sort()
    is_first = run_start_mask(hashes)
    is_first[starts[sizes > 0]] = True
    distinct_idx = np.flatnonzero(is_first)
    return hashes[distinct_idx], np.diff(
        np.searchsorted(distinct_idx, starts + sizes), prepend=0
    )
