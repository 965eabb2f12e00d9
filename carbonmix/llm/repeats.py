"""Exact substring deduplication across documents, using a partitioned suffix array.

A suffix's *minimizer* (or anchor) is the smallest hash among the shorter substrings of its first `min_bytes` bytes.
Suffixes with the same `min_bytes` prefix share a minimizer, so the suffix array can be partitioned by minimizer and
each partition sorted independently. Adjacent suffixes usually share a minimizer too, and are shuffled as one *run*.

1. Count minimizers across the corpus. A suffix whose minimizer occurs in no other document cannot be a repeat.
2. Shuffle the remaining runs by minimizer and sort their suffixes. Ties are compared byte by byte, so a hash
   collision costs time but never changes the result.
3. Shuffle the repeat flags back to their source blocks and remove the repeated spans.

Each block deduplicates its runs before the shuffle. To mitigate skew, the suffixes of a hot minimizer are
partitioned individually, by a hash of their full `min_bytes` prefix.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from carbonmix.llm import arrays
from carbonmix.llm.blocks import BLOCK_BYTES, DocumentBlocks, get_block_id
from carbonmix.llm.counting import (
    count_in_other_blocks,
    decode_other_block_counts,
    truncated_key_mask,
)
from carbonmix.llm.deep_shallow import suffix_ranks
from carbonmix.sources.files import ScratchMaterializer, materialize, scratch_space

HOT_SUFFIX_THRESHOLD = 1 << 18

_MAX_RUN = 30
_ANCHOR_BATCH_SIZE = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 16
_N_BUCKETS = 1 << 16
_MAX_DOC_ID = np.iinfo(np.int64).max

_RUNS_SCHEMA = "block long, part long, texts binary, doc_ids binary, buckets binary"
_REPEAT_FLAGS_SCHEMA = "block long, part long, repeated binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    hot_suffixes: int = HOT_SUFFIX_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the maximal removed `spans` (byte offsets, end exclusive),
    the remaining bytes as `kept`, and those bytes decoded as `text`, with partially removed characters as U+FFFD.

    Substrings are matched against the original input and never cross document boundaries. Rows with the same id are
    not deduplicated against each other, and a null id sorts last. Nothing is removed from null, empty or short
    texts. `hot_suffixes` and `block_bytes` bound per-task memory and do not affect the result.
    """
    with scratch_space(docs.sparkSession) as materializer:
        deduplicated = materialize(
            compute_repeat_removal(
                docs, materializer, min_bytes, hot_suffixes, block_bytes
            )
        )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def compute_repeat_removal(
    docs: DataFrame,
    materializer: ScratchMaterializer,
    min_bytes: int,
    hot_suffixes: int = HOT_SUFFIX_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the `remove_repeats` result without `text`, for callers that persist only part of it.

    The result is valid only while the scratch space of `materializer` is open.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    input_df = docs.select(col("doc_id").cast("long"), "text")
    blocks = DocumentBlocks(input_df, materializer.new_path(), block_bytes)
    search = _RepeatSearch(
        min_bytes,
        hot_suffixes,
        truncated_key_mask(4 * blocks.n_bytes // min_bytes),
        blocks.count,
    )

    counts = count_in_other_blocks(blocks, search.tally, None, materializer)
    runs = blocks.apply(search.send, _RUNS_SCHEMA, counts)
    repeat_flags = materializer(
        runs.groupBy("part").applyInArrow(
            lambda partition: _flag_repeated_suffixes(partition, min_bytes),
            _REPEAT_FLAGS_SCHEMA,
        )
    )
    return blocks.apply(
        search.cut,
        _RESULT_SCHEMA,
        counts.unionByName(repeat_flags, allowMissingColumns=True),
    )


class _Runs(NamedTuple):
    """Runs of `size` consecutive suffixes within one document, each with a hash `key` used for partitioning."""

    start: np.ndarray
    size: np.ndarray
    doc_id: np.ndarray
    key: np.ndarray

    def take(self, indexer: np.ndarray) -> "_Runs":
        return self._make(column[indexer] for column in self)

    def split(self, max_size: np.ndarray | int) -> "_Runs":
        """Split into runs of at most `max_size` suffixes, preserving suffix order."""
        max_size = np.broadcast_to(max_size, len(self.size))
        n_chunks = -(-self.size // max_size)
        run_idx = arrays.segment_ids(n_chunks)
        parents = self.take(run_idx)
        offsets = (
            arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks) * max_size[run_idx]
        )
        return parents._replace(
            start=parents.start + offsets,
            size=np.minimum(parents.size - offsets, max_size[run_idx]),
        )

    def texts(self, data: np.ndarray, min_bytes: int) -> np.ndarray:
        """Encode each run as a fixed-width row: its bytes, zero padding, and its size in the last byte."""
        width = min_bytes + _MAX_RUN
        mask_by_size = (
            np.arange(width) < np.arange(_MAX_RUN + 1)[:, None] + min_bytes - 1
        )
        rows = sliding_window_view(data, width)[self.start] * mask_by_size[self.size]
        rows[:, -1] = self.size
        return rows


class _DeduplicatedRuns:
    """Runs deduplicated by text, with one representative and the minimum document id for each distinct text."""

    def __init__(self, texts: np.ndarray, doc_ids: np.ndarray):
        values = pa.Array.from_buffers(
            pa.binary(texts.shape[1]), len(texts), [None, pa.py_buffer(texts)]
        )
        encoded = values.dictionary_encode()
        self._kind = encoded.indices.to_numpy()
        self._doc_ids = doc_ids
        self._sizes = texts[:, -1].astype(np.int64)
        self.examples = np.empty(len(encoded.dictionary), np.int64)
        self.examples[self._kind] = np.arange(len(texts))
        self.first_ids = _min_by_group(doc_ids, self._kind, len(self.examples))

    def of(self, runs: _Runs) -> _Runs:
        return runs.take(self.examples)._replace(doc_id=self.first_ids)

    def spread(self, representative_values: np.ndarray) -> np.ndarray:
        """Expand per-suffix values from the representative runs back to all of the original runs."""
        starts = arrays.segment_starts(self._sizes[self.examples])
        return representative_values[
            arrays.concat_ranges(starts[self._kind], self._sizes)
        ]

    def repeated(self, representative_flags: np.ndarray) -> np.ndarray:
        return self.spread(representative_flags) | np.repeat(
            self._doc_ids > self.first_ids[self._kind], self._sizes
        )


class _RepeatSearch(NamedTuple):
    """Per-block logic for the three passes: count minimizers, emit candidate runs, and remove repeated spans."""

    min_bytes: int
    hot_suffixes: int
    key_mask: np.uint64
    n_parts: int

    def tally(self, docs: pa.Table, _: None) -> tuple[np.ndarray, np.ndarray]:
        _, runs = self._runs(docs)
        minimizers, minimizer_idx = np.unique(
            runs.key & self.key_mask, return_inverse=True
        )
        return minimizers, np.bincount(minimizer_idx, runs.size)

    def send(self, docs: pa.Table, counts: pa.Table) -> pa.Table:
        data, runs = self._runs(docs)
        _, _, shuffle_runs = self._suspects(data, runs, counts)
        shuffle_runs = shuffle_runs.take(
            np.argsort(self._part_of(shuffle_runs), kind="stable")
        )
        texts = shuffle_runs.texts(data, self.min_bytes)
        buckets = shuffle_runs.key % _N_BUCKETS
        partition_ids = self._part_of(shuffle_runs)
        partitions = list(arrays.iter_run_slices(partition_ids))
        return pa.table(
            {
                "block": pa.array([get_block_id(docs)] * len(partitions), pa.int64()),
                "part": pa.array(
                    [partition_ids[part.start] for part in partitions], pa.int64()
                ),
                "texts": pa.array(
                    [
                        zstandard.compress(texts[part].tobytes(), 1)
                        for part in partitions
                    ],
                    pa.binary(),
                ),
                "doc_ids": pa.array(
                    [
                        arrays.compress_int64(shuffle_runs.doc_id[part])
                        for part in partitions
                    ],
                    pa.binary(),
                ),
                "buckets": pa.array(
                    [arrays.compress_int64(buckets[part]) for part in partitions],
                    pa.binary(),
                ),
            }
        )

    def cut(self, docs: pa.Table, side_input: pa.Table) -> pa.Table:
        data, runs = self._runs(docs)
        candidates, dedup_stages, shuffle_runs = self._suspects(data, runs, side_input)
        compressed_flags = (
            side_input.filter(side_input["repeated"].is_valid())
            .sort_by("part")["repeated"]
            .to_pylist()
        )
        order = np.argsort(self._part_of(shuffle_runs), kind="stable")
        is_repeated = np.empty(shuffle_runs.size.sum(), bool)
        suffix_order = arrays.concat_ranges(
            arrays.segment_starts(shuffle_runs.size)[order], shuffle_runs.size[order]
        )
        is_repeated[suffix_order] = np.frombuffer(
            b"".join(map(zstandard.decompress, compressed_flags)), bool
        )
        for stage in reversed(dedup_stages):
            is_repeated = stage.repeated(is_repeated)
        return _remove_repeated_spans(
            docs,
            data,
            arrays.concat_ranges(candidates.start, candidates.size)[is_repeated],
            self.min_bytes,
        )

    def _runs(self, docs: pa.Table) -> tuple[np.ndarray, _Runs]:
        """Return the block's concatenated bytes and the runs covering all suffixes of at least `min_bytes`."""
        texts, sizes = arrays.encode_utf8(docs["text"])
        data = np.frombuffer(
            b"".join([*texts, bytes(self.min_bytes + _MAX_RUN)]), np.uint8
        )
        doc_starts = arrays.segment_starts(sizes)
        valid_ends = doc_starts + np.maximum(sizes - self.min_bytes + 1, 0)
        minimizers = _compute_minimizers(data, sizes.sum() + 1, self.min_bytes)
        is_boundary = arrays.run_start_mask(minimizers)
        is_boundary[doc_starts] = is_boundary[valid_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
        doc_ids = docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        runs = _Runs(
            starts,
            np.diff(boundaries),
            doc_ids[doc_idx],
            arrays.mix64(minimizers[starts]),
        )
        return data, runs.take(starts < valid_ends[doc_idx])

    def _suspects(
        self, data: np.ndarray, runs: _Runs, counts: pa.Table
    ) -> tuple[_Runs, list[_DeduplicatedRuns], _Runs]:
        """Select the candidate runs, whose minimizer also occurs in another document.

        Returns the candidates, the deduplication stages applied to them, and the resulting runs to shuffle.
        """
        minimizers, minimizer_idx = np.unique(
            runs.key & self.key_mask, return_inverse=True
        )
        other_block_counts = decode_other_block_counts(counts)
        is_shared = other_block_counts.found.copy()
        is_shared[
            minimizer_idx[
                runs.doc_id
                > _min_by_group(runs.doc_id, minimizer_idx, len(minimizers))[
                    minimizer_idx
                ]
            ]
        ] = True
        hot_minimizers = minimizers[
            other_block_counts.total + np.bincount(minimizer_idx, runs.size)
            > self.hot_suffixes
        ]

        candidates = runs.take(is_shared[minimizer_idx]).split(_MAX_RUN)
        run_dedup = _DeduplicatedRuns(
            candidates.texts(data, self.min_bytes), candidates.doc_id
        )
        distinct_runs = run_dedup.of(candidates)
        chunks = distinct_runs.split(
            np.where(
                np.isin(distinct_runs.key & self.key_mask, hot_minimizers), 1, _MAX_RUN
            )
        )
        is_hot = np.isin(chunks.key & self.key_mask, hot_minimizers)
        chunks.key[is_hot] = _hash_strings(data, chunks.start[is_hot], self.min_bytes)
        chunk_dedup = _DeduplicatedRuns(
            chunks.texts(data, self.min_bytes), chunks.doc_id
        )
        return candidates, [run_dedup, chunk_dedup], chunk_dedup.of(chunks)

    def _part_of(self, runs: _Runs) -> np.ndarray:
        return (runs.key // _N_BUCKETS % self.n_parts).astype(np.int64)


def _compute_minimizers(
    data: np.ndarray, n_suffixes: int, min_bytes: int
) -> np.ndarray:
    """Return the minimum k-gram hash in the first `min_bytes` of each suffix, with k about half of `min_bytes`."""
    kgram_bytes = 8 * max(1, min_bytes // 16)
    n_kgrams = min_bytes - kgram_bytes + 1
    minimizers = np.empty(n_suffixes, np.uint64)
    for start in range(0, n_suffixes, _ANCHOR_BATCH_SIZE):
        end = min(start + _ANCHOR_BATCH_SIZE, n_suffixes)
        hashes = window_hashes = arrays.mix64(
            arrays.uint64_windows(data[start : end + min_bytes - 1]).copy()
        )
        for offset in range(8, kgram_bytes, 8):
            hashes = hashes[:-8] * arrays.HASH_MULTIPLIER + window_hashes[offset:]
        n_covered = 1
        while n_covered < n_kgrams:
            step = min(n_covered, n_kgrams - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        minimizers[start:end] = hashes
    return minimizers


def _hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    windows = arrays.uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = arrays.mix64(hashes ^ windows[starts + min(offset, length - 8)])
    return hashes


def _min_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    minimums = np.full(n_groups, _MAX_DOC_ID)
    np.minimum.at(minimums, groups, values)
    return minimums


def _flag_repeated_suffixes(partition: pa.Table, min_bytes: int) -> pa.Table:
    """Sort one suffix array partition and flag, per source block, the suffixes that match an earlier document."""
    width = min_bytes + _MAX_RUN
    texts = np.frombuffer(
        b"".join(map(zstandard.decompress, partition["texts"].to_pylist())), np.uint8
    ).reshape(-1, width)
    ids_by_block = [
        arrays.unpack(compressed) for compressed in partition["doc_ids"].to_pylist()
    ]
    doc_ids = np.concatenate(ids_by_block)
    sizes = texts[:, -1].astype(np.int64)
    buckets = np.concatenate(
        [arrays.unpack(compressed) for compressed in partition["buckets"].to_pylist()]
    )

    run_dedup = _DeduplicatedRuns(texts, doc_ids)
    min_doc_ids = _min_doc_id_per_suffix(
        texts[run_dedup.examples],
        run_dedup.first_ids,
        buckets[run_dedup.examples],
        min_bytes,
    )
    is_repeated = run_dedup.spread(min_doc_ids) < np.repeat(doc_ids, sizes)
    block_ends = np.cumsum(sizes)[np.cumsum([len(ids) for ids in ids_by_block]) - 1]
    compressed_flags = [
        zstandard.compress(flags.tobytes(), 1)
        for flags in np.split(is_repeated, block_ends[:-1])
    ]
    return partition.select(["block", "part"]).append_column(
        "repeated", pa.array(compressed_flags, pa.binary())
    )


def _min_doc_id_per_suffix(
    texts: np.ndarray, doc_ids: np.ndarray, buckets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return, for each suffix in the runs, the minimum document id among suffixes of equal suffix array rank."""
    sizes = texts[:, -1].astype(np.int64)
    starts = arrays.segment_starts(sizes)
    min_doc_ids = np.empty(sizes.sum(), np.int64)
    bucket_order = np.argsort(buckets)
    batch_by_bucket = (
        arrays.segment_starts(np.bincount(buckets, sizes)) // _SUFFIX_BATCH_SIZE
    )
    for batch in arrays.iter_run_slices(batch_by_bucket[buckets[bucket_order]]):
        run_idx = bucket_order[batch]
        positions = arrays.concat_ranges(
            np.arange(len(run_idx)) * texts.shape[1], sizes[run_idx]
        )
        bucket_idx = np.repeat(
            np.cumsum(arrays.run_start_mask(buckets[run_idx])) - 1, sizes[run_idx]
        )
        ranks = suffix_ranks(texts[run_idx].ravel(), positions, bucket_idx, min_bytes)
        min_id_by_rank = _min_by_group(
            np.repeat(doc_ids[run_idx], sizes[run_idx]), ranks, len(ranks)
        )
        min_doc_ids[arrays.concat_ranges(starts[run_idx], sizes[run_idx])] = (
            min_id_by_rank[ranks]
        )
    return min_doc_ids


def _remove_repeated_spans(
    docs: pa.Table, data: np.ndarray, repeat_starts: np.ndarray, min_bytes: int
) -> pa.Table:
    """Remove the `min_bytes` substrings at `repeat_starts`, which must be sorted in ascending order."""
    sizes = docs["n_bytes"].to_numpy()
    doc_starts = arrays.segment_starts(sizes)
    doc_idx = np.searchsorted(doc_starts, repeat_starts, "right") - 1
    is_span_start = arrays.run_start_mask(doc_idx)
    is_span_start[1:] |= np.diff(repeat_starts) > min_bytes
    starts = repeat_starts[is_span_start]
    ends = repeat_starts[np.roll(is_span_start, -1)] + min_bytes
    doc_idx = doc_idx[is_span_start]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [sizes.sum()]]
    )
    kept_bytes = data[: sizes.sum()][
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    kept_sizes = sizes - np.bincount(doc_idx, ends - starts, len(docs)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts[doc_idx], ends - doc_starts[doc_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_bytes": docs["n_bytes"],
            "spans": arrays.to_list_array(
                spans, np.bincount(doc_idx, minlength=len(docs))
            ),
            "kept": pa.array(
                [
                    text.tobytes()
                    for text in np.split(kept_bytes, np.cumsum(kept_sizes)[:-1])
                ],
                pa.binary(),
            ),
        }
    )
