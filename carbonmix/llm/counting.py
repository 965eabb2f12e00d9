"""Computes corpus-wide counts of hashed keys, such as n-grams, and returns them to the blocks that contain them.

This is equivalent to `groupBy(key).sum()` joined back to its input, for cases with too many keys to shuffle one
row per key. Each block pre-aggregates its counts and sends one compressed message per key range. Responses
preserve key order, so the keys are shuffled only once.

Each task aggregates about as many keys as one block contains, from at most about `fan_in` senders. With more
blocks than that, they are salted into cohorts and tree-aggregated, so a hot key that appears in every block does
not overload any task.
"""

import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carbonmix.llm.arrays import iter_run_slices, group_hashes, compress_int64, unpack
from carbonmix.llm.blocks import DocumentBlocks, get_block_id
from carbonmix.sources.files import Materialize

FAN_IN = 1 << 14

_PARTIAL_COUNTS_SCHEMA = "block long, receiver long, key_gaps binary, counts binary"
_RESPONSE_SCHEMA = "block long, receiver long, elsewhere binary"

KeyCounter = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]


class OtherBlockCounts(NamedTuple):
    """For each key in a block, whether it appears in any other block and its total count in those blocks."""

    found: np.ndarray
    total: np.ndarray


def count_in_other_blocks(
    blocks: DocumentBlocks,
    count_keys: KeyCounter,
    side_input: DataFrame | None,
    materialize: Materialize,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Count each block's keys in all other blocks. Decode the result with `decode_other_block_counts`.

    `count_keys(docs, side_input)` returns a block's distinct keys, as sorted unsigned 64-bit hashes, and their counts.
    """
    total_bits = max(1, (blocks.count - 1).bit_length())
    bits_per_level = max(1, fan_in.bit_length() - 1)
    first_level_bits = min(bits_per_level, total_bits)

    def emit_partial_counts(docs: pa.Table, block_side_input: pa.Table) -> pa.Table:
        block_id = get_block_id(docs)
        cohort = zlib.crc32(str(block_id).encode()) % (
            1 << total_bits - first_level_bits
        )
        return _partition_counts(
            block_id, cohort, *count_keys(docs, block_side_input), first_level_bits
        )

    def aggregate_level(partial_counts: DataFrame, bits: int) -> DataFrame:
        if bits == total_bits:
            return materialize(
                partial_counts.groupBy("receiver").applyInArrow(
                    lambda inbox: _build_responses(inbox, None), _RESPONSE_SCHEMA
                )
            )
        next_bits = min(bits + bits_per_level, total_bits)
        by_receiver = materialize(partial_counts).groupBy("receiver")
        parent_responses = aggregate_level(
            by_receiver.applyInArrow(
                lambda inbox: _forward_counts(inbox, bits, next_bits),
                _PARTIAL_COUNTS_SCHEMA,
            ),
            next_bits,
        )
        return materialize(
            by_receiver.cogroup(parent_responses.groupBy("block")).applyInArrow(
                _build_responses, _RESPONSE_SCHEMA
            )
        )

    return aggregate_level(
        blocks.apply(emit_partial_counts, _PARTIAL_COUNTS_SCHEMA, side_input),
        first_level_bits,
    )


def decode_other_block_counts(side_input: pa.Table) -> OtherBlockCounts:
    """Decode the responses in a block's side input, in the order of the keys that the block counted."""
    responses = (
        side_input.filter(side_input["elsewhere"].is_valid())
        .sort_by("receiver")["elsewhere"]
        .to_pylist()
    )
    encoded = np.concatenate([np.empty(0, np.int64), *map(unpack, responses)])
    return OtherBlockCounts(encoded > 0, np.maximum(encoded - 1, 0))


def truncated_key_mask(n_keys: int) -> np.uint64:
    """Return a mask that keeps enough leading hash bits for fewer than 1 in 128 of `n_keys` keys to collide.

    Because of collisions, counts of truncated keys are upper bounds.
    """
    dropped_bits = max(0, 64 - n_keys.bit_length() - 7)
    return np.uint64((1 << 64) - (1 << dropped_bits))


def _partition_counts(
    sender: int, cohort: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.Table:
    key_ranges = (keys >> 64 - bits).astype(np.int64)
    parts = list(iter_run_slices(key_ranges))
    return pa.table(
        {
            "block": pa.array([sender] * len(parts), pa.int64()),
            "receiver": pa.array(
                [cohort << bits | key_ranges[part.start] for part in parts], pa.int64()
            ),
            "key_gaps": pa.array(
                [
                    compress_int64(np.diff(keys[part], prepend=np.uint64(0)))
                    for part in parts
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [compress_int64(counts[part].astype(np.int64)) for part in parts],
                pa.binary(),
            ),
        }
    )


class _MergedCounts:
    """The distinct keys in one receiver's messages and their summed counts."""

    def __init__(self, inbox: pa.Table):
        sent_keys = [
            np.cumsum(unpack(deltas, np.uint64))
            for deltas in inbox["key_gaps"].to_pylist()
        ]
        self.parcel_ends = np.cumsum([len(keys) for keys in sent_keys])
        self.sent_counts = np.concatenate(
            [unpack(counts) for counts in inbox["counts"].to_pylist()]
        )
        self.keys, self.key_of_sent, _ = group_hashes(np.concatenate(sent_keys))
        self.n_senders = np.bincount(self.key_of_sent)
        self.totals = np.bincount(self.key_of_sent, self.sent_counts).astype(np.int64)


def _forward_counts(inbox: pa.Table, bits: int, next_bits: int) -> pa.Table:
    receiver = inbox["receiver"][0].as_py()
    merged = _MergedCounts(inbox)
    cohort = receiver >> bits
    return _partition_counts(
        receiver, cohort >> next_bits - bits, merged.keys, merged.totals, next_bits
    )


def _build_responses(inbox: pa.Table, other_cohorts: pa.Table | None) -> pa.Table:
    """Build a response per message: 0 for a key unique to its sender, otherwise its count in other blocks plus 1."""
    merged = _MergedCounts(inbox)
    found = merged.n_senders > 1
    totals = merged.totals
    if other_cohorts is not None:
        other_counts = decode_other_block_counts(other_cohorts)
        found = found | other_counts.found
        totals = totals + other_counts.total
    encoded = (totals + found)[merged.key_of_sent] - merged.sent_counts
    compressed = [
        compress_int64(part) for part in np.split(encoded, merged.parcel_ends[:-1])
    ]
    return inbox.select(["block", "receiver"]).append_column(
        "elsewhere", pa.array(compressed, pa.binary())
    )
