"""Stateful pairing of each run's two feeds, whose HTTP attempts may arrive in any order and with any delay.

Pending runs are held in Spark's state store with their attempts (up to the retry limit) and successful response
bodies. A run finishes when both feeds have succeeded or one has exhausted its attempts. After that only its key is
retained, so duplicates and further responses are dropped no matter how late they arrive. No watermark is used.
"""

import json
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    shiftright,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carbonmix.functions.expressions import any_of
from carbonmix.operators.responses import RetryPolicy, is_success
from carbonmix.schemas import FEEDS, POLL_KEY
from carbonmix.sources.files import scratch_space
from carbonmix.sources.store import ParquetStore
from carbonmix.sources.tables import TableSpec
from carbonmix.streaming.job import StreamJob

# Polls are bucketed by id range, and the ranges are assigned round-robin to 256 shards.
_POLL_ID_SHARD_EXPR = "pmod(shiftright(poll_id, 20), 256)"
_COMPLETE_POLLS = TableSpec(
    "complete_polls",
    "area_id bigint, poll_id bigint, fetched_at timestamp, generation_fetched_at timestamp, "
    "intensity_body string, generation_body string",
    "fetched_at",
    shard=_POLL_ID_SHARD_EXPR,
)

# Runs whose area and poll ids differ only in this many low bits share a state key, reducing UDF calls per batch.
_POLL_ID_GROUP_BITS = 8
_PAIR_SCHEMA = "area_id bigint, poll_id bigint, " + ", ".join(
    f"{feed}_micros bigint, {feed}_body string" for feed in FEEDS
)
_STATE_SCHEMA = "waiting string, finished array<string>"


class PairFeedsStream(StreamJob):
    """Pairs a stream of HTTP attempts into the `polls` table, writing each run once after both feeds succeed."""

    def __init__(self, store: ParquetStore, policy: RetryPolicy = RetryPolicy()):
        super().__init__(store.checkpoint("paired_runs"))
        self.polls = store.table(_COMPLETE_POLLS)
        self._policy = policy

    def prepare(self, stream: DataFrame) -> DataFrame:
        return pair_attempts(stream, self._policy)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_space(self.polls.spark) as materialize:
            paired = materialize(batch)
            # Compute id ranges per shard, so a late id only causes older files in its own shard to be scanned.
            id_ranges = (
                paired.groupBy(expr(_POLL_ID_SHARD_EXPR))
                .agg(F.min("poll_id"), F.max("poll_id"))
                .collect()
            )
            if not id_ranges:
                return
            in_range = any_of(
                (col("shard") == shard) & col("poll_id").between(*bounds)
                for shard, *bounds in id_ranges
            )
            existing = self.polls.read([str(shard) for shard, _, _ in id_ranges]).where(
                in_range
            )
            self.polls.append(materialize(paired.join(existing, POLL_KEY, "left_anti")))


def pair_attempts(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Pair a stream of HTTP attempts into complete polls, using the same success criteria as `resolve_responses`.

    Each run is evaluated at the end of a batch, using its attempts so far in request order. Attempts with an
    unknown feed, a null key or a null timestamp are dropped.
    """
    valid_responses = responses.dropna(
        subset=[*POLL_KEY, "requested_at", "response_id"]
    ).where(col("feed").isin(*FEEDS))
    attempts = valid_responses.select(
        *POLL_KEY,
        *(
            shiftright(name, _POLL_ID_GROUP_BITS).alias(f"{name}_range")
            for name in POLL_KEY
        ),
        "feed",
        unix_micros("requested_at").alias("micros"),
        "response_id",
        when(is_success(), col("body")).otherwise("").alias("body"),
    )
    paired = attempts.groupBy(
        *(f"{name}_range" for name in POLL_KEY)
    ).applyInPandasWithState(
        partial(_advance, n_allowed=policy.attempts),
        _PAIR_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return paired.select(
        "area_id",
        "poll_id",
        timestamp_micros("intensity_micros").alias("fetched_at"),
        timestamp_micros("generation_micros").alias("generation_fetched_at"),
        *(f"{feed}_body" for feed in FEEDS),
    )


def _advance(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, n_allowed: int
) -> Iterator[pd.DataFrame]:
    """Update the group state with new attempts and yield the polls they complete.

    `pending[run_key][feed]` holds the earliest attempts as [time, response id, body]. A failure has an empty body.
    """
    pending_json, finished = state.get if state.exists else ("{}", [])
    pending = json.loads(pending_json)
    finished = set(finished)
    updated_runs = {}
    for row in (row for frame in frames for row in frame.itertuples(index=False)):
        if (run_key := f"{row.area_id}/{row.poll_id}") in finished:
            continue
        updated_runs[run_key] = row.area_id, row.poll_id
        attempts = pending.setdefault(run_key, {feed: [] for feed in FEEDS})[row.feed]
        if [row.micros, row.response_id] not in (attempt[:2] for attempt in attempts):
            attempts[:] = sorted([*attempts, [row.micros, row.response_id, row.body]])[
                :n_allowed
            ]

    pairs = []
    for run_key, (area_id, poll_id) in updated_runs.items():
        pair, is_exhausted = {"area_id": area_id, "poll_id": poll_id}, False
        for feed, attempts in pending[run_key].items():
            if successes := [(micros, body) for micros, _, body in attempts if body]:
                pair[f"{feed}_micros"], pair[f"{feed}_body"] = successes[0]
            is_exhausted |= not successes and len(attempts) == n_allowed
        if is_complete := all(f"{feed}_body" in pair for feed in FEEDS):
            pairs.append(pair)
        if is_complete or is_exhausted:
            finished.add(run_key)
            del pending[run_key]
    if updated_runs:
        state.update((json.dumps(pending), sorted(finished)))
    if pairs:
        yield pd.DataFrame(pairs)
