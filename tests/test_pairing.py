"""Tests for the feed pairing stream: crash recovery, duplicates, late data and state cleanup. Bodies are synthetic."""

import json
import random

import pytest

from carbonmix import schemas
from carbonmix.operators.responses import complete_polls, resolve_responses
from carbonmix.sources.replay import split_into_batches, replay
from carbonmix.streaming.pairing import PairFeedsStream
from tests.builders import at_hour, frame
from tests.compare import collect_sorted_rows


def make_responses(spark, *rows):
    full_rows = [
        (hour, run_id, 1, feed, at_hour(hour), status, 1, str(hour))
        for run_id, feed, hour, status in rows
    ]
    return frame(spark, schemas.FEED_RESPONSES_SCHEMA, full_rows)


def get_buffered_bodies(spark, job):
    state_rows = (
        spark.read.format("statestore")
        .load(job.checkpoint)
        .select("value.groupState.waiting")
        .collect()
    )
    return {
        (run_key, body)
        for row in state_rows
        for run_key, feeds in json.loads(row.waiting).items()
        for attempts in feeds.values()
        for *_, body in attempts
    }


def test_feeds_pair_exactly_once_despite_delay_and_finished_runs_evict_bodies(
    spark, store, tmp_path
):
    job = PairFeedsStream(store)
    landing_dir = str(tmp_path / "attempts")
    original_process = job.process

    def process_then_crash(*args):
        original_process(*args)
        raise OSError("the machine went down")

    def deliver_with_crash_and_restart(*rows):
        make_responses(spark, *rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        stream_df = spark.readStream.schema(schemas.FEED_RESPONSES_SCHEMA).parquet(
            landing_dir
        )
        job.process = process_then_crash
        with pytest.raises(OSError, match="went down"):
            job.wait_for(job.catch_up(stream_df))
        job.process = original_process
        job.wait_for(job.catch_up(stream_df))

    deliver_with_crash_and_restart(
        (1, "generation", 0, 200), (2, "generation", 1, 200), (2, "intensity", 2, 500)
    )
    deliver_with_crash_and_restart()
    assert get_buffered_bodies(spark, job) == {("1/1", "0"), ("1/2", "1"), ("1/2", "")}
    deliver_with_crash_and_restart(
        (1, "intensity", 900, 200),
        (2, "intensity", 901, 500),
        (2, "intensity", 902, None),
    )
    deliver_with_crash_and_restart(
        (1, "intensity", 903, 200), (2, "intensity", 904, 200)
    )
    assert collect_sorted_rows(job.polls.read().drop("shard")) == [
        (1, 1, at_hour(900), at_hour(0), "900", "0")
    ]
    deliver_with_crash_and_restart(
        (3, "intensity", 905, 200),
        (3, "generation", 906, 200),
        (4, "intensity", 907, 200),
    )
    assert job.polls.read().count() == 2
    assert get_buffered_bodies(spark, job) == {("1/4", "907")}


def test_streaming_pairing_matches_batch_on_random_attempts_with_duplicates(
    spark, store
):
    rng = random.Random(1)
    run_ids = [-(2**63), -1, *range(0, 3000, 30), 2**63 - 2, 2**63 - 1]
    rows = [
        (
            rng.choice(run_ids),
            rng.choice([*schemas.FEEDS, "other"]),
            hour,
            rng.choice([200, 429, 500, None]),
        )
        for hour in range(1200)
    ]
    attempts_df = make_responses(spark, *rows, *rows[::7])
    job = PairFeedsStream(store)
    replay(job.catch_up, split_into_batches(attempts_df, "requested_at"))
    expected = collect_sorted_rows(complete_polls(resolve_responses(attempts_df)))
    assert (
        len(expected) > 10
        and collect_sorted_rows(job.polls.read().drop("shard")) == expected
    )
