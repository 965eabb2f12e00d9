"""Tests for the proportional fairness of the schedule and the positions it assigns to documents."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbonmix.llm import mixing
from carbonmix.llm.mixing import PLACE_COLUMNS, mix_sources
from carbonmix.llm.pfair import Schedule
from tests.llm.corpus import records, table, with_conflicting_columns

SOURCE_SIZES = {"hot": 400, "books": 90, None: 33, "tiny": 1}


def make_corpus(spark, n_partitions=3):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return table(
        spark,
        [(doc_id, None, None, source, None) for doc_id, source in enumerate(sources)],
        n_partitions,
    )


def in_order(mixed_df):
    rows = sorted(records(mixed_df), key=lambda row: row["position"])
    assert [row["position"] for row in rows] == list(range(len(rows)))
    return rows


def assign_slots_by_frame(weights, n_slots, frame_slots):
    """Return the source assigned to each slot, scheduling one frame at a time."""
    schedule = Schedule(weights)
    frames = [
        range(n_slots)[start : start + frame_slots]
        for start in range(0, n_slots, frame_slots)
    ]
    frame_states = zip(
        frames,
        schedule.ahead_at_starts(frames, map(schedule.room_to_be_ahead, frames)),
        strict=True,
    )
    return [
        source
        for frame, ahead in frame_states
        for source, *_ in schedule.fill(frame, ahead)
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.integers(1, 40) | st.integers(1, 3000), min_size=1, max_size=9),
    st.integers(1, 30),
)
def test_framed_schedule_matches_sequential_schedule_with_lag_below_one_block(
    quotas, frame_slots
):
    shares = [Fraction(quota, sum(quotas)) for quota in quotas]
    slot_counts = [0] * len(quotas)
    for slot, source in enumerate(assign_slots_by_frame(quotas, 150, frame_slots)):
        released = [
            n
            for n, share in enumerate(shares)
            if math.floor(slot_counts[n] / share) <= slot
        ]
        assert source == min(
            released, key=lambda n: math.ceil((slot_counts[n] + 1) / shares[n])
        )
        slot_counts[source] += 1
        assert all(
            abs(count - share * (slot + 1)) < 1
            for count, share in zip(slot_counts, shares, strict=True)
        )


def test_many_low_weight_sources_do_not_exceed_their_share():
    slot_counts = Counter()
    for elapsed, source in enumerate(
        assign_slots_by_frame([0.99, *[0.0000005] * 20_000], 60_000, 16_384), start=1
    ):
        slot_counts[source] += 1
        assert abs(100 * slot_counts[0] - 99 * elapsed) < 100
    assert sorted(slot_counts.values()) == [1] * 600 + [59_400]


def test_mix_includes_every_document_and_respects_weights(spark):
    rows = in_order(mix_sources(make_corpus(spark), block_size=4))
    assert sorted(row["doc_id"] for row in rows if row["epoch"] == 0) == list(
        range(sum(SOURCE_SIZES.values()))
    )
    assert (
        len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
        and rows[-1]["epoch"] == 0
    )
    assert all(
        row["release"] <= row["slot"] == row["position"] // 4 < row["deadline"]
        for row in rows
    )

    weights = {row["source"]: row["target_weight"] for row in rows}
    total = sum(size**0.7 for size in SOURCE_SIZES.values())
    assert weights == pytest.approx(
        {source: size**0.7 / total for source, size in SOURCE_SIZES.items()}, abs=1e-12
    )
    source_counts = Counter()
    for prefix_length, row in enumerate(rows, 1):
        source_counts[row["source"]] += 1
        assert all(
            abs(source_counts[source] - weight * prefix_length) < 4
            for source, weight in weights.items()
        )
    assert (
        in_order(
            mix_sources(
                make_corpus(spark, n_partitions=1), block_size=4, frame_slots=50
            )
        )
        == rows
    )


def test_mix_with_explicit_weights_can_stop_before_any_document_repeats(spark):
    weights = {"hot": 3, None: 1, "absent": 5}
    rows = in_order(
        mix_sources(make_corpus(spark), weights, block_size=1, until="first_used")
    )
    assert Counter(row["source"] for row in rows[:132]) == {"hot": 99, None: 33}
    assert len({row["doc_id"] for row in rows}) == len(rows) < 136


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(None, None, None, "a", None)] * 3 + [(1, "x" * 200_000, "en", "a", 1)] * 2
    mixed_df = mix_sources(
        with_conflicting_columns(
            table(spark, rows), "position", "rank", "row", "stream", "size"
        )
    )
    assert mixed_df.columns[5:] == [
        "input_position",
        "rank",
        "row",
        "stream",
        "size",
        *PLACE_COLUMNS,
    ]
    assert Counter((row["doc_id"], row["rank"]) for row in in_order(mixed_df)) == {
        (None, "extra"): 3,
        (1, "extra"): 2,
    }


def test_positions_of_duplicate_ids_are_independent_of_input_order(spark):
    rows = [(None, text, None, "a", None) for text in "abcdef"]
    assert in_order(mix_sources(table(spark, rows, 1))) == in_order(
        mix_sources(table(spark, rows[::-1], 1))
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="over 3 sources"):
        mix_sources(make_corpus(spark))
