"""Tests for ingestion: hourly deduplication, run logging, idempotency and failure handling."""

from math import nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from carbonmix.jobs.ingest import LoadOptions, StoreWriteError, load_polls
from carbonmix.sources.store import QUARANTINE, DatabaseStore, Store, create_temp_store
from carbonmix.sources.tables import ReadOnlyTable
from tests.builders import (
    at_hour,
    generation_body,
    intensity_body,
    poll,
    polls,
    telemetry,
)
from tests.compare import assert_same_rows, collect_sorted_rows

EXPECTED_STATUS_BY_POLL = {
    poll(1, 9.5, 100): "skipped",
    poll(2, 10, 1500): "success",
    poll(3, 10.5, 180): "skipped",
    (4, 1, at_hour(20.004), '{"data":[]}', "{}"): "failure",
    poll(5, 11.5, "200"): "success",
    poll(6, 3, None): "success",
    poll(7, 12, "abc"): "partial",
    poll(8, 12.5, 251.5): "success",
    poll(9, 12.5, "abc"): "skipped",
    poll(10, 13, True): "failure",
    poll(11, 13, 250.5): "success",
}
EXPECTED_TELEMETRY = [
    (at_hour(3), None),
    (at_hour(9.25), 99),
    (at_hour(10), 1500),
    (at_hour(11), 200),
    (at_hour(12), 252),
    (at_hour(13), 250),
]


@pytest.fixture(params=["parquet", "database"])
def seeded(spark, database, request):
    """Return a Parquet or database store seeded with one off-the-hour row whose ID collides with a poll ID."""
    if request.param == "parquet":
        store = create_temp_store(spark)
    else:
        store = DatabaseStore(spark, database)
    store.ensure_tables()
    store.telemetry.append(telemetry(spark, (5, 1, 9.25, 99)))
    return store


def get_final_statuses(store):
    return [
        status
        for _, status in collect_sorted_rows(
            store.run_log.read().filter("is_final"), "poll_id", "status"
        )
    ]


def assert_polls_loaded(store):
    assert get_final_statuses(store) == list(EXPECTED_STATUS_BY_POLL.values())
    assert (
        collect_sorted_rows(store.telemetry.read(), "ts", "overall_intensity")
        == EXPECTED_TELEMETRY
    )
    for table in (store.telemetry, store.run_log):
        ids = collect_sorted_rows(table.read(), "id")
        assert len(set(ids)) == len(ids)


def test_lookup_failure_is_logged_as_write_failure(spark, store, monkeypatch):
    def failing_read(days):
        raise ConnectionError("no route to the store")

    monkeypatch.setattr(store.telemetry, "read", failing_read)
    with pytest.raises(StoreWriteError):
        load_polls(polls(spark, poll(1, 10), poll(2, 10, 1500)), store)
    message = "Database write failed: no route to the store"
    assert collect_sorted_rows(
        store.run_log.read(), "status", "error_message", "is_final"
    ) == [
        ("failure", message, False),
        ("partial", message, False),
    ]


def test_run_log_write_failure_is_reported_and_keeps_inserted_rows(spark, store):
    report = load_polls(
        polls(spark, poll(1, 10)), Store(store.telemetry, ReadOnlyTable(store.run_log))
    )
    assert (report.rows_inserted, report.log_error) == (1, "the table is read-only")
    assert store.telemetry.read().count() == 1


def test_logged_insert_counts_are_accurate_for_duplicate_poll_ids(spark, store):
    load_polls(
        polls(
            spark,
            poll(7, 10, fetched=11),
            poll(7, 10, fetched=12),
            poll(7, 15, fetched=15),
        ),
        store,
    )
    load_polls(polls(spark, poll(7, 10, fetched=10)), store)
    log_rows = collect_sorted_rows(
        store.run_log.read(), "run_timestamp", "rows_inserted"
    )
    assert (
        log_rows
        == [(at_hour(10), 0), (at_hour(11), 1), (at_hour(12), 0), (at_hour(15), 1)]
        and store.telemetry.read().count() == 2
    )


def test_strict_load_quarantines_invalid_polls_and_inserts_later_valid_poll(
    spark, store
):
    quarantine = store.table(QUARANTINE)
    polls_df = polls(
        spark,
        poll(1, 10, 1500),
        poll(2, 10, 180),
        poll(3, 10, gas=101),
        poll(4, 11, True),
        (5, 1, at_hour(0)),
    )
    for _ in range(2):
        load_polls(polls_df, store, LoadOptions(quarantine))
        assert get_final_statuses(store) == [
            "partial",
            "success",
            "partial",
            "failure",
            "failure",
        ]
        assert collect_sorted_rows(store.telemetry.read(), "poll_id") == [(2,)]
        assert collect_sorted_rows(
            quarantine.read(), "poll_id", "failed_step", "intensity_body"
        ) == [
            (1, "validate", intensity_body(10, 1500)),
            (3, "validate", intensity_body(10)),
            (4, "write", intensity_body(11, True)),
            (5, "extract", None),
        ]


def test_convert_offset_normalises_timestamps_to_utc(spark, store):
    offset_poll = (
        1,
        1,
        at_hour(15),
        intensity_body("2025-03-08T14:30+01:00"),
        generation_body(gas="NaN"),
    )
    load_polls(polls(spark, offset_poll), store, LoadOptions(convert_offset=True))
    assert_same_rows(
        collect_sorted_rows(store.telemetry.read(), "ts", "fuel_gas_perc"),
        [(at_hour(13), nan)],
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3),
            st.integers(1, 2),
            st.integers(22, 26),
            st.sampled_from([7, 5000, "x", True]),
        ),
        min_size=20,
        max_size=60,
    ),
    st.integers(0, 20),
)
def test_batch_loads_in_fetch_order_match_sequential_processing(
    spark, specs, split_index
):
    ordered_specs = sorted(
        (fetched, poll_id, *rest) for poll_id, (fetched, *rest) in enumerate(specs)
    )
    inserted_keys, expected = set(), {}
    for _, poll_id, area, hour, value in ordered_specs:
        status_if_new = {"x": "partial", True: "failure"}.get(value, "success")
        expected[poll_id] = (
            "skipped" if (area, hour) in inserted_keys else status_if_new
        )
        if expected[poll_id] == "success":
            inserted_keys.add((area, hour))

    store = create_temp_store(spark)
    rows = [
        poll(poll_id, hour, value, area, fetched)
        for fetched, poll_id, area, hour, value in ordered_specs
    ]
    for batch in (rows[:split_index], rows[split_index:]):
        load_polls(polls(spark, *batch), store)
    assert (
        dict(collect_sorted_rows(store.run_log.read(), "poll_id", "status")) == expected
    )
    assert collect_sorted_rows(store.telemetry.read(), "area_id", "ts") == sorted(
        (area, at_hour(hour)) for area, hour in inserted_keys
    )
