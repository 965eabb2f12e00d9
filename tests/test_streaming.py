"""Tests for streaming jobs with late data, duplicates, restarts and replayed batches. Payloads are synthetic."""

from pathlib import Path

import pytest

from carbonmix import schemas
from carbonmix.jobs.ingest import StoreWriteError
from carbonmix.jobs.upkeep import repair_invalid_hours
from carbonmix.models.forecaster import ArrayForecaster
from carbonmix.operators.accuracy import forecast_pairs
from carbonmix.sources.files import materialize
from carbonmix.sources.replay import replay
from carbonmix.sources.store import Store
from carbonmix.sources.tables import ReadOnlyTable
from carbonmix.streaming.forecast import (
    ForecastErrorStream,
    ForecastStream,
    union_actuals_and_forecasts,
)
from carbonmix.streaming.ingest import IngestStream
from carbonmix.streaming.job import StreamJob
from carbonmix.streaming.monitors import IncidentStream, QualityMonitor, TileStream
from tests import builders
from tests.builders import (
    SHARE_VALUES,
    at_hour,
    frame,
    poll,
    polls,
    predictions,
    telemetry,
)
from tests.compare import collect_sorted_rows
from tests.test_upkeep import make_staged_readings


def process_batches_twice(job, *batches):
    """Process each batch twice to simulate a crash before the checkpoint is committed."""
    for batch_id, batch in enumerate(batches):
        job.process(batch, batch_id)
        job.process(batch, batch_id)


def follow(job, store, *batches):
    """Append each telemetry batch to the store and run the job until it has caught up."""
    for batch in batches:
        store.telemetry.append(batch)
        job.wait_for(job.catch_up(store.telemetry.stream()))


def process_with_restarts(job, store, *batches):
    """Crash and restart the job after each batch.

    Equivalent of `process_batches_twice` for stateful jobs, which need a real query restart.
    """
    original_process = job.process

    def process_then_crash(*args):
        original_process(*args)
        raise OSError("the machine went down")

    for batch in batches:
        job.process = process_then_crash
        with pytest.raises(OSError, match="went down"):
            follow(job, store, batch)
        job.process = original_process
        job.wait_for(job.catch_up(store.telemetry.stream()))


def get_state_size_bytes(spark, job):
    state_df = spark.read.format("statestore").load(job.checkpoint)
    return state_df.selectExpr("sum(length(value.groupState.readings))").first()[0]


class RecordingJob(StreamJob):
    def __init__(self, checkpoint):
        super().__init__(checkpoint)
        self.seen = []

    def process(self, batch, batch_id):
        self.seen.append((batch_id, collect_sorted_rows(batch, "id")))


def test_restart_resumes_after_last_batch(spark, store):
    job = RecordingJob(store.checkpoint("test"))
    replay(job.catch_up, [spark.range(2), spark.range(2, 3)])
    assert job.seen == [(0, [(0,), (1,)]), (1, [(2,)])]


def test_running_job_processes_appended_rows(spark, store):
    store.ensure_tables()
    job = RecordingJob(store.checkpoint("test"))
    query = job.start(store.telemetry.stream(), every="200 milliseconds")
    try:
        for id_ in (1, 2):
            store.telemetry.append(telemetry(spark, (id_, 1, 24 * id_, 100)))
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.seen == [(0, [(1,)]), (1, [(2,)])]


def test_ingest_keeps_first_arrival_per_hour_and_accepts_late_polls(spark, store):
    job = IngestStream(store, store.checkpoint("ingest"))
    first_poll = poll(1, 10, 100, fetched=11)
    replay(
        job.catch_up,
        [
            polls(spark, first_poll),
            polls(spark, first_poll, poll(2, 10, 200, fetched=10), poll(3, -900, 300)),
        ],
    )
    assert collect_sorted_rows(store.telemetry.read(), "ts", "overall_intensity") == [
        (at_hour(-900), 300),
        (at_hour(10), 100),
    ]
    assert collect_sorted_rows(store.run_log.read(), "poll_id", "status") == [
        (1, "success"),
        (2, "skipped"),
        (3, "success"),
    ]


def test_batch_fails_when_run_log_write_fails(spark, store):
    job = IngestStream(
        Store(store.telemetry, ReadOnlyTable(store.run_log)), store.checkpoint("ingest")
    )
    with pytest.raises(StoreWriteError):
        job.process(polls(spark, poll(1, 10)), 0)


def test_late_reading_triggers_new_forecast_without_changing_existing_ones(
    spark, store
):
    job = ForecastStream(store)
    process_with_restarts(
        job,
        store,
        telemetry(spark, (1, 1, 23, 10), (2, 1, 25, 5000)),
        telemetry(spark, (3, 1, 24, 30), (4, 1, 25.5, 40), (5, 1, None, 50)),
    )
    assert collect_sorted_rows(
        job.predictions.read(), "origin_ts", "horizon", "predicted"
    ) == [
        (at_hour(23), 24, 10.0),
        (at_hour(24), 23, 10.0),
        (at_hour(24), 24, 30.0),
        (at_hour(25), 22, 10.0),
        (at_hour(25), 24, 5000.0),
    ]


def test_custom_model_receives_one_week_of_usable_history(spark, store):
    job = ForecastStream(
        store,
        ArrayForecaster(
            "oldest_day", lambda histories: histories[:, :24], min_present=2
        ),
    )
    follow(
        job,
        store,
        telemetry(spark, (1, 1, 1, 10), (2, 1, 2, 5000)),
        telemetry(spark, (3, 1, 168, 30)),
    )
    assert collect_sorted_rows(
        job.predictions.read(), "origin_ts", "horizon", "predicted"
    ) == [(at_hour(168), 1, 10.0)]


def test_only_late_readings_trigger_history_lookup_and_state_is_bounded(
    spark, store, monkeypatch
):
    def make_hourly_telemetry(start, stop):
        return telemetry(
            spark, *((hour, 1, hour, hour) for hour in range(start, stop) if hour != 30)
        )

    job, history_lookups = ForecastStream(store), []
    original_read = job.history.read
    monkeypatch.setattr(
        job.history,
        "read",
        lambda days: history_lookups.append(days) or original_read(days),
    )
    follow(
        job,
        store,
        make_hourly_telemetry(0, 100).union(telemetry(spark, (-1, 1, 90_000, 1))),
    )
    initial_state_size = get_state_size_bytes(spark, job)
    follow(job, store, make_hourly_telemetry(100, 200))
    assert (
        history_lookups == [] and get_state_size_bytes(spark, job) == initial_state_size
    )

    follow(
        job,
        store,
        telemetry(spark, (900, 1, 30, 30), (901, 1, 31, 777), (902, 1, 200, 200)),
    )
    assert history_lookups == [["2025-03-08", "2025-03-09"]]
    forecasts = collect_sorted_rows(
        job.predictions.read(), "origin_ts", "horizon", "predicted"
    )
    for hour in (30, 31, 200):
        history = [
            past_hour
            for past_hour in range(hour - 23, hour + 1)
            if (hour, past_hour) != (31, 30)
        ]
        assert [
            value for origin, _, value in forecasts if origin == at_hour(hour)
        ] == history


def test_errors_are_updated_when_forecast_is_reissued(spark, store):
    job = ForecastErrorStream(store)
    process_batches_twice(
        job,
        union_actuals_and_forecasts(
            telemetry(spark, (1, 1, 1, 100)),
            predictions(spark, (1, "a", 0, 1, 900.0), (2, "a", 6, 30, 170.0)),
        ),
        union_actuals_and_forecasts(
            telemetry(spark, (2, 1, 30, 200), (3, 1, 1, 7)),
            predictions(spark, (3, "a", 0, 1, 110.0)),
        ),
    )
    assert collect_sorted_rows(job.errors()) == [(1, "a", 2, -10.0, 20.0)]


def test_quality_monitor_counts_each_record_once(spark, store):
    fresh_row = (1, 1, at_hour(2), at_hour(0.5), 1.0, *SHARE_VALUES)
    stale_row = (2, 1, at_hour(2.1), at_hour(0.5), 1.0, *SHARE_VALUES)
    batches = [[fresh_row, (3, 1, at_hour(900))], [fresh_row, stale_row]]
    job = QualityMonitor(store)
    process_batches_twice(
        job, *(frame(spark, schemas.STAGED_READINGS_SCHEMA, rows) for rows in batches)
    )
    assert collect_sorted_rows(job.counts.read().drop("utc_day")) == [
        (at_hour(2), 2, 0, 1),
        (at_hour(900), 1, 1, 0),
    ]


def test_tiles_include_late_readings_only_within_window(spark, store):
    job = TileStream(store)
    process_with_restarts(
        job,
        store,
        telemetry(
            spark, (1, 1, 30, 100), (2, 1, 31, None), (3, 2, 0, 7), (4, 3, 0, -1)
        ),
        telemetry(
            spark, (5, 1, 31, 900), (6, 1, 7, 200), (7, 1, 6, 900), (8, 3, 0, 900)
        ),
    )
    assert collect_sorted_rows(job.tiles()) == [
        (1, at_hour(30), 100, 2, 150.0, 100, 200),
        (2, at_hour(0), 7, 1, 7.0, 7, 7),
    ]


def test_late_failure_merges_two_incidents_across_midnight(spark, store):
    def make_runs(*rows):
        return frame(
            spark,
            schemas.ETL_RUNS_SCHEMA,
            [(id_, 1, at_hour(hour), status) for id_, hour, status in rows],
        )

    job = IncidentStream(store)
    process_batches_twice(
        job,
        make_runs(
            (1, -100, "failure"),
            (2, 23.5, "failure"),
            (3, 25.5, "partial"),
            (4, 26.51, "failure"),
        ),
        make_runs((5, 24, "success")),
        make_runs((6, 24.5, "failure"), (7, 24.5, "failure")),
    )
    assert collect_sorted_rows(
        job.incidents.read(), "started_at", "ended_at", "n_failures"
    ) == [
        (at_hour(-100), at_hour(-100), 1),
        (at_hour(23.5), at_hour(25.5), 4),
        (at_hour(26.51), at_hour(26.51), 1),
    ]


@pytest.mark.parametrize("started_before_repair", [False, True])
def test_downstream_jobs_use_repaired_values(spark, store, started_before_repair):
    store.telemetry.append(telemetry(spark, (1, 1, 0, 100), (2, 1, 1, 5000)))
    store.predictions.append(predictions(spark, (1, "a", 0, 1, 210.0)))
    tile_job = TileStream(store)
    forecast_job = ForecastStream(store)
    error_job = ForecastErrorStream(store)

    def run_jobs():
        queries = [
            job.catch_up(store.telemetry.stream()) for job in (tile_job, forecast_job)
        ]
        queries.append(
            error_job.catch_up(
                union_actuals_and_forecasts(
                    store.telemetry.stream(), store.predictions.stream()
                )
            )
        )
        for query in queries:
            query.awaitTermination()

    if started_before_repair:
        run_jobs()
    repair_invalid_hours(make_staged_readings(spark, (1, 5, 1, 200.0)), store.telemetry)
    store.telemetry.append(telemetry(spark, (3, 1, 2, None)))
    run_jobs()
    assert collect_sorted_rows(tile_job.tiles(), "latest_intensity", "n_hours") == [
        (200, 2)
    ]
    assert collect_sorted_rows(error_job.errors().filter("model = 'a'"), "bias") == [
        (10.0,)
    ]
    forecasts = collect_sorted_rows(
        store.predictions.read(), "origin_ts", "target_ts", "predicted"
    )
    assert (at_hour(2), at_hour(25), 200.0) in forecasts and (
        (at_hour(1), at_hour(25), 5000.0) in forecasts
    ) == started_before_repair


def test_single_area_update_rewrites_only_its_tile_shard(spark, store):
    job = TileStream(store)
    follow(job, store, telemetry(spark, *((area, area, 0, 100) for area in range(20))))
    files_before = set(job.table.read().inputFiles())
    follow(
        job,
        store,
        telemetry(spark, (99, 7, 1, 300), (100, 8, 0.5, 900), (101, 9, -24, 900)),
    )
    assert len(list(Path(job.table.path).rglob("*.parquet"))) == len(files_before)
    assert (
        len(files_before) > 5
        and len(set(job.table.read().inputFiles()) - files_before) == 1
    )
    assert collect_sorted_rows(job.tiles(), "area_id", "mean_24h") == [
        (area, 200 if area == 7 else 100) for area in range(20)
    ]


def test_errors_are_recomputed_only_for_areas_in_batch(spark, store, monkeypatch):
    job = ForecastErrorStream(store)
    recomputed_areas = []
    job.process(
        union_actuals_and_forecasts(
            telemetry(spark, (1, 1, 1, 100)), predictions(spark, (1, "a", 0, 1, 110.0))
        ),
        0,
    )

    def spy_forecast_pairs(telemetry_df, *args):
        recomputed_areas.extend(collect_sorted_rows(telemetry_df, "area_id"))
        return forecast_pairs(telemetry_df, *args)

    monkeypatch.setattr(
        "carbonmix.streaming.forecast.forecast_pairs", spy_forecast_pairs
    )
    job.process(
        union_actuals_and_forecasts(
            telemetry(spark, (2, 2, 1, 100)), predictions(spark)
        ),
        1,
    )
    assert recomputed_areas == [(2,)] and collect_sorted_rows(job.errors()) == [
        (1, "a", 1, 10.0, 10.0)
    ]


def test_late_failure_rewrites_only_affected_day_partition(spark, store):
    job = IncidentStream(store)
    job.process(
        builders.runs(
            spark,
            *((0, area, hour, "failure") for area in (1, 2) for hour in (5, 30, 55)),
        ),
        0,
    )
    later_day_files = job.incidents.read(job.incidents.days()[1:]).inputFiles()
    job.process(builders.runs(spark, (1, 1, 5.5, "failure")), 1)
    assert job.incidents.read(job.incidents.days()[1:]).inputFiles() == later_day_files
    assert [
        count for *_, count in collect_sorted_rows(job.incidents.read().drop("utc_day"))
    ] == [2, 1, 1, 1, 1, 1]


def test_histories_and_forecasts_are_not_exploded_before_append(
    spark, store, monkeypatch
):
    job, row_counts = ForecastStream(store), []
    original_process = job.process
    original_append = job.predictions.append

    def record_row_count(df):
        df = materialize(df, spark=spark)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(
        job,
        "process",
        lambda batch, batch_id: original_process(record_row_count(batch), batch_id),
    )
    monkeypatch.setattr(
        job.predictions, "append", lambda df: original_append(record_row_count(df))
    )
    follow(
        job,
        store,
        builders.make_telemetry_series(spark, {hour: hour for hour in range(300)}),
    )
    assert row_counts == [2, 300]
    expected = [
        (at_hour(hour), horizon, hour + horizon - 24)
        for hour in range(300)
        for horizon in range(max(24 - hour, 1), 25)
    ]
    assert (
        collect_sorted_rows(job.predictions.read(), "origin_ts", "horizon", "predicted")
        == expected
    )
