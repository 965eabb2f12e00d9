"""Tests for backlog loading and the event-driven forecast service, using synthetic poll payloads."""

import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import onnxruntime
import pytest

from carbonmix.models.forecaster import ArrayForecaster
from carbonmix.operators.accuracy import get_latest_forecasts
from carbonmix.plans import loads_sql, streams
from carbonmix.plans.shared_sql import READINGS_CTE
from carbonmix.sources import landing
from carbonmix.streaming import backlog
from carbonmix.streaming.service import ForecastService, prune_superseded_forecasts
from tests.builders import at_hour, poll, polls, predictions, telemetry
from tests.compare import collect_sorted_rows, run_sql


def test_backlog_commits_incrementally_and_deduplicates_like_a_single_load(
    spark, store, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "progress"
    seen_files = set()
    batches_newest_first = [
        [poll(5, 1, 500), poll(6, 3, 600)],
        [poll(3, 1, 300), poll(4, 2, 400)],
        [poll(1, 1, 100)] * 2,
    ]
    for mtime, rows in enumerate(batches_newest_first, start=1):
        landing.land_polls(polls(spark, *rows).coalesce(1), str(landing_dir))
        (file,) = set(landing_dir.rglob("*.json")) - seen_files
        os.utime(file, (mtime, mtime))
        seen_files.add(file)

    def drain_backlog():
        lines_df = landing.stream_lines(spark, str(landing_dir), max_bytes=1)
        return backlog.load_backlog(lines_df, store, str(checkpoint_dir), max_polls=3)

    def simulate_crash(*_):
        raise OSError("the machine went down")

    loaders = iter([backlog.load_judged, simulate_crash])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went down"):
        patch.setattr(backlog, "load_judged", lambda *args: next(loaders)(*args))
        drain_backlog()
    assert len(list((checkpoint_dir / "decoding/commits").glob("[0-9]*"))) == 3
    assert collect_sorted_rows(store.run_log.read(), "poll_id") == [(1,), (3,)]

    assert [report.rows_logged for report in drain_backlog()] == [
        0,
        3,
    ] and drain_backlog() == []
    assert collect_sorted_rows(store.telemetry.read(), "ts", "overall_intensity") == [
        (at_hour(1), 100),
        (at_hour(2), 400),
        (at_hour(3), 600),
    ]


def test_running_service_forecasts_only_from_polled_hours(spark, store, tmp_path):
    store.telemetry.append(telemetry(spark, (1, 1, 0, 1)))
    sum_forecaster = ArrayForecaster(
        "total",
        lambda histories: np.tile(np.nansum(histories, 1, keepdims=True), 24),
        1,
    )
    landing.land_polls(
        polls(
            spark, poll(1, 3, 10), poll(2, 2, 100), poll(3, 1, 5000), poll(4, 4, 500)
        ),
        str(tmp_path),
    )
    queries = ForecastService(store, sum_forecaster).start(
        landing.stream_lines(spark, str(tmp_path)), "1 second", "1 second"
    )
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert set(
        collect_sorted_rows(store.predictions.read(), "origin_ts", "predicted")
    ) == {(at_hour(3), 11), (at_hour(2), 101), (at_hour(4), 611)}
    assert collect_sorted_rows(store.predictions.read(), "prediction_id") == [
        (id_,) for id_ in range(1, 73)
    ]


def test_service_matches_sequential_poll_processing(spark, data_dir):
    onnx_session = onnxruntime.InferenceSession(
        max(run_sql("FROM forecast_models", data_dir)[1])[2]
    )
    usable_rows = run_sql(
        f"WITH {READINGS_CTE} SELECT area_id, hour_ts, overall_intensity FROM usable",
        data_dir,
    )[1]
    known_readings = {(area, hour): value for area, hour, value in usable_rows}
    expected = {}
    forecasts_by_target = defaultdict(list)
    for area, hour, value, _ in run_sql(loads_sql.LOADED_HOURS_IN_ORDER, data_dir)[1]:
        n_history, forecast_mean = 0, None
        if value is not None and 0 <= value <= 1000:
            known_readings[area, hour] = value
            history = np.array(
                [
                    known_readings.get((area, hour - timedelta(hours=lag)), np.nan)
                    for lag in range(168)
                ][::-1],
                "f4",
            )
            if (n_history := np.isfinite(history).sum()) >= 24:
                forecast = onnx_session.run(None, {"history": history[None]})[0][
                    0
                ].astype(float)
                forecast_mean = pytest.approx(forecast.mean(), abs=1e-2)
                for horizon, predicted in enumerate(forecast, 1):
                    forecasts_by_target[area, hour + timedelta(hours=horizon)].append(
                        (hour, pytest.approx(predicted, abs=1e-2))
                    )
        expected[area, hour] = (n_history, forecast_mean, value)

    assert forecasts_by_target
    expected_rows = [
        (*key, *expected[key], *max(forecasts_by_target[key], default=(None, None)))
        for key in sorted(expected)
    ]
    assert (
        collect_sorted_rows(streams.live_forecast_service(spark, data_dir))
        == expected_rows
    )


def test_pruning_drops_superseded_forecasts_and_preserves_latest(spark):
    rows = [(model, origin, 24, 1.0) for model in ("a", None) for origin in range(23)]
    rows += [
        ("a", 22, 24, 2.0),
        ("a", 23, 24, None),
        ("a", 24, 24, 3.0),
        ("a", 1, 25, 4.0),
        ("b", 0, 24, 5.0),
    ]
    predictions_df = predictions(
        spark, *((n, *row) for n, row in enumerate(rows))
    ).coalesce(1)
    assert collect_sorted_rows(
        prune_superseded_forecasts(predictions_df), "prediction_id"
    ) == [(22,), (45,), (46,), (49,), (50,)]
    assert collect_sorted_rows(
        get_latest_forecasts(prune_superseded_forecasts(predictions_df))
    ) == collect_sorted_rows(get_latest_forecasts(predictions_df))
