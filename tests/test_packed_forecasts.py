"""Tests that forecasts and histories packed into arrays give the same results as row-by-row processing."""

import numpy as np
import pytest
from pyspark.sql.functions import rand

from carbonmix.functions.clock import hour_number
from carbonmix.functions.series import attach_history
from carbonmix.jobs import forecasting
from carbonmix.models.baselines import SeasonalNaive
from carbonmix.models.contexts import with_n_present
from carbonmix.models.forecaster import ArrayForecaster
from carbonmix.operators.accuracy import compute_errors_by_area_and_horizon
from carbonmix.operators.readings import readings
from tests.builders import at_hour, frame, predictions, make_telemetry_series
from tests.compare import collect_sorted_rows


def build_forecast_contexts(telemetry_df, history_hours):
    readings_df = readings(telemetry_df)
    origins_df = readings_df.selectExpr("area_id", "hour_ts AS origin_ts")
    return with_n_present(
        attach_history(
            origins_df, readings_df, history_hours, history="overall_intensity"
        )
    )


@pytest.mark.parametrize(
    "model",
    [
        SeasonalNaive(),
        ArrayForecaster("steep", lambda histories: histories * 33.3 - 99, 1, 24),
    ],
)
def test_packed_forecasts_are_stored_as_unpacked_rows_with_consecutive_ids(
    spark, store, model
):
    contexts_df = build_forecast_contexts(
        make_telemetry_series(
            spark, {hour: hour for hour in [*range(50), 95, 144] if hour % 7}
        ),
        24,
    )
    store.predictions.append(predictions(spark, (9, "other", 0, 1, 1.0)))
    write_result = store.predictions.append(model.forecast(contexts_df, packed=True))
    expected_df = model.forecast(contexts_df)
    appended_df = store.predictions.read().filter("model != 'other'")
    assert collect_sorted_rows(
        appended_df, *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    assert [
        id_ for (id_,) in collect_sorted_rows(appended_df, "prediction_id")
    ] == list(write_result.new_ids)
    assert write_result.new_ids == range(10, 10 + write_result.n_rows)
    assert all(
        target.date() == day
        for target, day in collect_sorted_rows(appended_df, "target_ts", "utc_day")
    )


def test_backfill_passes_one_packed_row_per_origin_to_append(spark, store, monkeypatch):
    input_row_counts = []
    original_append = store.predictions.append
    monkeypatch.setattr(
        store.predictions,
        "append",
        lambda df: input_row_counts.append(df.count()) or original_append(df),
    )
    constant_forecaster = ArrayForecaster(
        "flat", lambda histories: np.ones((len(histories), 24)), min_present=1
    )
    write_result = forecasting.backfill_missed_forecasts(
        make_telemetry_series(spark, dict.fromkeys(range(30), 5)),
        constant_forecaster,
        store.predictions,
    )
    assert (input_row_counts, write_result.n_rows) == ([30], 30 * 24)


def test_attach_history_returns_full_windows_across_block_boundaries_and_gaps(spark):
    values = {hour: hour if hour % 11 else None for hour in [*range(0, 1200, 3), 5000]}
    hours = [*range(-2, 1400), 5000, 9000]
    origins_df = frame(
        spark,
        "area_id bigint, origin_ts timestamp",
        [(1, at_hour(hour)) for hour in hours * 2],
    )
    histories_df = attach_history(
        origins_df,
        readings(make_telemetry_series(spark, values)),
        168,
        history="overall_intensity",
    )
    histories = (
        histories_df.orderBy(hour_number("origin_ts")).toArrow()["history"].to_pylist()
    )
    assert histories == [
        [values.get(past_hour) for past_hour in range(hour - 167, hour + 1)]
        for hour in hours
    ]


def test_error_metrics_count_duplicate_forecasts_and_join_on_exact_hours(spark):
    forecast_rows = [
        (0, 1, 12.0),
        (0, 1, 16.0),
        (23, 24, None),
        (0.5, 1.5, 2.0),
        (1, 2, 6.0),
        (99, 100, 4.0),
    ]
    forecasts_df = predictions(
        spark, *((n, "a", *row) for n, row in enumerate(forecast_rows))
    ).orderBy(rand(0))
    errors_df = compute_errors_by_area_and_horizon(
        make_telemetry_series(spark, {1: 10, 2: 5000, 24: 7}), forecasts_df
    )
    assert collect_sorted_rows(errors_df) == [
        (1, 1, 6, at_hour(0), at_hour(99), 8.0, 2, 4.0)
    ]
