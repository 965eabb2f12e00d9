"""Tests for downstream views and exports, and for forecasts from pretrained or custom models."""

import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import onnxruntime
import pytest

from carbonmix.jobs import forecasting, store_views, upkeep
from carbonmix.models import pretrained
from carbonmix.models.forecaster import ArrayForecaster
from carbonmix.plans import models
from carbonmix.plans.shared_sql import READINGS_CTE
from carbonmix.sources import inputs
from tests.builders import at_hour, predictions, runs, make_telemetry_series
from tests.compare import collect_sorted_rows, run_sql
from tests.test_upkeep import make_staged_readings


def test_views_published_on_empty_store_reflect_appends_and_repairs(spark, store):
    other_session = spark.newSession()
    for _ in range(2):
        store_views.publish_store_views(store)
    store_views.attach_store_views(other_session, store.root)

    def query_view():
        return collect_sorted_rows(
            other_session.sql("SELECT overall_intensity FROM last_24_hours")
        )

    assert query_view() == []
    store.telemetry.append(make_telemetry_series(spark, {0: 5000}))
    assert query_view() == [(5000,)]
    upkeep.repair_invalid_hours(
        make_staged_readings(spark, (1, 5, 0, 200.0)), store.telemetry
    )
    assert query_view() == [(200,)]
    store.telemetry.append(make_telemetry_series(spark, {1: 300}).drop("id"))
    assert query_view() == [(200,), (300,)]


def test_latest_pretrained_model_forecasts_from_last_week_per_area(
    spark, small_data_dir
):
    _, model_name, model_file = max(run_sql("FROM forecast_models", small_data_dir)[1])
    onnx_session = onnxruntime.InferenceSession(model_file)
    readings_by_area = defaultdict(dict)
    usable_rows = run_sql(
        f"WITH {READINGS_CTE} SELECT area_id, hour_ts, overall_intensity FROM usable",
        small_data_dir,
    )[1]
    for area, hour, value in usable_rows:
        readings_by_area[area][hour] = value
    expected = {}
    for area, readings in readings_by_area.items():
        history = np.array(
            [
                readings.get(max(readings) - timedelta(hours=lag), np.nan)
                for lag in range(167, -1, -1)
            ],
            "f4",
        )
        if np.isfinite(history).sum() >= 24:
            forecast = onnx_session.run(None, {"history": history[None]})[0][0]
            expected |= {
                (area, model_name, max(readings), horizon): value
                for horizon, value in enumerate(forecast, 1)
            }
    columns = ("area_id", "model", "origin_ts", "horizon", "predicted")
    actual_rows = collect_sorted_rows(
        models.forecast_pretrained_model(spark, small_data_dir), *columns
    )
    assert expected and {row[:4]: row[4] for row in actual_rows} == pytest.approx(
        expected, abs=1e-2
    )


def test_rejects_model_too_large_to_broadcast(spark, small_data_dir, monkeypatch):
    monkeypatch.setattr(pretrained, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="broadcast"):
        pretrained.load_latest_forecaster(inputs.forecast_models(spark, small_data_dir))
    with pytest.raises(ValueError, match="broadcast"):
        pretrained.load_pretrained_forecaster(
            spark, os.path.join(small_data_dir, "areas.parquet")
        )


def test_backfill_forecasts_only_missed_origins_and_is_idempotent(spark, store):
    last_value_forecaster = ArrayForecaster(
        "newest", lambda histories: np.tile(histories[:, -1:], 24), min_present=2
    )
    telemetry_df = make_telemetry_series(spark, {0: 10, 1: 20, 2: 30, 3: 5000, 4: 50})
    store.predictions.append(
        predictions(
            spark, (7, "a", 1, 2, 1.0), (8, "a", 2, 2, 1.0), (9, "a", 4, 5, None)
        )
    )
    appended_counts = [
        forecasting.backfill_missed_forecasts(
            telemetry_df, last_value_forecaster, store.predictions
        ).n_rows
        for _ in range(2)
    ]
    backfilled_df = store.predictions.read().where("model = 'newest'")
    assert appended_counts == [48, 0] and set(
        collect_sorted_rows(backfilled_df, "origin_ts", "predicted")
    ) == {(at_hour(2), 30), (at_hour(4), 50)}
    assert collect_sorted_rows(store.predictions.read(), "prediction_id") == [
        (id_,) for id_ in range(7, 58)
    ]


def test_missing_predictions_from_custom_model_are_filled(spark, data_dir):
    seasonal_naive_forecaster = ArrayForecaster(
        "yesterday", lambda histories: histories[:, -24:]
    )
    forecasts_df = models.forecast_fitted_per_area(
        spark, data_dir, seasonal_naive_forecaster
    ).where("predicted BETWEEN 0 AND 1000")
    assert (
        forecasts_df.count()
        == 24 * forecasts_df.select("area_id").distinct().count()
        > 0
    )


def test_fuel_mix_forecast_sums_to_100_and_beats_mean_baseline(spark, small_data_dir):
    def validate_and_compute_mae(forecaster):
        mix_pdf = models.forecast_fuel_mix(spark, small_data_dir, forecaster).toPandas()
        hourly_shares = mix_pdf.groupby(["area_id", "horizon"]).predicted
        assert set(hourly_shares.count()) == {5} and np.allclose(
            hourly_shares.sum(), 100, atol=1e-4, rtol=0
        )
        assert mix_pdf.predicted.between(0, 100).all()
        return (mix_pdf.predicted - mix_pdf.actual).abs().mean()

    mean_forecaster = ArrayForecaster(
        "mean",
        lambda histories: np.tile(np.nanmean(histories, axis=1, keepdims=True), 24),
    )
    overestimating_forecaster = ArrayForecaster(
        "too_much", lambda histories: np.full((len(histories), 24), 70.0)
    )
    assert (
        validate_and_compute_mae(None)
        < validate_and_compute_mae(mean_forecaster)
        < validate_and_compute_mae(overestimating_forecaster)
    )
