"""Tests for forecasters and fitted models against brute-force references, optimality conditions and holdout data."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from carbonmix import schemas
from carbonmix.functions.clock import add_hours
from carbonmix.jobs.forecasting import forecast_from_past_origin, forecast_next_day
from carbonmix.models import baselines, contexts, fuel_effects, mix_clusters, smoothing
from carbonmix.models.daily_pattern import (
    create_daily_pattern_forecaster,
    fit_and_forecast,
)
from carbonmix.models.forecaster import ArrayForecaster
from carbonmix.models.global_model import GlobalForecaster
from carbonmix.models.pretrained import load_pretrained_forecaster
from carbonmix.plans import models
from carbonmix.plans.shared_sql import METRIC_COLUMNS, READINGS_CTE, IS_VALID_MIX
from carbonmix.sources import inputs
from tests.builders import at_hour, make_telemetry_series, telemetry
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql


def load_usable_series(data_dir):
    series_by_area = defaultdict(dict)
    sql = f"WITH {READINGS_CTE} SELECT area_id, hour_ts, overall_intensity FROM usable ORDER BY hour_ts"
    for area, hour, value in run_sql(sql, data_dir)[1]:
        series_by_area[area][hour] = value
    return series_by_area


def build_identity_model():
    """Return a serialised ONNX identity model, whose forecast is the oldest 24 hours of each history."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    float_tensor_type = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(1, b"x") + encode_field(2, b"y") + encode_field(4, b"Identity")
    graph = (
        encode_field(1, node)
        + encode_field(2, b"g")
        + encode_field(11, encode_field(1, b"x") + float_tensor_type)
        + encode_field(12, encode_field(1, b"y") + float_tensor_type)
    )
    return b"\x08\x08" + encode_field(7, graph) + encode_field(8, b"\x10\x0d")


def test_repeat_last_day_skips_missing_hours(spark):
    telemetry_df = make_telemetry_series(
        spark, {hour: hour for hour in range(48) if hour != 30}
    )
    forecasts_df = baselines.repeat_last_day(telemetry_df).where(
        "metric = 'overall_intensity'"
    )
    expected = [
        (at_hour(47), at_hour(target), target - 24.0)
        for target in range(48, 72)
        if target != 54
    ]
    assert (
        collect_sorted_rows(forecasts_df, "origin_ts", "target_ts", "predicted")
        == expected
    )


def test_holdout_ends_at_latest_usable_reading(spark):
    telemetry_df = telemetry(
        spark, (1, 1, 30, 100), (2, 1, 40, 5000), (3, 1, 40.5, 100)
    )
    assert collect_sorted_rows(
        spark.range(1).select(contexts.get_holdout_origin(telemetry_df).alias("origin"))
    ) == [(at_hour(6),)]


@pytest.mark.parametrize(
    ("plan", "min_readings"),
    [(models.forecast_fitted_per_area, 48), (models.forecast_global_model, 24)],
)
@pytest.mark.parametrize(
    ("sample", "error_ratio"), [("data_dir", 0.75), ("small_data_dir", 1)]
)
def test_holdout_forecasts_beat_weekly_mean_baseline(
    spark, request, sample, error_ratio, plan, min_readings
):
    data_dir = request.getfixturevalue(sample)
    series_by_area = load_usable_series(data_dir)
    origin = max(max(values) for values in series_by_area.values()) - timedelta(
        hours=24
    )
    last_week = {
        area: [
            value
            for hour, value in values.items()
            if origin - timedelta(hours=168) < hour <= origin
        ]
        for area, values in series_by_area.items()
    }
    rows = collect_sorted_rows(plan(spark, data_dir))
    assert [row[:5] for row in rows] == [
        (
            area,
            origin,
            horizon,
            origin + timedelta(hours=horizon),
            series_by_area[area].get(origin + timedelta(hours=horizon)),
        )
        for area in sorted(last_week)
        for horizon in range(1, 25)
        if len(last_week[area]) >= min_readings
    ]
    assert all(0 <= predicted <= 1000 for *_, predicted in rows)
    scored = [
        (actual, predicted, np.mean(last_week[area]))
        for area, *_, actual, predicted in rows
        if actual is not None
    ]
    actual, predicted, weekly_mean = np.array(scored).T
    assert (
        np.abs(predicted - actual).mean()
        < error_ratio * np.abs(weekly_mean - actual).mean()
    )


@pytest.mark.parametrize(
    "make", [lambda *_: create_daily_pattern_forecaster(), GlobalForecaster.train]
)
def test_values_after_origin_do_not_leak_into_forecasts(spark, small_data_dir, make):
    telemetry_df = inputs.telemetry(spark, small_data_dir)
    origin = contexts.get_holdout_origin(telemetry_df)
    is_after_origin = col("ts") >= add_hours(origin, 1)
    altered_df = telemetry_df.withColumn(
        "overall_intensity",
        when(is_after_origin, 999).otherwise(col("overall_intensity")),
    )
    original_forecasts, altered_forecasts = (
        collect_sorted_rows(
            make(df, origin).forecast(contexts.build_contexts_at(df, origin))
        )
        for df in (telemetry_df, altered_df)
    )
    assert original_forecasts
    assert_same_rows(original_forecasts, altered_forecasts)


@pytest.mark.parametrize(
    ("make", "needed"),
    [(lambda *_: create_daily_pattern_forecaster(), 48), (GlobalForecaster.train, 24)],
)
def test_history_includes_only_usable_readings_from_last_week(
    spark, store, make, needed
):
    def daily_sine(hour):
        return round(300 + 80 * np.sin(hour * np.pi / 12))

    origin = 200
    hours_by_area = {
        1: range(origin + 25),
        2: range(origin + 1 - needed, origin + 1),
        3: range(origin + 1 - needed, origin),
    }
    valid_rows = [
        (area, hour + 0.5, daily_sine(hour))
        for area, hours in hours_by_area.items()
        for hour in hours
    ]
    # Area 3 is one reading short, and none of these rows counts towards it. The last row masks one actual of area 1.
    edge_case_rows = [
        (3, origin - 168, 300),
        (3, 100, None),
        (3, 100, 300),
        (3, 101, 1001),
        (3, None, 300),
        (1, origin + 5, -1),
    ]
    telemetry_df = telemetry(
        spark,
        *(
            (id_, *row)
            for id_, row in enumerate(edge_case_rows + valid_rows + valid_rows)
        ),
    )

    holdout_origin = contexts.get_holdout_origin(telemetry_df)
    result_df = forecast_from_past_origin(
        telemetry_df,
        make(telemetry_df, holdout_origin),
        holdout_origin,
        store.predictions,
    )
    targets = [(area, horizon) for area in (1, 2) for horizon in range(1, 25)]
    assert collect_sorted_rows(result_df, "area_id", "horizon", "actual") == [
        (
            area,
            horizon,
            daily_sine(origin + horizon) if area == 1 and horizon != 5 else None,
        )
        for area, horizon in targets
    ]
    predicted = [
        value
        for *_, value in collect_sorted_rows(
            result_df, "area_id", "horizon", "predicted"
        )
    ]
    assert predicted == pytest.approx(
        [daily_sine(origin + horizon) for _, horizon in targets], abs=2
    )


def test_global_model_handles_single_day_of_history(spark, store):
    telemetry_df = make_telemetry_series(
        spark, {hour: 100 + hour for hour in range(24)}
    )
    forecaster = GlobalForecaster.train(
        telemetry_df, add_hours(contexts.get_holdout_origin(telemetry_df), 24)
    )
    forecast_next_day(telemetry_df, forecaster, store.predictions)
    assert collect_sorted_rows(store.predictions.read(), "horizon", "predicted") == [
        (h, 99.0 + h) for h in range(1, 25)
    ]


def test_daily_pattern_is_robust_to_outliers_and_fits_rows_independently():
    signal = 200 + 50 * np.sin(np.arange(192) * np.pi / 12)
    history = np.where(np.arange(168) % 17 == 3, np.nan, signal[:168])
    history[-1] = 990
    single_forecast = fit_and_forecast(history[None])
    assert np.abs(single_forecast[0] - signal[168:]).max() < 20
    batch_forecasts = fit_and_forecast(np.array([np.full(168, 7.0), history]))
    assert batch_forecasts == pytest.approx(
        np.array([np.full(24, 7.0), single_forecast[0]])
    )


def test_custom_model_forecasts_are_clipped_and_written_idempotently(spark, store):
    def predict(histories):
        return histories[:, -1:] + np.array([-500, 5000, 1] + [np.nan] * 21)

    telemetry_df = telemetry(
        spark, (1, 1, 0, 10), (2, 1, 1, 20), (3, 1, 2, -5), (4, 2, 0, 30)
    )
    forecaster = ArrayForecaster("supplied", predict, min_present=2)
    assert [
        forecast_next_day(telemetry_df, forecaster, store.predictions).n_rows
        for _ in range(2)
    ] == [3, 0]
    assert collect_sorted_rows(
        store.predictions.read(), "area_id", "model", "target_ts", "predicted"
    ) == [
        (1, "supplied", at_hour(2), 0.0),
        (1, "supplied", at_hour(3), 1000.0),
        (1, "supplied", at_hour(4), 21.0),
    ]


def test_each_metric_is_forecast_from_its_valid_values_and_clipped_to_its_range(
    spark, store
):
    def predict_triple_mean(histories):
        return np.outer(np.nanmean(histories, axis=1), np.full(24, 3))

    forecaster = ArrayForecaster("triple", predict_triple_mean, min_present=1)
    telemetry_df = telemetry(
        spark,
        (1, 1, 0, 200, 50.0, 10.0, None, 1.0),
        (2, 1, 1, 200, 50.0, 150.0, None, 3.0),
    )
    forecast_next_day(telemetry_df, forecaster, store.predictions, schemas.METRICS)
    assert dict(
        collect_sorted_rows(
            store.predictions.read().where("horizon = 24"), "metric", "predicted"
        )
    ) == {
        "overall_intensity": 600.0,
        "fuel_gas_perc": 100.0,
        "fuel_nuclear_perc": 30.0,
        "fuel_solar_perc": 6.0,
    }


def test_pretrained_forecaster_interpolates_history_and_rescales_output(
    spark, tmp_path
):
    (tmp_path / "echo.onnx").write_bytes(build_identity_model())
    forecaster = load_pretrained_forecaster(
        spark, str(tmp_path / "echo.onnx"), min_present=2
    )
    forecasts_df = forecaster.forecast(
        contexts.build_latest_contexts(
            make_telemetry_series(spark, {2: 100, 22: 300, 167: 300})
        )
    )
    horizons, model_names, values = zip(
        *collect_sorted_rows(forecasts_df, "horizon", "model", "predicted"), strict=True
    )
    assert horizons == tuple(range(1, 25)) and set(model_names) == {"echo"}
    assert values == pytest.approx([100, 100, *range(100, 301, 10), 300], rel=1e-5)


def test_smoothing_matches_reference_when_areas_span_arrow_batches(spark, tables):
    expected = []
    for area, values in load_usable_series(tables).items():
        fits = []
        for alpha in smoothing.LEVEL_ALPHAS:
            (_, level), *remaining = values.items()
            seasonal, sse = defaultdict(float), 0
            for hour, value in remaining:
                error = value - (level + seasonal[hour.hour])
                sse, level, seasonal[hour.hour] = (
                    sse + error**2,
                    level + alpha * error,
                    seasonal[hour.hour] + error / 10,
                )
            fits.append((sse, alpha, level, seasonal))
        _, alpha, level, seasonal = min(fits)
        targets = {
            horizon: max(values) + timedelta(hours=horizon)
            for horizon in range(1, 25)
            if len(values) >= 48
        }
        expected += [
            (area, step, target, alpha, level + seasonal[target.hour])
            for step, target in targets.items()
        ]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    try:
        assert_same_rows(
            collect_sorted_rows(models.tune_exponential_smoothing(spark, tables)),
            expected,
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_smoothing_breaks_ties_by_lowest_alpha(spark):
    tuned_df = smoothing.tune_exponential_smoothing(
        make_telemetry_series(spark, dict.fromkeys(range(48), 70))
    )
    assert collect_sorted_rows(tuned_df, "alpha", "predicted") == [(0.1, 70.0)] * 24


def assert_minimises_huber_loss(effects_df, readings):
    """Assert that the Huber loss gradient is near zero. The loss is convex, so this implies a global minimum."""
    coefficients = {
        term: (value, n) for term, value, n in collect_sorted_rows(effects_df)
    }
    values, counts = zip(
        *(coefficients[term] for term in fuel_effects.TERMS), strict=True
    )
    readings = np.array(readings, dtype=float)
    design_matrix = np.column_stack([np.ones(len(readings)), readings[:, 1:]])
    assert set(counts) == {len(readings)}
    assert np.abs(
        np.clip(readings[:, 0] - design_matrix @ values, -10, 10) @ design_matrix
    ).max() < 1e-4 * len(readings)


def test_fuel_effects_minimise_huber_loss(spark, tables):
    valid_readings = run_sql(
        f"WITH {READINGS_CTE} SELECT {METRIC_COLUMNS} FROM usable WHERE {IS_VALID_MIX}",
        tables,
    )[1]
    assert_minimises_huber_loss(
        models.robust_fuel_effects(spark, tables), valid_readings
    )


@pytest.mark.parametrize(
    "readings",
    [
        [(100, 10.0, 20.0, 30.0, 0.0)],
        [
            (value, 25.0, 25.0, 25.0, 25.0)
            for value in (0, 0, 400, 1000, 1000, 1000, 1000)
        ],
        [(n * 397 % 1000, float(n), 100.0 - n, n * n % 7.0, 0.0) for n in range(40)],
    ],
    ids=["one reading", "one mix", "dependent shares and no signal"],
)
def test_fuel_effects_handle_rank_deficient_inputs(spark, readings):
    telemetry_df = telemetry(
        spark, *((n, 1, n, *reading) for n, reading in enumerate(readings))
    )
    assert_minimises_huber_loss(
        fuel_effects.compute_robust_fuel_effects(telemetry_df), readings
    )


def test_intensity_estimates_halve_mae_of_mean_baseline(spark, data_dir):
    sql = f"""WITH {READINGS_CTE}
        SELECT area_id, hour_ts, if(overall_intensity BETWEEN 0 AND 1000, overall_intensity, NULL) AS actual,
               CASE WHEN actual IS NULL THEN 'imputed'
                    WHEN utc_day = (SELECT max(utc_day) FROM stored) THEN 'holdout' END
        FROM readings WHERE {IS_VALID_MIX}"""
    readings = run_sql(sql, data_dir)[1]
    estimates_df = models.estimate_intensity_from_mix(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(estimates_df, "area_id", "hour_ts", "actual", "kind"),
        [row for row in readings if row[3]],
    )

    training_mean = np.mean([actual for *_, actual, kind in readings if kind is None])
    actual, estimated = np.array(
        collect_sorted_rows(
            estimates_df.where("kind = 'holdout'"), "actual", "estimated"
        )
    ).T
    assert (
        np.abs(estimated - actual).mean() <= np.abs(training_mean - actual).mean() / 2
    )


def test_intensity_estimates_exclude_holdout_from_training_and_require_earlier_data(
    spark,
):
    estimates_df = fuel_effects.estimate_intensity_from_mix(
        make_telemetry_series(spark, {0: 200, 1: None, 24: 900})
    )
    assert_same_rows(
        collect_sorted_rows(estimates_df, "kind", "estimated"),
        [("imputed", 200.0), ("holdout", 200.0)],
    )
    assert fuel_effects.estimate_intensity_from_mix(
        make_telemetry_series(spark, {1: None, 24: 900})
    ).isEmpty()


def test_clusters_converge_are_ordered_by_gas_and_beat_quartile_baseline(spark, tables):
    clusters_pdf = pd.DataFrame(
        collect_sorted_rows(models.cluster_daily_mix(spark, tables))
    )
    points = clusters_pdf[[2, 3, 4, 5]].to_numpy()
    labels = clusters_pdf[6].to_numpy()
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.99

    gas_quartiles = np.array_split(points[points[:, 0].argsort()], 4)
    assert ((points - centroids[labels]) ** 2).sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in gas_quartiles
    )


@pytest.mark.parametrize(
    ("winds", "n_clusters"),
    [([0.1] * 7, 1), ([1, 1, 2], 2), ([5] * 20 + [6, 7, 50], 4)],
)
def test_all_clusters_are_used_given_enough_distinct_daily_mixes(
    spark, winds, n_clusters
):
    telemetry_df = telemetry(
        spark,
        *((n, n, 0, 1, 30.0, 0.0, float(wind), 0.0) for n, wind in enumerate(winds)),
    )
    assert collect_sorted_rows(
        mix_clusters.cluster_daily_mix(telemetry_df).select("cluster_id").distinct()
    ) == [(cluster,) for cluster in range(n_clusters)]
