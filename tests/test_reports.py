"""Example-based tests for the dashboard, accuracy and monitoring reports."""

from datetime import UTC
from decimal import Decimal
from math import nan, sqrt
from carbonmix.functions.series import BLOCK_HOURS
from carbonmix.operators import accuracy, anomalies, dashboard, readings
from tests.builders import START, at_hour, predictions, make_telemetry_series, telemetry
from tests.compare import assert_same_rows, collect_sorted_rows

# Offset from START, in hours, of the first hour of a time-series block.
BLOCK_BOUNDARY_HOUR = -int(START.replace(tzinfo=UTC).timestamp() // 3600) % BLOCK_HOURS


def test_other_fuel_share_brings_total_to_exactly_100(spark):
    mixes = [
        (33.3, 20.1, 25.3, 5.2),
        (45.5, None, 25.3, nan),
        (150.0, 20.0, 25.3, 5.2),
        (0.0000005, 1e12, 0.0, 0.0),
    ]
    completed_df = dashboard.complete_mix(
        telemetry(spark, *((n, 1, 0, 1, *mix) for n, mix in enumerate(mixes)))
    )
    assert collect_sorted_rows(completed_df, "id", "fuel_other_perc", "over_100") == [
        (0, Decimal("16.1"), False),
        (1, Decimal("29.2"), False),
        (2, Decimal("-100.5"), True),
        (3, Decimal("99.999999"), False),
    ]


def test_last_24_hours_excludes_start_and_includes_end(spark):
    telemetry_df = make_telemetry_series(spark, {12: 1, 13: 2, 36: 3, 37: 4, None: 5})
    assert collect_sorted_rows(
        dashboard.last_24_hours(telemetry_df, at_hour(36).replace(tzinfo=UTC)),
        "overall_intensity",
    ) == [(2,), (3,)]
    assert collect_sorted_rows(
        dashboard.last_24_hours(telemetry_df), "overall_intensity"
    ) == [(3,), (4,)]


def test_rolling_windows_are_time_based_and_span_block_boundaries(spark):
    rolling_df = dashboard.compute_rolling_24h_stats(
        make_telemetry_series(
            spark,
            {
                BLOCK_BOUNDARY_HOUR - 24: 10,
                BLOCK_BOUNDARY_HOUR - 23: 20,
                BLOCK_BOUNDARY_HOUR - 1: 5000,
                BLOCK_BOUNDARY_HOUR: 60,
            },
        )
    )
    assert collect_sorted_rows(rolling_df)[-1] == (
        1,
        at_hour(BLOCK_BOUNDARY_HOUR),
        60,
        2,
        40.0,
        20,
        60,
        50,
    )
    assert rolling_df.count() == 3


def test_multi_block_gap_is_reported_once_and_linearly_interpolated(spark):
    span_hours = 3 * BLOCK_HOURS
    telemetry_df = make_telemetry_series(spark, {0: 0, span_hours: 1000})
    assert collect_sorted_rows(readings.find_telemetry_gaps(telemetry_df)) == [
        (1, at_hour(1), at_hour(span_hours - 1), span_hours - 1)
    ]
    expected = [
        (1, at_hour(hour), 1000 * hour / span_hours, 0 < hour < span_hours)
        for hour in range(span_hours + 1)
    ]
    assert_same_rows(
        collect_sorted_rows(readings.fill_hourly_gaps(telemetry_df)), expected
    )


def test_frozen_readings_span_block_boundaries_but_not_gaps(spark):
    telemetry_df = make_telemetry_series(
        spark,
        dict.fromkeys(
            [
                BLOCK_BOUNDARY_HOUR - 2,
                BLOCK_BOUNDARY_HOUR - 1,
                BLOCK_BOUNDARY_HOUR,
                BLOCK_BOUNDARY_HOUR + 1,
                BLOCK_BOUNDARY_HOUR + 3,
                BLOCK_BOUNDARY_HOUR + 4,
            ],
            7,
        ),
    )
    assert collect_sorted_rows(anomalies.detect_frozen_readings(telemetry_df)) == [
        (1, at_hour(BLOCK_BOUNDARY_HOUR - 2), at_hour(BLOCK_BOUNDARY_HOUR + 1), 4, 7)
    ]


def test_spike_must_exceed_three_standard_deviations(spark):
    baseline = dict(enumerate([90, 110] * 12 + [100]))
    assert anomalies.detect_intensity_spikes(
        make_telemetry_series(spark, baseline | {30: 130})
    ).isEmpty()
    spikes_df = anomalies.detect_intensity_spikes(
        make_telemetry_series(spark, baseline | {30: 69})
    )
    assert_same_rows(
        collect_sorted_rows(spikes_df), [(1, at_hour(30), 69, 100.0, 10.0, -3.1)]
    )


def test_reading_is_joined_to_latest_prior_forecast(spark):
    telemetry_df = make_telemetry_series(spark, {12: 100, 13: 200})
    predictions_df = predictions(
        spark, (3, "a", 10, 12, 1.0), (2, "a", 11, 12, 2.0), (1, "a", 12, 12, 3.0)
    )
    for latest_only, forecasts in ((True, [2.0]), (False, [1.0, 2.0])):
        aligned_df = accuracy.actual_vs_predicted(
            telemetry_df, predictions_df, latest_only
        ).filter("metric = 'overall_intensity'")
        expected = [(at_hour(12), value) for value in forecasts] + [(at_hour(13), None)]
        assert collect_sorted_rows(aligned_df, "hour_ts", "predicted") == expected


def test_error_metrics_skip_missing_actuals_and_mape_skips_zeros(spark):
    telemetry_df = make_telemetry_series(spark, {1: 100, 2: 200, 3: 0, 4: None})
    predictions_df = predictions(
        spark,
        *(
            (n, "a", n, n + 1, value)
            for n, value in enumerate([110.0, 180.0, 10.0, 50.0])
        )
    )
    errors_df = accuracy.forecast_errors(
        accuracy.forecast_pairs(telemetry_df, predictions_df), by=["model"]
    )
    assert_same_rows(
        collect_sorted_rows(errors_df), [("a", 3, 0.0, 40 / 3, sqrt(200), 10.0)]
    )
