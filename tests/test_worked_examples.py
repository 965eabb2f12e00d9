"""Test reports on small inputs against hand-calculated results. All response bodies and error messages are synthetic."""

from datetime import date
from math import nan

import pytest
from hypothesis import given

from carbonmix import schemas
from carbonmix.plans import accuracy, feeds, models, monitoring, upkeep
from carbonmix.sources import inputs
from tests import builders
from tests.builders import at_hour, frame, generation_body, intensity_body
from tests.compare import assert_same_rows, collect_sorted_rows

DAY = {n: date(2025, 3, 7 + n) for n in range(1, 5)}
INTENSITY_FEED, MIX_FEED = schemas.FEEDS


@pytest.fixture
def expect(spark, monkeypatch):
    """Return a helper that mocks input tables from `builders` shorthand rows and asserts a plan's output."""
    table_builders = {
        "areas": lambda spark, *rows: frame(
            spark,
            schemas.AREAS_SCHEMA,
            [(area_id, "", zone, "", flag) for area_id, zone, flag in rows],
        ),
        "etl_runs": builders.runs,
        "feed_responses": builders.responses,
        "polls": builders.polls,
        "predictions": builders.predictions,
        "telemetry": builders.telemetry,
    }

    def assert_plan_output(plan, expected, **tables):
        for name, rows in tables.items():
            monkeypatch.setattr(
                inputs, name, lambda *_, df=table_builders[name](spark, *rows): df
            )
        assert_same_rows(collect_sorted_rows(plan(spark, "unused")), expected)

    return assert_plan_output


def test_missed_runs_expects_all_slots_on_idle_days_after_first_run(expect):
    runs = [
        (1, 1, 10, None),
        (2, 1, 10.49, "x"),
        (3, 1, 73, "success"),
        (4, 1, None, "success"),
    ]
    expected = [
        (1, DAY[1], 28, 27, 1),
        (1, DAY[2], 48, 48, 0),
        (1, DAY[3], 48, 48, 0),
        (1, DAY[4], 3, 2, 0),
    ]
    expect(monitoring.missed_runs, expected, etl_runs=runs)


def test_run_health_aggregates_by_day(expect):
    runs = [
        (1, 1, 0, "success", 1, 100),
        (2, 1, 1, "partial", 0, 400),
        (3, 1, 2, "Failure"),
        (4, 1, 23.99, "failure"),
    ]
    runs += [(5, 1, 24, None), (6, 1, None, "success", 1)]
    expected = [
        (1, DAY[1], 4, 1, 0, 1, 1, 1, 0.5, 250.0, 400),
        (1, DAY[2], 1, 0, 0, 0, 0, 0, 0.0, None, None),
    ]
    expect(monitoring.run_health_daily, expected, etl_runs=runs)


def test_error_signatures_group_by_normalized_first_line(expect):
    errors = [
        (7, 1, 5, "HTTP 503 after 1.5s\nmore"),
        (3, 2, 9, "HTTP 4 after 10.25s"),
        (4, 2, None, "\nonly later"),
    ]
    runs = [
        (run_id, area, hour, "failure", 0, 1, message)
        for run_id, area, hour, message in [*errors, (5, 1, 0, None)]
    ]
    expected = [
        ("HTTP # after #.#s", 2, 2, at_hour(5), at_hour(9), 3),
        ("", 1, 1, None, None, 4),
    ]
    expect(monitoring.error_signatures, expected, etl_runs=runs)


def test_reconciliation_is_limited_to_run_log_date_range(expect):
    expect(
        monitoring.reconcile_runs_with_store,
        [(1, DAY[1], 1, 2, 1), (1, DAY[2], 1, 0, -1), (2, DAY[2], 0, 1, 1)],
        etl_runs=[
            (1, 1, 12, "success", 1),
            (2, 1, 13, "skipped", None),
            (3, 1, 25, "failure", 1),
        ],
        telemetry=[
            (1, 1, -0.01, 1),
            (2, 1, 0, 1),
            (3, 1, 0, 1),
            (4, 2, 47.99, 1),
            (5, 2, 48, 1),
            (6, 2, None, 1),
        ],
    )


def test_quality_audit_accepts_boundary_values_and_nan(expect):
    rows = [
        (1, 1, 0, 0, 0.0, 100.0, nan, 1.0),
        (2, 1, 0, 1000),
        (3, 1, None, 1001, None, 100.1, 1.0, 1.0),
    ]
    expect(
        monitoring.stored_quality_audit,
        [(1, 4, 1, 1, 1, 1, 1, 2, 1)],
        telemetry=[*rows, (4, 1, 1, None)],
    )


def test_zone_outage_requires_majority_of_areas_to_fail(expect):
    runs = [(0, area, 0.1, "failure") for area in (1, 2, 3)] + [(0, 3, 0.2, "success")]
    runs += [
        (0, area, 0.5, status)
        for area, status in enumerate(["partial", "failure", "skipped", "success"], 1)
    ]
    areas = [(area, "north", True) for area in range(1, 5)]
    expect(
        monitoring.zone_outages,
        [("north", at_hour(0), 3, 2)],
        etl_runs=runs,
        areas=areas,
    )


def test_missing_hours_are_classified_by_first_matching_cause(expect):
    fetch_error = "Pipeline failed: x"
    write_error = "Database write failed: y"
    log_entries = [
        (2, "skipped", write_error),
        (4, "failure", fetch_error),
        (4.9, "partial", write_error),
        (5, "failure", fetch_error),
    ]
    runs = [
        (0, 1, hour, status, 0, 1, message)
        for hour, status, message in [*log_entries, (6, None, " " + fetch_error)]
    ]
    hours_by_cause = {
        "outside_log": 4,
        "reported_stored": 1,
        "not_run": 1,
        "write_failed": 1,
        "fetch_failed": 1,
        "unknown": 1,
    }
    readings = [(1, 1, 0, 1), (2, 1, 10, None)]
    expected = [
        (1, at_hour(1), at_hour(9), *cause_count)
        for cause_count in hours_by_cause.items()
    ]
    expect(
        monitoring.explain_missing_hours, expected, telemetry=readings, etl_runs=runs
    )
    expect(
        monitoring.explain_missing_hours,
        [(1, at_hour(1), at_hour(9), "outside_log", 9)],
        etl_runs=[],
    )


def test_fetch_traces_stop_at_first_failed_feed(expect):
    intensity_json = intensity_body(0)
    mix_json = generation_body()
    responses = [
        (1, INTENSITY_FEED, 0, 503, 10),
        (1, INTENSITY_FEED, 1, 200, 20, intensity_json),
        (1, MIX_FEED, 2, 200, None, mix_json),
    ]
    responses += [
        (2, INTENSITY_FEED, hour, None, 5, None, f"reset {hour}") for hour in range(4)
    ]
    responses += [
        (3, INTENSITY_FEED, 0, 200, 7, "{}"),
        (3, MIX_FEED, 1, 500, 9),
        (4, MIX_FEED, 0, 200, 1, mix_json),
    ]
    expected = [
        (1, 1, 3, 2030, None, None, None, None),
        (1, 2, 3, 6015, "intensity", "transport", None, "reset 2"),
        (1, 3, 1, 7, "intensity", "empty", 200, None),
        (1, 4, 0, 0, "intensity", "missing", None, None),
    ]
    expect(monitoring.trace_run_fetches, expected, feed_responses=responses)


def test_retry_effectiveness_groups_by_initial_status(expect):
    statuses_by_run = {1: [429, 200], 2: [429, 500, 500, 200], 3: [200], 4: [None]}
    responses = [
        (run_id, MIX_FEED, hour, status, 1, "{}")
        for run_id, statuses in statuses_by_run.items()
        for hour, status in enumerate(statuses)
    ]
    expect(
        feeds.retry_payoff,
        [(MIX_FEED, 429, 2, 1, 3, 8), (MIX_FEED, None, 1, 0, 0, 0)],
        feed_responses=responses,
    )


def test_feed_reliability_counts_retries_across_hour_boundary(expect):
    responses = [
        (1, "a", 0.99, 429, 10),
        (1, "a", 1, 500, None),
        (2, "a", 1.5, 499, None),
        (3, "a", 0, None, 30),
    ]
    expected = [
        ("a", at_hour(0), 2, 0, 1, 1, 0, 0, 20.0),
        ("a", at_hour(1), 2, 1, 0, 0, 1, 1, None),
    ]
    expect(feeds.feed_reliability_hourly, expected, feed_responses=responses)


def test_feeds_are_paired_by_run_id(expect):
    responses = [
        (1, INTENSITY_FEED, 5, 200, 1, "1"),
        (1, MIX_FEED, 4, 200, 1, "<"),
        (2, MIX_FEED, 6, 399, 1, "2"),
    ]
    expected = [
        (1, 1, at_hour(5), "1", None, None, "not_json"),
        (1, 2, at_hour(6), None, "2", "missing", None),
    ]
    expect(
        feeds.pair_feeds,
        expected,
        feed_responses=[*responses, (3, "Intensity", 0, 200, 1, "3")],
    )


def test_other_fuel_breakdown_uses_first_entry_per_fuel(expect):
    mixes = [
        [("Oil", 10), ("oil", 90), ("GAS", 5), (" wind", 0)],
        [("OIL", "30")],
        [("oil", 101), ("oil", 1)],
    ]
    bodies = (
        generation_body([{"fuel": fuel, "perc": perc} for fuel, perc in mix])
        for mix in mixes
    )
    polls = [
        (poll_id, 1, at_hour(0), None, body) for poll_id, body in enumerate(bodies)
    ]
    expect(
        feeds.other_fuel_breakdown,
        [(1, "oil", 2, 20.0, 30.0), (1, " wind", 1, 0.0, 0.0)],
        polls=polls * 2,
    )


def test_feed_forecast_accuracy_deduplicates_by_period(expect):
    payloads = [(0, 100, 500), (0, 100, 110), (0, 0, 5), (0.5, 200, 140), (1, "7", 7)]
    polls = [
        (poll_id, 1, at_hour(2), intensity_body(*values))
        for poll_id, values in enumerate(payloads)
    ]
    expect(feeds.feed_forecast_accuracy, [(1, 2, -25.0, 35.0, 20.0)], polls=polls)


def test_poll_drift_breaks_timestamp_ties_by_id(expect):
    readings = [(2, 0, 100), (1, 0.5, 130.5), (3, 0, 1000), (4, 0, 1001), (5, 1, 50)]
    polls = [
        (poll_id, 1, at_hour(2), intensity_body(hour, value))
        for poll_id, hour, value in readings
    ]
    expect(
        feeds.discarded_poll_drift,
        [(1, at_hour(0), 3, 130.5, 1000.0, 1230.5 / 3, 900.0)],
        polls=polls,
    )


def test_counts_rows_per_area_and_hour(expect):
    rows = [
        (9, 1, 0, 1),
        (4, 1, 0.99, None),
        (5, 1, 1, 1),
        (6, 2, 0, 1),
        (1, 1, None, 1),
    ]
    expect(
        upkeep.hourly_counts,
        [(1, at_hour(0), 2, 4), (1, at_hour(1), 1, 5), (2, at_hour(0), 1, 6)],
        telemetry=rows,
    )


def test_leaderboard_breaks_ties_by_model_name(expect):
    expect(
        accuracy.model_leaderboard,
        [
            (1, "B", 1, 10.0, 40.0, 0.75, 1),
            (1, "a", 1, 10.0, 40.0, 0.75, 2),
            (1, "c", 1, 80.0, 40.0, -1.0, 3),
        ],
        telemetry=[(1, 1, 0, 60), (2, 1, 24, 100), (3, 1, 25, 100)],
        predictions=[
            (1, "a", 20, 24, 110.0),
            (2, "B", 20, 24, 90.0),
            (3, "c", 20, 24, 180.0),
            (4, "a", 20, 25, 0.0),
        ],
    )


def test_top_twenty_forecast_errors_break_ties_by_id(expect):
    forecasts = [(n, "a", n, 30, 110.0) for n in range(22)] + [
        (22, "a", 22, 30, 50.0),
        (23, "a", 30, 30, 999.0),
    ]
    expected = [("a", 1, 22, 1, at_hour(22), at_hour(30), 50.0, 100, 50.0)]
    expected += [
        ("a", n + 2, n, 1, at_hour(n), at_hour(30), 110.0, 100, 10.0) for n in range(19)
    ]
    expect(
        accuracy.worst_forecast_misses,
        expected,
        telemetry=[(1, 1, 30, 100)],
        predictions=forecasts,
    )


def test_forecast_coverage_counts_distinct_hours(expect):
    expect(
        accuracy.forecast_coverage,
        [(1, DAY[1], 3, 1, 2), (2, DAY[1], 1, 0, 0)],
        telemetry=[
            (1, 1, 0.5, None),
            (2, 1, 0, 1),
            (3, 1, 1, 1),
            (4, 1, 2, 1),
            (5, 2, 0, 1),
        ],
        predictions=[
            (1, "a", 0, 1, 1.0),
            (2, "b", 0, 2, 1.0),
            (3, "a", 1, 2, nan),
            (4, "a", 2, 0, 1.0),
        ],
    )


def test_calibration_splits_train_and_test_at_midnight(expect):
    expect(
        accuracy.calibrate_forecasts,
        [("a", "overall_intensity", 2, 1, 10.0, 2.0, 45.0, 5.0)],
        telemetry=[(1, 1, 22, 30), (2, 1, 23, 50), (3, 1, 24, 75)],
        predictions=[
            (1, "a", 0, 22, 10.0),
            (2, "a", 0, 23, 20.0),
            (3, "a", 0, 24, 30.0),
            (4, "b", 0, 22, 5.0),
        ],
    )


def test_lowest_intensity_window_is_contiguous_and_breaks_ties_by_earliest_start(
    expect,
):
    intensity_by_hour = {2: 9.0, 3: 1.0, 4: 2.0, 5: 3.0, 6: 1.0, 8: -50.0, 9: -50.0}
    forecasts = [
        (hour, "a", 1, hour, value) for hour, value in intensity_by_hour.items()
    ]
    forecasts += [(20 + hour, "b", 0, hour, 1.0) for hour in (1, 2, 3)] + [
        (30, "b", 1, 2, 1.0)
    ]
    expect(
        accuracy.cleanest_forecast_window,
        [(1, "a", at_hour(1), at_hour(3), 2.0)],
        predictions=forecasts,
    )


def test_backtest_aligns_hours_by_timestamp(expect):
    errors = [
        ("persistence", 1, -30.0),
        ("persistence", 23, 40.0),
        ("persistence", 24, 10.0),
    ]
    errors += [("seasonal_naive", 23, 10.0), ("seasonal_naive", 24, 10.0)]
    expected = [
        (model, horizon, 1, error, abs(error), abs(error))
        for model, horizon, error in errors
    ]
    expect(
        models.forecast_backtest,
        expected,
        telemetry=[(1, 1, 0, 100), (2, 1, 1, 130), (3, 1, 24, 90), (4, 1, 2, -1)],
    )


def test_context_window_spans_exactly_one_week_ending_at_origin(expect):
    first_context = [*[None] * 166, 10, 20]
    week_later_context = [20, *[None] * 166, 30]
    rows = [(1, 1, 0, 10), (2, 1, 1, 20), (3, 1, 2, 1001), (4, 1, 168, 30)]
    expect(
        models.forecast_context_windows,
        [(1, at_hour(1), first_context, 2), (1, at_hour(168), week_later_context, 2)],
        telemetry=rows,
    )
