"""Tests for partition pruning in last-24-hour reports. Older partitions are corrupted so that scanning them fails."""

from pathlib import Path

import pytest

from carbonmix.jobs import store_views
from carbonmix.operators.dashboard import last_24_hours
from tests.builders import at_hour, predictions, make_telemetry_series, telemetry
from tests.compare import collect_sorted_rows


@pytest.fixture
def corrupted_history(spark, store):
    """Return a store whose first-day partitions were corrupted after its views were published."""
    store.telemetry.append(telemetry(spark, (1, 1, 1, 10)))
    store.predictions.append(predictions(spark, (1, "a", 0, 1, 11.0)))
    store_views.publish_store_views(store)
    old_files = list(Path(store.root).rglob("*.parquet"))
    store.telemetry.append(
        telemetry(
            spark, (2, 1, 100, 20), (3, 1, 101, 30), (4, 1, 124, 40), (5, 1, None, 50)
        )
    )
    store.predictions.append(predictions(spark, (2, "a", 0, 101, 33.0)))
    for file in old_files:
        file.write_bytes(b"deliberately corrupted")
    return store


def test_published_views_prune_telemetry_and_prediction_partitions(
    spark, corrupted_history
):
    recent_df = spark.table(f"{corrupted_history.database}.recent_actual_vs_predicted")
    intensity_df = recent_df.filter("metric = 'overall_intensity'")
    assert collect_sorted_rows(intensity_df, "hour_ts", "forecast_error") == [
        (at_hour(101), 3.0),
        (at_hour(124), None),
    ]
    assert not any("2025-03-08" in file for file in recent_df.inputFiles())

    dashboard_session = spark.newSession()
    store_views.attach_store_views(dashboard_session, corrupted_history.root)
    assert collect_sorted_rows(
        store_views.hourly_chart(dashboard_session), "hour_ts", "mae"
    ) == [(at_hour(101), 3.0), (at_hour(124), None)]
    with pytest.raises(Exception, match="2025-03-08"):
        dashboard_session.table("forecast_errors").collect()


def test_last_24_hours_finds_latest_timestamp_outside_latest_partition(spark, store):
    store.telemetry.append(
        make_telemetry_series(spark, {0: 1, 30: 2}).union(
            make_telemetry_series(spark, {500: 3}, area=2)
        )
    )
    assert collect_sorted_rows(
        last_24_hours(store.telemetry.read().filter("area_id = 1")), "ts"
    ) == [(at_hour(30),)]
    spark.sql(
        f"INSERT INTO {store.telemetry.name} (id, area_id, ts) VALUES (9, 1, TIMESTAMP'2026-01-01 00:00:00Z')"
    )
    assert collect_sorted_rows(last_24_hours(store.telemetry.read()), "id") == [(9,)]
