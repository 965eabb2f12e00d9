"""Test that bucketed readings and forecasts give the same results as unbucketed tables, with fewer shuffles."""

from pyspark.sql.functions import spark_partition_id

from carbonmix.jobs import bucketed_history, upkeep
from carbonmix.jobs.bucketed_history import BucketedHistory
from carbonmix.operators import accuracy
from tests.builders import at_hour, predictions, telemetry
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.test_upkeep import make_staged_readings


def test_bucketed_join_avoids_shuffle_and_hot_key_skew(spark, store, explain):
    hot_area_rows = [(n, 1, n % 46 + n / 10_000, n % 1000) for n in range(3000)]
    readings = telemetry(spark, *hot_area_rows, (5000, 2, 0, 7), (5001, 2, None, 7))
    forecasts = predictions(
        spark, *((n, "ab"[n % 2], n % 47 - n % 5, n % 47, n / 7) for n in range(2000))
    )
    history = BucketedHistory(store, n_buckets=4)
    for batch in (0, 1, 1):
        history.add_readings(readings.filter(f"id div 7 % 2 = {batch}"))
        history.add_forecasts(forecasts.filter(f"prediction_id div 7 % 2 = {batch}"))

    joined_df = history.actual_vs_predicted()
    assert "SortMergeJoin" in explain(joined_df) and "Exchange" not in explain(
        joined_df
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        collect_sorted_rows(accuracy.actual_vs_predicted(readings, forecasts)),
    )
    expected_errors = accuracy.forecast_errors(
        accuracy.forecast_pairs(readings, forecasts)
    )
    assert_same_rows(
        collect_sorted_rows(history.forecast_errors()),
        collect_sorted_rows(expected_errors),
    )
    assert explain(history.forecast_errors(), "simple").count("Exchange") == 1

    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )
    assert all(
        "utc_day=2025-03-09" in file
        for file in history.actual_vs_predicted(["2025-03-09"]).inputFiles()
    )


def test_catch_up_loads_incrementally_and_applies_repairs(spark, store):
    history = BucketedHistory(store, n_buckets=2)
    store.telemetry.append(telemetry(spark, (1, 1, 1, 5000), (2, 1, 30, 7)))
    store.predictions.append(predictions(spark, (1, "a", 0, 1, 110.0)))
    history.catch_up()
    upkeep.repair_invalid_hours(
        make_staged_readings(spark, (1, 5, 1, 100.0)), store.telemetry
    )
    history.catch_up()
    assert collect_sorted_rows(
        history.actual_vs_predicted().dropna(), "hour_ts", "forecast_error"
    ) == [(at_hour(1), 10.0)]
    assert (history.actuals.read().count(), history.forecasts.read().count()) == (15, 1)


def test_bucket_count_scales_with_rows_and_aggregation_runs_after_shuffle(
    spark, store, monkeypatch, explain
):
    monkeypatch.setattr(bucketed_history, "ROWS_PER_BUCKET", 10)
    n_buckets = spark.sparkContext.defaultParallelism + 3
    inserted_dfs = []
    readings = telemetry(spark, *((n, 1, n, n) for n in range(2 * n_buckets)))
    assert (
        bucketed_history.estimate_num_buckets(readings, predictions(spark)) == n_buckets
    )

    history = BucketedHistory(store, n_buckets)
    monkeypatch.setattr(history.actuals, "_insert", inserted_dfs.append)
    history.add_readings(readings)
    _, pre_shuffle_plan = explain(inserted_dfs[0], "simple").split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
