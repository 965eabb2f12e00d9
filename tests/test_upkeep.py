"""Tests for the backfill, repair, compaction and refresh jobs, all of which must be idempotent."""

from math import nan
from pathlib import Path

from carbonmix import schemas
from carbonmix.jobs import upkeep
from carbonmix.sources.store import (
    DAILY_SUMMARY,
    LATEST_PREDICTIONS,
    REMOVED_TELEMETRY,
    create_temp_store,
)
from tests.builders import (
    SHARE_VALUES,
    at_hour,
    frame,
    predictions,
    make_telemetry_series,
    telemetry,
)
from tests.compare import collect_sorted_rows


def make_staged_readings(spark, *rows):
    """Build a staged readings DataFrame from (record id, hour received, hour measured, intensity) tuples."""
    full_rows = [
        (
            id_,
            1,
            at_hour(received_hour),
            at_hour(measured_hour),
            intensity,
            *SHARE_VALUES,
        )
        for id_, received_hour, measured_hour, intensity in rows
    ]
    return frame(spark, schemas.STAGED_READINGS_SCHEMA, full_rows)


def test_backfill_adds_only_missing_hours(spark, store):
    store.telemetry.append(telemetry(spark, (2, 1, 0.7, None)))
    staged_df = make_staged_readings(
        spark,
        (1, 5, 0, 1.0),
        (2, 5, 1, nan),
        (3, 7, 1, 3.0),
        (4, 6, 1.5, 250.5),
        (5, 5, None, 5.0),
    )
    assert [
        upkeep.append_telemetry(staged_df, store.telemetry).n_rows for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(store.telemetry.read(), "ts", "overall_intensity") == [
        (at_hour(0.7), None),
        (at_hour(1), 250),
    ]


def test_repair_rewrites_only_day_partitions_with_corrections(spark, store):
    store.telemetry.append(
        telemetry(
            spark, (1, 1, 0.2, 5000), (2, 1, 0, 7), (3, 1, 24, None), (4, 1, None, -1)
        )
    )
    staged_df = make_staged_readings(
        spark, (1, 5, 0, 100.0), (2, 6, 0.5, 201.5), (3, 7, 0, 1001.0), (4, 30, 24, nan)
    )
    assert [
        upkeep.repair_invalid_hours(staged_df, store.telemetry).days for _ in range(2)
    ] == [["2025-03-08"], []]
    assert collect_sorted_rows(
        store.telemetry.read(), "id", "ts", "overall_intensity", "repaired_by"
    ) == [
        (1, at_hour(0.2), 202, 2),
        (2, at_hour(0), 7, None),
        (3, at_hour(24), None, None),
        (4, None, -1, None),
    ]


def test_compaction_writes_plain_parquet_without_data_loss_and_is_idempotent(
    spark, store
):
    target_store = create_temp_store(spark)
    removed_table = target_store.table(REMOVED_TELEMETRY)
    files_per_run = []
    store.telemetry.append(
        telemetry(spark, (1, 1, 0.5, None), (2, 1, 0, 7), (3, 2, 0, 8), (4, 1, None, 9))
    )
    for _ in range(2):
        upkeep.compact_telemetry(store.telemetry, target_store.telemetry, removed_table)
        files_per_run.append(set(Path(target_store.root).rglob("*.parquet")))
        compacted_df = spark.read.parquet(target_store.telemetry.path)
        assert collect_sorted_rows(compacted_df, "id", "ts", "overall_intensity") == [
            (1, at_hour(0), None),
            (3, at_hour(0), 8),
        ]
        assert collect_sorted_rows(removed_table.read(), "id", "overall_intensity") == [
            (2, 7),
            (4, 9),
        ]
    assert (
        target_store.telemetry.days() == ["2025-03-08"]
        and files_per_run[0] == files_per_run[1]
    )


def test_upsert_does_not_overwrite_newer_forecast_with_late_arrival(spark, store):
    latest_table = store.serving_table(LATEST_PREDICTIONS)
    first_batch = predictions(
        spark, (1, "a", 11, 12, 1.0), (2, "b", 11, 12, 2.0), (3, "a", 11, 30, 3.0)
    )
    second_batch = predictions(
        spark, (4, "a", 10, 12, 4.0), (5, "b", 11, 12, 5.0), (6, "b", 11, 12, nan)
    )
    for batch in (first_batch, second_batch, second_batch):
        upkeep.upsert_latest_predictions(batch, latest_table)
    assert collect_sorted_rows(latest_table.read(), "prediction_id") == [
        (1,),
        (3,),
        (5,),
    ]


def test_late_row_refreshes_only_its_day_partition(spark, store):
    summary_table = store.serving_table(DAILY_SUMMARY)
    days = store.telemetry.append(make_telemetry_series(spark, {0: 100, 24: 200})).days
    upkeep.refresh_daily_summary(store.telemetry, summary_table, days)
    second_day_files = summary_table.read(days[1:]).inputFiles()

    late_write_result = store.telemetry.append(
        make_telemetry_series(spark, {1: 300, 2: 5000}).drop("id")
    )
    for _ in range(2):
        upkeep.refresh_daily_summary(
            store.telemetry, summary_table, late_write_result.days
        )
    assert collect_sorted_rows(
        summary_table.read(), "n_hours", "mean_intensity", "max_intensity"
    ) == [(1, 200.0, 200), (3, 200.0, 300)]
    assert summary_table.read(days[1:]).inputFiles() == second_day_files


def test_compaction_scales_tasks_with_row_count_and_aggregates_only_after_shuffle(
    spark, store, monkeypatch, explain
):
    monkeypatch.setattr(upkeep, "COMPACTED_ROWS_PER_TASK", 10)
    n_tasks = spark.sparkContext.defaultParallelism + 3
    target_store = create_temp_store(spark)
    appended_dfs = []
    store.telemetry.append(
        make_telemetry_series(spark, {n / 2: n for n in range(10 * n_tasks)})
    )
    tables = target_store.telemetry, target_store.table(REMOVED_TELEMETRY)
    for table in tables:
        monkeypatch.setattr(
            table,
            "append",
            lambda df, original_append=table.append: appended_dfs.append(df)
            or original_append(df),
        )
    upkeep.compact_telemetry(store.telemetry, *tables)
    assert [table.read().count() for table in tables] == [5 * n_tasks] * 2
    assert [df.rdd.getNumPartitions() for df in appended_dfs] == [n_tasks] * 2
    assert (
        "Aggregate" not in explain(appended_dfs[0], "simple").partition("Exchange")[2]
    )
