"""Tests for store interoperability with plain SQL clients and Parquet readers."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from carbonmix.jobs import upkeep
from carbonmix.jobs.ingest import load_polls
from carbonmix.sources import row_ids
from carbonmix.sources.store import ParquetStore
from carbonmix.sources.tables import NULL_DAY_PARTITION, TableSpec
from tests.builders import at_hour, poll, polls, runs, make_telemetry_series
from tests.compare import collect_sorted_rows
from tests.test_upkeep import make_staged_readings


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_sql_inserted_rows_reserve_their_hours_and_ids_and_are_repaired_in_place(
    spark, store
):
    store.ensure_tables()
    external_session = spark.newSession()
    table_name = store.telemetry.name
    external_session.sql(
        f"""INSERT INTO {table_name} (id, area_id, ts, overall_intensity, utc_day) VALUES
        (700, 1, TIMESTAMP'2025-03-08 01:30:00Z', 5000, DATE'2025-03-08'),
        (7, 1, TIMESTAMP'2025-03-08 02:00:00Z', -1, NULL),
        (8, 1, TIMESTAMP'2025-03-20 00:00:00Z', 10, DATE'2025-03-20')"""
    )
    external_session.sql(
        f"INSERT INTO {store.run_log.name} (id, area_id) VALUES (40, 1)"
    )
    files_per_run = []
    untouched_files = list_parquet_files(f"{store.telemetry.path}/utc_day=2025-03-20")
    staged_df = make_staged_readings(
        spark, (1, 5, 1, 100.0), (2, 5, 2, 200.0), (3, 5, 4, 400.0)
    )
    for _ in range(2):
        load_polls(
            polls(spark, poll(1, 1), poll(2, 2), poll(3, 4, None), poll(4, 3)), store
        ).require_log()
        upkeep.repair_invalid_hours(staged_df, store.telemetry)
        files_per_run.append(list_parquet_files(store.root))
    assert untouched_files < files_per_run[0] == files_per_run[1]

    expected = [
        (7, at_hour(2), 200),
        (8, at_hour(288), 10),
        (700, at_hour(1.5), 100),
        (701, at_hour(4), 400),
        (702, at_hour(3), 180),
    ]
    for df in (
        spark.newSession().table(table_name),
        spark.read.parquet(store.telemetry.path),
        store.telemetry.read(),
    ):
        assert collect_sorted_rows(df, "id", "ts", "overall_intensity") == expected
    log_rows = collect_sorted_rows(
        spark.newSession().table(store.run_log.name), "id", "status"
    )
    assert log_rows == [
        (40, None),
        (41, "skipped"),
        (42, "skipped"),
        (43, "success"),
        (44, "success"),
    ]


def test_tables_dropped_from_catalog_are_recovered_with_all_rows(spark, tmp_path):
    location = str(tmp_path / "the grid's store")
    ParquetStore(spark, location, "grid").telemetry.append(
        make_telemetry_series(spark, {0: 10, 24: 20, None: 30})
    )
    spark.sql("DROP DATABASE grid CASCADE")
    ParquetStore(spark, location, "grid").ensure_tables()
    assert collect_sorted_rows(
        spark.sql("SELECT overall_intensity FROM grid.telemetry")
    ) == [(10,), (20,), (30,)]
    assert {path.suffix for path in Path(location).rglob("*") if path.is_file()} == {
        ".parquet",
        ".crc",
        "",
    }

    ParquetStore(spark, location, "grid").ensure_tables()
    with pytest.raises(ValueError, match="lies in"):
        ParquetStore(spark, str(tmp_path / "elsewhere"), "grid").ensure_tables()
    with pytest.raises(ValueError, match="holds struct"):
        ParquetStore(spark, location, "other").table(
            TableSpec("telemetry", "ts timestamp", "ts")
        ).create_if_absent()


def test_caller_owned_store_is_overwritten_only_by_its_owner(spark, tmp_path):
    table = ParquetStore(spark, str(tmp_path / "store")).telemetry
    staged_df = make_staged_readings(spark, (1, 5, 0, 100.0))
    table.append(make_telemetry_series(spark, {0: 5000, None: 7}))
    files_before = list_parquet_files(table.path)
    with pytest.raises(PermissionError, match="did not make"):
        upkeep.repair_invalid_hours(staged_df, table)
    repair_plan = upkeep.plan_repair(staged_df, table, str(tmp_path / "repair"))
    assert (repair_plan.n_rows, repair_plan.days, list_parquet_files(table.path)) == (
        1,
        ["2025-03-08"],
        files_before,
    )

    table.append(make_telemetry_series(spark, {1: 20}).drop("id"))
    spark.sql(repair_plan.statement)
    assert collect_sorted_rows(
        spark.read.parquet(table.path), "id", "overall_intensity"
    ) == [(0, 100), (1, 7), (2, 20)]


def test_skewed_day_is_assigned_ids_in_multiple_buckets_and_written_once(
    spark, store, monkeypatch
):
    monkeypatch.setattr(row_ids, "ROWS_PER_PILE", 50)
    monkeypatch.setattr(DataFrameWriter, "parquet", None)
    runs_df = runs(
        spark,
        *((n, 1, 5, "success") for n in range(300)),
        (300, 1, 30, "success"),
        (301, 1, None, None),
    )
    write_result = store.run_log.append(runs_df.withColumnRenamed("id", "poll_id"))
    ids, poll_ids = zip(
        *collect_sorted_rows(store.run_log.read(), "id", "poll_id"), strict=True
    )
    assert write_result.days == [
        "2025-03-08",
        "2025-03-09",
        NULL_DAY_PARTITION,
    ] and ids == tuple(range(1, 303))
    assert (
        sum(
            next_id < prev_id
            for prev_id, next_id in zip(poll_ids, poll_ids[1:], strict=False)
        )
        == 5
    )
