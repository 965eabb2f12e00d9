"""Tests for stored tables and the shared working directory."""

import os
from math import inf, nan
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, unix_seconds, when
from carbonmix.sources.files import FileSystemDir, new_work_dir, scratch_space
from carbonmix.sources.replay import split_into_batches
from carbonmix.sources.store import REMOVED_TELEMETRY, TELEMETRY, ParquetStore
from carbonmix.sources.tables import (
    NULL_DAY_PARTITION,
    TableSpec,
    get_distinct_days,
    shift_days,
)
from tests.builders import at_hour, frame, make_telemetry_series, telemetry
from tests.compare import collect_sorted_rows

DAY_1, DAY_2 = "2025-03-08", "2025-03-09"


@pytest.fixture(params=["own", "callers"])
def serving_table(spark, store, tmp_path, request):
    """Return a table with three daily partitions of one row each, in a store owned by this run or by the caller."""
    table = (
        store if request.param == "own" else ParquetStore(spark, str(tmp_path))
    ).serving_table(REMOVED_TELEMETRY)
    table.replace_days(
        make_telemetry_series(spark, {0: 10, 24: 20, 48: 30}),
        [DAY_1, DAY_2, "2025-03-10"],
    )
    return table


def make_failing_df(spark):
    """Return a DataFrame in which one row raises an error when evaluated."""
    df = (
        make_telemetry_series(spark, dict.fromkeys(range(40), 1))
        .drop("id")
        .repartition(4)
    )
    should_fail = unix_seconds("ts") % 86400 == 20 * 3600
    return df.withColumn(
        "overall_intensity", when(should_fail, raise_error("disk full")).otherwise(1)
    )


def values(df):
    return [value for (value,) in collect_sorted_rows(df, "overall_intensity")]


def test_append_assigns_unique_ids_after_max_bigint_id(spark, store):
    store.telemetry.append(telemetry(spark, (2**63 - 1, 1, 0, 1), (2**63 - 9, 1, 1, 1)))
    for _ in range(2):
        store.telemetry.append(
            make_telemetry_series(spark, {2: 1, 3: 1, 4: 1}).drop("id")
        )
    assert len(set(collect_sorted_rows(store.telemetry.read(), "id"))) == 8


def test_append_assigns_ids_in_timestamp_order(spark, store):
    store.telemetry.append(
        make_telemetry_series(spark, {hour: hour for hour in range(999, 0, -7)}).drop(
            "id"
        )
    )
    assert collect_sorted_rows(
        store.telemetry.read(), "id", "overall_intensity"
    ) == list(enumerate(range(5, 1000, 7), start=1))


def test_replace_days_preserves_other_partitions_and_caller_owned_files(
    spark, serving_table
):
    table = serving_table
    snapshot_df = table.read()
    files_before = set(Path(table.path).rglob("*"))

    scaled_df = table.read([DAY_1]).withColumn(
        "overall_intensity", col("overall_intensity") * 10
    )
    table.replace_days(scaled_df, [DAY_1, DAY_2])
    assert values(table.read()) == [30, 100]
    if table.folder.is_from_this_run:
        assert (
            values(spark.table(table.name))
            == values(spark.read.parquet(table.path))
            == [30, 100]
        )
    else:
        assert values(snapshot_df) == [10, 20, 30] and files_before <= set(
            Path(table.path).rglob("*")
        )
        assert table.superseded_folders() == [
            f"{table.path}/utc_day={day}/revision=0" for day in (DAY_1, DAY_2)
        ]

    table.replace_days(make_telemetry_series(spark, {25: 2}), [DAY_2])
    assert values(table.read()) == [2, 30, 100]


def test_orphaned_task_output_from_crashed_job_is_not_committed(spark, store):
    store.telemetry.append(make_telemetry_series(spark, {0: 10}))
    table_path = Path(store.telemetry.path)
    (data_file,) = table_path.rglob("*.parquet")
    orphaned_dir = (
        table_path
        / "_temporary/0/task_202501010000_0001_m_000000"
        / data_file.parent.relative_to(table_path)
    )
    orphaned_dir.mkdir(parents=True)
    (orphaned_dir / "part-crashed.parquet").write_bytes(data_file.read_bytes())

    store.telemetry.append(make_telemetry_series(spark, {1: 20}).drop("id"))
    assert values(store.telemetry.read()) == [10, 20]


def test_failed_replace_days_leaves_table_unchanged(spark, serving_table):
    with pytest.raises(PySparkException, match="disk full"):
        serving_table.replace_days(make_failing_df(spark), [DAY_1, DAY_2])
    assert values(serving_table.read()) == [10, 20, 30]


def test_rejects_existing_table_with_mismatched_schema(store):
    store.ensure_tables()
    with pytest.raises(ValueError, match="holds"):
        store.table(TableSpec("telemetry", "ts timestamp", "ts")).create_if_absent()


def test_scratch_space_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    FileSystemDir(spark, new_work_dir(spark, "kept")).write_bytes("note", b"kept")
    entries_before = set(os.listdir(shared_dir))
    with scratch_space(spark) as materialize:
        assert all(
            shared_dir in file for file in materialize(spark.range(3)).inputFiles()
        )
    assert set(os.listdir(shared_dir)) == entries_before


def test_write_bytes_does_not_overwrite_existing_file(spark):
    work_dir = FileSystemDir(spark, new_work_dir(spark, "files"))
    work_dir.write_bytes("a", b"first")
    with pytest.raises(FileExistsError):
        work_dir.write_bytes("a", b"second")
    assert work_dir.read_bytes("a") == b"first"


def test_day_partition_helpers(spark):
    assert get_distinct_days(
        make_telemetry_series(spark, {0: 1, 1: 1, 24: 1, None: 1}), "ts"
    ) == [DAY_1, DAY_2, NULL_DAY_PARTITION]
    assert shift_days(["2024-03-01", NULL_DAY_PARTITION], (-1, 0)) == [
        "2024-02-29",
        "2024-03-01",
    ]


def test_batches_are_consecutive_and_cover_every_row(spark):
    df = frame(
        spark, "id bigint", [(id_,) for id_ in [-(2**63), *range(30), 7, 7, 2**63 - 1]]
    )
    batches = [collect_sorted_rows(batch) for batch in split_into_batches(df, "id")]
    assert len(batches) == 3 and all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(df)
