"""Table maintenance jobs: backfill, repair, compaction and refresh. Each touches only the affected day partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, sort_array

from carbonmix.functions.clock import floor_hour
from carbonmix.functions.sizing import estimate_num_tasks
from carbonmix.operators.accuracy import get_latest_forecasts, filter_valid_forecasts
from carbonmix.operators.dashboard import daily_summary
from carbonmix.operators.readings import readings
from carbonmix.operators.staging import (
    find_repairs,
    get_first_record_per_hour,
    filter_new_hours,
)
from carbonmix.schemas import METRICS
from carbonmix.sources.files import FileSystemDir, materialize, scratch_space
from carbonmix.sources.parquet_table import ParquetTable
from carbonmix.sources.serving_table import ServingTable
from carbonmix.sources.tables import (
    NULL_DAY_PARTITION,
    Days,
    Table,
    WriteResult,
    collect_days,
    day_sql,
    get_distinct_days,
)

COMPACTED_ROWS_PER_TASK = 250_000

# Maps each column that a repair updates to its source field in the staged record.
_REPAIRED = {metric: metric for metric in METRICS} | {"repaired_by": "record_id"}


class RepairPlan(NamedTuple):
    """The number of rows to repair, the affected day partitions, and the Spark SQL `statement` that overwrites them."""

    n_rows: int
    days: list[str]
    statement: str


def append_telemetry(staged: DataFrame, telemetry: Table) -> WriteResult:
    """Backfill the hours missing from the table, using the first storable staged record for each."""
    telemetry.create_if_absent()
    missing = filter_new_hours(
        get_first_record_per_hour(staged),
        telemetry.read(get_distinct_days(staged, "ts")),
    )
    return telemetry.append(
        missing.select("area_id", col("hour_ts").alias("ts"), *METRICS)
    )


def plan_repair(staged: DataFrame, telemetry: ParquetTable, folder: str) -> RepairPlan:
    """Plan the repair of each invalid stored row from the latest valid staged record for its hour.

    The corrections are written to the new `folder`, and the table is not modified. The statement joins them to the
    partitions as they are at execution time, so it preserves rows that arrive after planning and is idempotent.
    """
    telemetry.create_if_absent()
    stored = telemetry.read_folders(
        {*get_distinct_days(staged, "ts"), NULL_DAY_PARTITION}.intersection(
            telemetry.days()
        )
    )
    repairs = materialize(
        find_repairs(stored, staged).select("id", "utc_day", "repair"), folder
    )
    n_rows, days = repairs.agg(
        count("*"), sort_array(collect_days(col("utc_day")))
    ).first()

    repair_exprs = {
        column: f"nvl2(repair, repair.{field}, {column})"
        for column, field in _REPAIRED.items()
    }
    select_list = ", ".join(
        repair_exprs.get(column, column) for column in stored.columns
    )
    day_filter = (
        f"utc_day IN ({', '.join(map(day_sql, days)) or 'NULL'})"
        + " OR utc_day IS NULL" * (NULL_DAY_PARTITION in days)
    )
    path = FileSystemDir(telemetry.spark, folder).uri.replace("`", "``")
    statement = (
        f"INSERT OVERWRITE {telemetry.name} SELECT /*+ REBALANCE(utc_day) */ {select_list}\n"
        f"FROM {telemetry.name} LEFT JOIN (SELECT id, repair FROM parquet.`{path}`) USING (id) WHERE {day_filter}"
    )
    return RepairPlan(n_rows, days, statement)


def repair_invalid_hours(staged: DataFrame, telemetry: ParquetTable) -> WriteResult:
    """Execute `plan_repair` on a store created by this run, overwriting only the partitions that have corrections.

    Overwriting deletes files, so for any other store the owner must run the planned statement themselves.
    """
    if not telemetry.folder.is_from_this_run:
        raise PermissionError(
            f"This run did not make {telemetry.path}; run the statement of plan_repair yourself"
        )
    with scratch_space(telemetry.spark) as scratch:
        plan = plan_repair(staged, telemetry, scratch.new_path())
        if plan.n_rows:
            telemetry.spark.catalog.refreshTable(telemetry.name)
            telemetry.spark.sql(plan.statement)
    return WriteResult(plan.n_rows, plan.days)


def compact_telemetry(
    telemetry: ParquetTable,
    compacted: ParquetTable,
    removed: ParquetTable,
    days: Days | None = None,
) -> WriteResult:
    """Compact the given days (default: all) into a few plain Parquet files in `compacted`, one row per area and hour.

    Timestamps are truncated to the hour. Duplicates and rows with a null timestamp go to `removed`. Rows already in
    either table are not written again, and `telemetry` is not modified.
    """
    days = telemetry.days() if days is None else days
    stored = telemetry.read(days)
    value_columns = [
        column for column in stored.columns if column not in ("id", "area_id", "ts")
    ]
    # Nearly every row has a unique key, so map-side aggregation would hold a whole file split in memory.
    n_tasks = estimate_num_tasks(
        telemetry.spark, stored.count(), COMPACTED_ROWS_PER_TASK
    )
    by_hour = stored.filter(isnotnull("ts")).repartition(
        n_tasks, "area_id", floor_hour("ts")
    )
    deduplicated = readings(by_hour, value_columns).withColumnRenamed("hour_ts", "ts")
    result = compacted.append_new(deduplicated, ["area_id", "ts"], days)
    # Force a sort-merge join: the ids look small enough on disk to broadcast, but there is one per table row.
    compacted_ids = (
        compacted.read(days)
        .select("id", lit(True).alias("is_kept"))
        .repartition(n_tasks, "id")
        .hint("merge")
    )
    # Use a left join because an anti join would be pushed below the repartition and lose its partition count.
    joined = stored.repartition(n_tasks, "id").join(compacted_ids, "id", "left")
    removed.append_new(joined.filter(isnull("is_kept")).drop("is_kept"), ["id"], days)
    return result


def upsert_latest_predictions(
    predictions: DataFrame, latest: ServingTable
) -> WriteResult:
    """Upsert the latest forecast per target into `latest`. A late-arriving forecast never overwrites a newer one."""
    incoming = filter_valid_forecasts(predictions)
    days = get_distinct_days(incoming, "target_ts")
    candidates = latest.read(days).unionByName(incoming, allowMissingColumns=True)
    return latest.replace_days(get_latest_forecasts(candidates), days)


def refresh_daily_summary(
    telemetry: Table, summary: ServingTable, days: Days
) -> WriteResult:
    """Recompute the summary for the given days. Pass the days reported by a write to `telemetry`."""
    return summary.replace_days(daily_summary(telemetry.read(days)), days)
