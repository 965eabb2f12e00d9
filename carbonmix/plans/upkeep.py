"""Table maintenance plans: inspection, backfill, repair and compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from carbonmix.functions.clock import utc_day_sql
from carbonmix.jobs import upkeep
from carbonmix.jobs.ingest import load_polls
from carbonmix.operators import quality, readings, staging
from carbonmix.schemas import METRICS, SHARE_COLUMNS
from carbonmix.sources import inputs
from carbonmix.sources.files import materialize
from carbonmix.sources.replay import split_into_batches
from carbonmix.sources.store import (
    DAILY_SUMMARY,
    LATEST_PREDICTIONS,
    REMOVED_TELEMETRY,
    create_temp_store,
)

_TELEMETRY_COLUMNS = ("id", "area_id", "ts", *METRICS)

_IS_VALID_READING = " AND ".join(
    [
        "overall_intensity BETWEEN 0 AND 1000",
        *(f"{share} BETWEEN 0 AND 100" for share in SHARE_COLUMNS),
    ]
)
_AREA_TOTALS = f"""
SELECT area_id, zeroifnull(stored_rows) AS stored_rows, zeroifnull(intensity_sum) AS intensity_sum,
    zeroifnull(n_unsound) AS n_unsound, newest_ts, zeroifnull(n_runs) AS n_runs, zeroifnull(logged_rows) AS logged_rows
FROM (
    SELECT area_id, count(*) AS stored_rows, sum(overall_intensity) AS intensity_sum,
        count_if(({_IS_VALID_READING}) IS NOT TRUE) AS n_unsound, max(ts) AS newest_ts
    FROM IDENTIFIER(:telemetry) GROUP BY area_id
) FULL JOIN (
    SELECT area_id, count(*) AS n_runs, sum(rows_inserted) AS logged_rows FROM IDENTIFIER(:runs) GROUP BY area_id
) USING (area_id)"""


def validate_staged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed validation checks for each staged record."""
    return quality.validate_staged_readings(inputs.staged_readings(spark, data_dir))


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per area and hour. A count above one indicates a race between concurrent writers."""
    return readings.count_rows_per_hour(inputs.telemetry(spark, data_dir))


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing hours that need a backfill."""
    return readings.find_telemetry_gaps(inputs.telemetry(spark, data_dir))


def new_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records whose hour is not stored yet, as a backfill dry run."""
    staged_df = inputs.staged_readings(spark, data_dir)
    return staging.get_records_for_new_hours(
        staged_df, inputs.telemetry(spark, data_dir)
    )


def first_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged records, keeping the first received for each area and hour."""
    deduplicated_df = staging.get_first_record_per_hour(
        inputs.staged_readings(spark, data_dir)
    )
    return deduplicated_df.select(
        "area_id", "hour_ts", "record_id", "overall_intensity", "n_discarded"
    )


def append_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the telemetry table from the staged records and return the full table."""
    table = create_temp_store(spark, inputs.telemetry(spark, data_dir)).telemetry
    upkeep.append_telemetry(inputs.staged_readings(spark, data_dir), table)
    return table.read().select(*_TELEMETRY_COLUMNS)


def repair_invalid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the telemetry table from the staged records and return the full table."""
    table = create_temp_store(spark, inputs.telemetry(spark, data_dir)).telemetry
    upkeep.repair_invalid_hours(inputs.staged_readings(spark, data_dir), table)
    return table.read().select(
        *_TELEMETRY_COLUMNS, isnotnull("repaired_by").alias("repaired")
    )


def operate_sql_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to a store with both plain SQL and the library's jobs, and return per-area totals.

    An external session inserts the telemetry and the run log with SQL. The jobs then load the polls and repair the
    telemetry table, and a third session queries the tables by name to compute the totals.
    """
    store = create_temp_store(spark)
    external_session = spark.newSession()
    store.ensure_tables()
    for table, read_source in (
        (store.telemetry, inputs.telemetry),
        (store.run_log, inputs.etl_runs),
    ):
        select_sql = f"SELECT /*+ REBALANCE(utc_day) */ *, {utc_day_sql(table.spec.time_column)} AS utc_day FROM {{rows}}"
        external_session.sql(
            f"INSERT INTO {table.name} BY NAME {select_sql}",
            rows=read_source(external_session, data_dir),
        )
    load_polls(inputs.polls(spark, data_dir), store).require_log()
    upkeep.repair_invalid_hours(
        inputs.staged_readings(spark, data_dir), store.telemetry
    )
    totals_df = spark.newSession().sql(
        _AREA_TOTALS, {"telemetry": store.telemetry.name, "runs": store.run_log.name}
    )
    return materialize(totals_df, spark=spark)


def compact_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the telemetry table into a new store and return the retained rows."""
    source_store = create_temp_store(spark, inputs.telemetry(spark, data_dir))
    target_store = create_temp_store(spark)
    upkeep.compact_telemetry(
        source_store.telemetry,
        target_store.telemetry,
        target_store.table(REMOVED_TELEMETRY),
    )
    return target_store.telemetry.read().select(*_TELEMETRY_COLUMNS, "utc_day")


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecast batches into the latest predictions table in arrival order and return the table."""
    latest_table = create_temp_store(spark).serving_table(LATEST_PREDICTIONS)
    for batch_df in split_into_batches(
        inputs.predictions(spark, data_dir), "prediction_id"
    ):
        upkeep.upsert_latest_predictions(batch_df, latest_table)
    return latest_table.read().drop("utc_day")


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append telemetry in batches, refreshing the daily summary after each, and return the summary."""
    store = create_temp_store(spark)
    summary_table = store.serving_table(DAILY_SUMMARY)
    for batch_df in split_into_batches(inputs.telemetry(spark, data_dir), "id"):
        upkeep.refresh_daily_summary(
            store.telemetry, summary_table, store.telemetry.append(batch_df).days
        )
    return summary_table.read()
