"""Target stores for the load jobs, and their table definitions."""

import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from carbonmix import schemas
from carbonmix.functions.clock import add_hours, day_start, hour_of_day, utc_day
from carbonmix.sources.database_table import Database, DatabaseTable
from carbonmix.sources.files import FileSystemDir, new_work_dir
from carbonmix.sources.parquet_table import ParquetTable
from carbonmix.sources.row_ids import assign_row_ids
from carbonmix.sources.serving_table import ServingTable
from carbonmix.sources.tables import Table, TableSpec, WriteResult

# `poll_id` and `fetched_at` identify the run that wrote a row; `repaired_by` is the staged record that corrected it.
# Within an area, ids increase in fetch order, as if its polls had been loaded sequentially.
TELEMETRY = TableSpec(
    "telemetry",
    f"{schemas.TELEMETRY_SCHEMA}, poll_id bigint, fetched_at timestamp, repaired_by bigint",
    time_column="ts",
    id_column="id",
    id_order=("coalesce(fetched_at, ts)", "poll_id", "area_id"),
    sort_by=("ts", "area_id", "id"),
)

# `is_final` is false if the store rejected the write, so that the poll can be retried.
RUN_LOG = TableSpec(
    "etl_runs",
    f"{schemas.ETL_RUNS_SCHEMA}, poll_id bigint, failed_step string, violations string, is_stale boolean, "
    "is_final boolean",
    time_column="run_timestamp",
    id_column="id",
    id_order=("run_timestamp", "poll_id", "area_id"),
    id_spread=("area_id", "poll_id"),
    code_columns=("status", "failed_step"),
)

FEED_ATTEMPTS = TableSpec(
    "feed_attempts", schemas.FEED_RESPONSES_SCHEMA, "requested_at"
)
RUN_TRACES = TableSpec(
    "run_traces",
    "area_id bigint, poll_id bigint, fetched_at timestamp, n_attempts int, fetch_ms bigint, failed_feed string, "
    "cause string, http_status int, transport_error string",
    "fetched_at",
)

QUARANTINE = TableSpec(
    "quarantine",
    f"{schemas.POLLS_SCHEMA}, failed_step string, reason string",
    "fetched_at",
)
REMOVED_TELEMETRY = TableSpec("removed_telemetry", TELEMETRY.schema, "ts")

# Forecasts are partitioned by target day, matching the readings they are evaluated against.
PREDICTIONS = TableSpec(
    "predictions",
    schemas.PREDICTIONS,
    time_column="target_ts",
    id_column="prediction_id",
    id_order=("target_ts", "area_id", "origin_ts", "metric", "model"),
    compression="zstd",
)
LATEST_PREDICTIONS = TableSpec("latest_predictions", schemas.PREDICTIONS, "target_ts")
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    "area_id bigint, utc_day date, n_hours bigint, mean_intensity double, min_intensity int, "
    "max_intensity int, mean_gas double, mean_nuclear double, mean_wind double, mean_solar double",
    "utc_day",
)

# Written to a relational database, where times are stored as UTC wall-clock values in TIMESTAMP columns.
HOURLY_REPORT = TableSpec(
    "hourly_report",
    "hour_ts timestamp_ntz, n_readings bigint, mean_intensity double, n_runs bigint, n_failed bigint, "
    "last_run_at timestamp_ntz",
    time_column="hour_ts",
    id_column="hour_ts",
)


class Store:
    """The telemetry and run log tables required by every load."""

    def __init__(self, telemetry: Table, run_log: Table):
        self.telemetry = telemetry
        self.run_log = run_log

    def ensure_tables(self) -> None:
        """Create the telemetry and run log tables if they do not exist."""
        self.telemetry.create_if_absent()
        self.run_log.create_if_absent()


class DatabaseStore(Store):
    """A store that keeps the telemetry and run log in a relational database."""

    def __init__(self, spark: SparkSession, database: Database):
        super().__init__(
            DatabaseTable(spark, database, TELEMETRY),
            DatabaseTable(spark, database, RUN_LOG),
        )


class TelemetryTable(ParquetTable):
    """The telemetry table. Appends refresh the `recent_telemetry` view if it exists."""

    def recent_view_statement(self) -> str:
        """Return the DDL for a view starting one day before the latest day, so it always covers the last 24 hours.

        A literal bound, unlike a subquery, lets Spark prune older partitions without listing them.
        """
        return (
            f"CREATE OR REPLACE VIEW {self.database}.recent_telemetry AS\n"
            f"SELECT * FROM (\n{self.as_sql()}\n) WHERE utc_day >= DATE '{self.newest_day() or date.min}' - 1"
        )

    def append(self, df: DataFrame) -> WriteResult:
        result = super().append(df)
        if result.n_rows and self.spark.catalog.tableExists(
            f"{self.database}.recent_telemetry"
        ):
            self.spark.sql(self.recent_view_statement())
        return result


class PredictionsTable(ParquetTable):
    """The predictions table. Also accepts packed input: one row per origin with a `PACKED_FORECASTS` array."""

    def append(self, df: DataFrame) -> WriteResult:
        """Append predictions. Packed rows are shuffled, sorted and assigned ids first, and exploded only on write.

        Within a day, their ids are ordered by area, origin and horizon.
        """
        if schemas.PACKED_FORECASTS not in df.columns:
            return super().append(df)
        self.create_if_absent()
        key_columns = ("area_id", "origin_ts", "metric", "model")
        daily_df = self._cut_at_midnight(df, key_columns).withColumn(
            "prediction_id", lit(None).cast("bigint")
        )
        packed_spec = replace(self.spec, id_order=("midnight", *key_columns))
        numbered_df, new_ids = assign_row_ids(
            daily_df, packed_spec, self._first_free_id, n_ids=bit_count("present")
        )

        exploded = numbered_df.select(
            "*", posexplode("values").alias("index", "predicted")
        ).filter(isnotnull("predicted"))
        horizon = col("first_horizon") + col("index")
        row_id = expr("prediction_id + bit_count(present & (shiftleft(1, index) - 1))")
        columns = {
            "prediction_id": row_id,
            "horizon": horizon,
            "target_ts": add_hours("origin_ts", horizon),
        }
        return replace(
            self._insert(
                self._conform(exploded.withColumns(columns)), is_in_order=True
            ),
            new_ids=new_ids,
        )

    @staticmethod
    def _cut_at_midnight(
        packed_df: DataFrame, key_columns: tuple[str, ...]
    ) -> DataFrame:
        """Return one row per origin and target day, with that day's `values` and a `present` bitmask of non-nulls."""
        n_same_day = 23 - hour_of_day("origin_ts")
        day_slices = (
            struct(
                start.alias("first_horizon"),
                F.slice(schemas.PACKED_FORECASTS, start, length).alias("values"),
            )
            for start, length in ((lit(1), n_same_day), (n_same_day + 1, lit(24)))
        )
        bitmask = expr(
            " | ".join(
                f"if(get(`values`, {index}) IS NULL, 0, {1 << index})"
                for index in range(24)
            )
        )
        midnight = day_start(utc_day(add_hours("origin_ts", col("first_horizon"))))
        daily_df = packed_df.select(*key_columns, inline(array(*day_slices)))
        return daily_df.withColumns({"present": bitmask, "midnight": midnight}).filter(
            isnotnull(array_max("values"))
        )


class ParquetStore(Store):
    """A directory of Parquet tables: telemetry, the run log and the tables derived from them.

    The tables are registered in the catalog under `database`, which defaults to a name derived from the root path.
    """

    telemetry: TelemetryTable
    run_log: ParquetTable

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = (
            database
            or f"carbonmix_{uuid.uuid5(uuid.NAMESPACE_URL, FileSystemDir(spark, root).uri).hex[:16]}"
        )
        if not (self.database.isascii() and self.database.isidentifier()):
            raise ValueError(f"{self.database} is not a plain name for a database")
        super().__init__(
            TelemetryTable(spark, self.root, self.database, TELEMETRY),
            self.table(RUN_LOG),
        )
        self.predictions = PredictionsTable(
            spark, self.root, self.database, PREDICTIONS
        )

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self.spark, self.root, self.database, spec)

    def serving_table(self, spec: TableSpec) -> ServingTable:
        return ServingTable(self.spark, self.root, self.database, spec)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job on this store."""
        return f"{self.root}/checkpoints/{job_name}"


def open_store(
    spark: SparkSession, location: str, database_name: str | None = None
) -> Store:
    """Open a database store for a `jdbc:` URL, or otherwise a Parquet store registered as `database_name`."""
    if location.startswith("jdbc:"):
        return DatabaseStore(spark, Database(location))
    return ParquetStore(spark, location, database_name)


def create_temp_store(
    spark: SparkSession, telemetry: DataFrame | None = None
) -> ParquetStore:
    """Create a store in a new shared working directory, optionally seeded with a writable copy of `telemetry`."""
    store = ParquetStore(spark, new_work_dir(spark, "store"))
    if telemetry is not None:
        store.telemetry.append(telemetry)
    return store
