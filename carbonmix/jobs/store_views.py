"""Reporting views for a store, registered in its catalog database and saved as a SQL script in its folder.

Every view except `forecast_errors`, which covers the full history, exposes `utc_day` and groups and joins by it.
Readings and forecasts are both partitioned by the day they describe, so a filter on that column prunes both tables.
`last_24_hours` and `recent_actual_vs_predicted` need no filter because they start from the latest partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from carbonmix.functions.clock import DAY, floor_hour_sql
from carbonmix.schemas import INTENSITY, METRICS, SHARE_COLUMNS
from carbonmix.sources.files import FileSystemDir
from carbonmix.sources.store import ParquetStore

_STATEMENT_DELIMITER = ";\n\n"
# Otherwise a session would cache each partition's file listing and miss files added by other sessions.
_DISABLE_FILE_CACHE_SQL = "SET spark.sql.hive.filesourcePartitionFileCacheSize = 0"

_DECIMAL_SHARES_SQL = ", ".join(
    f"coalesce(try_cast({share} AS DECIMAL(18, 6)), 0) AS {share}"
    for share in SHARE_COLUMNS
)
_FIRST_VALUES_SQL = ", ".join(
    f"double(min_by({metric}, id)) AS {metric}" for metric in METRICS
)
_DAY_AGO_SQL = (
    f"(SELECT timestamp_micros(unix_micros(max(ts)) - {DAY}) FROM recent_telemetry)"
)


def _actuals_sql(table_name: str) -> str:
    """Build the hourly actuals query. Unlike UNPIVOT, `stack` lets Spark propagate a day filter across a join."""
    return f"""
SELECT utc_day, area_id, hour_ts, metric, if(abs(value) < double('inf'), value, NULL) AS actual
FROM (
    SELECT utc_day, area_id, {floor_hour_sql("ts")} AS hour_ts, {_FIRST_VALUES_SQL}
    FROM {table_name} WHERE ts IS NOT NULL GROUP BY ALL
) LATERAL VIEW stack({len(METRICS)}, {", ".join(f"'{name}', {name}" for name in METRICS)}) AS metric, value"""


def _join_latest_forecasts_sql(table_name: str) -> str:
    return f"""
SELECT area_id, hour_ts, metric, model, actual, latest.*, latest.predicted - actual AS forecast_error, utc_day
FROM ({_actuals_sql(table_name)}
) LEFT JOIN (
    SELECT utc_day, area_id, hour_ts, metric, model, max(struct(origin_ts, horizon, predicted)) AS latest
    FROM stored_forecasts GROUP BY ALL
) USING (utc_day, area_id, hour_ts, metric)"""


_VIEWS = {
    "stored_forecasts": """
SELECT utc_day, area_id, target_ts AS hour_ts, metric, model, origin_ts,
    max_by(horizon, prediction_id) AS horizon, max_by(predicted, prediction_id) AS predicted
FROM stored_predictions WHERE abs(predicted) < double('inf') AND origin_ts < target_ts GROUP BY ALL""",
    "complete_mix": f"""
SELECT * EXCEPT (utc_day), CAST(100 - ({" + ".join(SHARE_COLUMNS)}) AS DECIMAL(19, 6)) AS fuel_other_perc,
    fuel_other_perc < 0 AS over_100, utc_day
FROM (SELECT id, area_id, ts, {_DECIMAL_SHARES_SQL}, utc_day FROM stored_telemetry)""",
    "last_24_hours": f"""
SELECT id, area_id, ts, {", ".join(METRICS)}, utc_day FROM recent_telemetry WHERE ts > {_DAY_AGO_SQL}""",
    "actual_vs_predicted": _join_latest_forecasts_sql("stored_telemetry"),
    "recent_actual_vs_predicted": f"{_join_latest_forecasts_sql('recent_telemetry')}\nWHERE hour_ts > {_DAY_AGO_SQL}",
    "forecast_errors": f"""
SELECT model, metric, horizon, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(pow(error, 2))) AS rmse, 100 * avg(abs(try_divide(error, actual))) AS mape
FROM (
    SELECT *, predicted - actual AS error FROM ({_actuals_sql("stored_telemetry")}
    ) JOIN stored_forecasts USING (utc_day, area_id, hour_ts, metric)
)
WHERE actual IS NOT NULL GROUP BY ALL""",
}

_HOURLY_CHART_SQL = f"""
WITH hours AS (
    SELECT {floor_hour_sql("ts")} AS hour_ts, count(*) AS n_rows, avg({INTENSITY}) AS mean_intensity,
        avg(double(fuel_other_perc)) AS mean_other_perc
    FROM last_24_hours JOIN complete_mix USING (utc_day, id, ts)
    WHERE utc_day >= date_from_unix_date(:first_day) GROUP BY ALL
), errors AS (
    SELECT hour_ts, count(forecast_error) AS n_pairs, avg(abs(forecast_error)) AS mae
    FROM actual_vs_predicted
    WHERE metric = '{INTENSITY}' AND utc_day >= date_from_unix_date(:first_day) GROUP BY ALL
)
SELECT hour_ts, n_rows, mean_intensity, mean_other_perc, zeroifnull(n_pairs) AS n_pairs, mae
FROM hours LEFT JOIN errors USING (hour_ts)"""


def publish_store_views(store: ParquetStore) -> None:
    """Create or replace the views in the store's database and save the DDL as a versioned script under `views/`."""
    tables = (store.telemetry, store.run_log, store.predictions)
    for table in tables:
        table.create_if_absent()
    views = {
        "stored_telemetry": store.telemetry.as_sql(),
        "stored_predictions": store.predictions.as_sql(),
    } | _VIEWS
    statements = [
        _DISABLE_FILE_CACHE_SQL,
        *dict.fromkeys(
            statement for table in tables for statement in table.declaration()
        ),
        f"USE {store.database}",
        store.telemetry.recent_view_statement(),
        *(
            f"CREATE OR REPLACE VIEW {name} AS\n{sql.strip()}"
            for name, sql in views.items()
        ),
    ]
    folder = _script_folder(store.spark, store.root)
    script = _STATEMENT_DELIMITER.join([*statements, ""])
    _run(store.spark.newSession(), script)
    version = int((_find_latest_script(folder) or "0").removesuffix(".sql")) + 1
    folder.write_bytes(f"{version:06}.sql", script.encode())


def attach_store_views(spark: SparkSession, location: str) -> None:
    """Register the tables and published views of the store at `location` so they can be queried by unqualified name.

    The session then always sees current data. It only needs to reattach when a process using a different catalog
    adds a new day partition.
    """
    folder = _script_folder(spark, location)
    if (script_name := _find_latest_script(folder)) is None:
        raise FileNotFoundError(f"No views have been published in {location}")
    _run(spark, folder.read_bytes(script_name).decode())
    spark.sql(
        ParquetStore(
            spark, location, spark.catalog.currentDatabase()
        ).telemetry.recent_view_statement()
    )


def hourly_chart(spark: SparkSession) -> DataFrame:
    """Query the views for the last 24 hours' row count, intensity, Other share and MAE by hour, across all areas."""
    (first_day,) = spark.sql(
        "SELECT unix_date(min(utc_day)) FROM last_24_hours"
    ).first()
    return spark.sql(_HOURLY_CHART_SQL, {"first_day": first_day or 0})


def _script_folder(spark: SparkSession, location: str) -> FileSystemDir:
    return FileSystemDir(spark, f"{location}/views")


def _find_latest_script(folder: FileSystemDir) -> str | None:
    return max(
        (name for name in folder.names() if name.removesuffix(".sql").isdigit()),
        default=None,
    )


def _run(spark: SparkSession, script: str) -> None:
    for statement in filter(None, script.split(_STATEMENT_DELIMITER)):
        spark.sql(statement)
