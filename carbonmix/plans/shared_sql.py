"""DuckDB CTEs and expressions shared by the `*_sql` modules. Timestamps are converted to timezone-naive UTC."""

METRIC_COLUMNS = "overall_intensity, fuel_gas_perc, fuel_nuclear_perc, fuel_wind_perc, fuel_solar_perc"

IS_VALID_MIX = """(fuel_gas_perc BETWEEN 0 AND 100 AND fuel_nuclear_perc BETWEEN 0 AND 100
    AND fuel_wind_perc BETWEEN 0 AND 100 AND fuel_solar_perc BETWEEN 0 AND 100)"""

# Defines `stored`, `readings` and `usable`.
READINGS_CTE = """
stored AS (
    SELECT *, date_trunc('hour', ts) AS hour_ts, ts::DATE AS utc_day
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM telemetry)
), readings AS (
    SELECT * FROM stored WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, hour_ts ORDER BY id) = 1
), usable AS (
    SELECT * FROM readings WHERE overall_intensity BETWEEN 0 AND 1000
)"""

# Defines `actuals`, one row per reading and metric. Requires READINGS_CTE.
ACTUALS_CTE = f"""
actuals AS (
    SELECT area_id, hour_ts, metric, CASE WHEN isfinite(value) THEN value END AS actual
    FROM (SELECT * REPLACE (overall_intensity::DOUBLE AS overall_intensity) FROM readings)
    UNPIVOT INCLUDE NULLS (value FOR metric IN ({METRIC_COLUMNS}))
)"""

# Defines `forecasts`, deduplicated by target and origin, and `newest_forecasts`, the latest forecast per target.
FORECASTS_CTE = """
forecasts AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(origin_ts)) AS origin_ts, make_timestamp(epoch_us(target_ts)) AS target_ts)
    FROM predictions p WHERE isfinite(predicted) AND p.origin_ts < p.target_ts
    QUALIFY prediction_id = max(prediction_id) OVER (PARTITION BY area_id, metric, model, p.origin_ts, p.target_ts)
), newest_forecasts AS (
    SELECT * FROM forecasts
    QUALIFY origin_ts = max(origin_ts) OVER (PARTITION BY area_id, metric, model, target_ts)
)"""

# Defines `records`, the distinct staged readings.
RECORDS_CTE = """
records AS (
    SELECT *, date_trunc('hour', ts) AS hour_ts
    FROM (SELECT DISTINCT * REPLACE (
              make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(received_at)) AS received_at)
          FROM staged_readings)
)"""

# Defines `runs`.
RUNS_CTE = """
runs AS (
    SELECT *, run_timestamp::DATE AS utc_day, status IN ('failure', 'partial') AS failed
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(run_timestamp)) AS run_timestamp) FROM etl_runs)
)"""


def exact_share(column: str) -> str:
    """Return SQL that casts a share to DECIMAL(18, 6) via its shortest string representation, defaulting to zero."""
    return f"coalesce(TRY_CAST({column}::VARCHAR AS DECIMAL(18, 6)), 0)"


OTHER_SHARE = "(100::DECIMAL(19, 6) - {} - {} - {} - {})::DECIMAL(19, 6)".format(
    *map(exact_share, METRIC_COLUMNS.split(", ")[1:])
)
