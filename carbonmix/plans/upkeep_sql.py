"""DuckDB reference queries for the `upkeep` plans."""

from carbonmix.plans.loads_sql import build_load_ctes
from carbonmix.plans.shared_sql import (
    FORECASTS_CTE,
    METRIC_COLUMNS,
    READINGS_CTE,
    RECORDS_CTE,
    IS_VALID_MIX,
)
from carbonmix.schemas import FUELS, SHARE_COLUMN_BY_FUEL


def _reason(column: str, null_reason: str, max_value: int) -> str:
    return f"""CASE WHEN {column} IS NULL THEN '{null_reason}' WHEN isnan({column}) THEN NULL
        WHEN {column} NOT BETWEEN 0 AND {max_value} THEN 'range' END AS {column}_reason"""


# Defines `checked`. Requires RECORDS_CTE.
CHECKED_RECORDS_CTE = f"""
checked AS (
    SELECT record_id, area_id, {_reason("intensity", "missing", 1000)}, if(ts IS NULL, 'missing', NULL) AS ts_reason,
           {", ".join(_reason(fuel, "type", 100) for fuel in FUELS)},
           concat(intensity_reason, ts_reason, gas_reason, nuclear_reason, wind_reason, solar_reason) = '' AS is_valid
    FROM records
)"""

_FIRST_PER_HOUR_CTE = """
winners AS (
    SELECT *, count(*) OVER (PARTITION BY area_id, hour_ts) - 1 AS n_discarded
    FROM (SELECT *, TRY_CAST(round_even(intensity, 0) AS INT) AS overall_intensity FROM records)
    WHERE ts IS NOT NULL AND (intensity IS NULL OR overall_intensity IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY area_id, hour_ts ORDER BY received_at, record_id) = 1
)"""

STAGED_VALIDATION_RESULTS = (
    f"WITH {RECORDS_CTE}, {CHECKED_RECORDS_CTE} SELECT * FROM checked"
)

HOURLY_COUNTS = f"""WITH {READINGS_CTE}
SELECT area_id, hour_ts, count(*) AS n_rows, min(id) AS first_id FROM stored WHERE ts IS NOT NULL GROUP BY ALL"""

TELEMETRY_GAPS = f"""WITH {READINGS_CTE}
SELECT area_id, hour_ts + INTERVAL 1 HOUR AS gap_start, next_hour - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', hour_ts, next_hour) - 1 AS missing_hours
FROM (SELECT *, lead(hour_ts) OVER (PARTITION BY area_id ORDER BY hour_ts) AS next_hour FROM readings)
WHERE missing_hours > 0"""

NEW_HOURS = f"""WITH {READINGS_CTE}, {RECORDS_CTE}
SELECT record_id, area_id, hour_ts FROM records ANTI JOIN stored USING (area_id, hour_ts) WHERE ts IS NOT NULL"""

FIRST_PER_HOUR = f"""WITH {RECORDS_CTE}, {_FIRST_PER_HOUR_CTE}
SELECT area_id, hour_ts, record_id, overall_intensity, n_discarded FROM winners"""

BACKFILLED_TELEMETRY_WITHOUT_IDS = f"""WITH {READINGS_CTE}, {RECORDS_CTE}, {_FIRST_PER_HOUR_CTE}
SELECT area_id, ts, {METRIC_COLUMNS} FROM stored
UNION ALL
SELECT area_id, hour_ts, overall_intensity, gas, nuclear, wind, solar
FROM winners ANTI JOIN stored USING (area_id, hour_ts)"""

# Applies staged corrections to the invalid rows of `before_repair`, which the enclosing query must define.
_REPAIRED = f"""WITH {RECORDS_CTE}, corrections AS (
    SELECT * FROM records
    WHERE intensity BETWEEN 0 AND 1000 AND {" AND ".join(f"{fuel} BETWEEN 0 AND 100" for fuel in FUELS)}
    QUALIFY row_number() OVER (PARTITION BY area_id, hour_ts ORDER BY received_at DESC, record_id DESC) = 1
), matched AS (
    SELECT s.*, c.* EXCLUDE (area_id, ts, hour_ts),
           record_id IS NOT NULL AND (overall_intensity BETWEEN 0 AND 1000 AND {IS_VALID_MIX}) IS NOT TRUE AS repaired
    FROM before_repair s LEFT JOIN corrections c USING (area_id, hour_ts)
)
SELECT id, area_id, ts, if(repaired, round_even(intensity, 0)::INT, overall_intensity) AS overall_intensity,
       {", ".join(f"if(repaired, {fuel}, {share}) AS {share}" for fuel, share in SHARE_COLUMN_BY_FUEL.items())}, repaired
FROM matched"""

REPAIRED_TELEMETRY = (
    f"WITH {READINGS_CTE}, before_repair AS (FROM stored) FROM ({_REPAIRED})"
)

TOTALS_AFTER_LOAD_AND_REPAIR = f"""WITH {build_load_ctes()},
before_repair AS (FROM stored UNION ALL BY NAME SELECT *, ts AS hour_ts FROM appended),
rows_and_runs AS (
    FROM ({_REPAIRED})
    UNION ALL BY NAME SELECT area_id, rows_inserted, true AS is_run FROM etl_runs
    UNION ALL BY NAME SELECT area_id, (status = 'success')::INT AS rows_inserted, true AS is_run FROM outcomes
)
SELECT area_id, count(repaired) AS stored_rows, coalesce(sum(overall_intensity), 0)::BIGINT AS intensity_sum,
       count(repaired) FILTER ((overall_intensity BETWEEN 0 AND 1000 AND {IS_VALID_MIX}) IS NOT TRUE) AS n_unsound,
       max(ts) AS newest_ts, count(is_run) AS n_runs, coalesce(sum(rows_inserted), 0)::BIGINT AS logged_rows
FROM rows_and_runs GROUP BY area_id"""

COMPACTED_TELEMETRY = f"WITH {READINGS_CTE} SELECT id, area_id, hour_ts AS ts, {METRIC_COLUMNS}, utc_day FROM readings"

LATEST_PREDICTIONS = f"WITH {FORECASTS_CTE} SELECT * FROM newest_forecasts"

DAILY_SUMMARY = f"""WITH {READINGS_CTE}
SELECT area_id, utc_day, count(*) AS n_hours, avg(valid) AS mean_intensity, min(valid) AS min_intensity,
       max(valid) AS max_intensity,
       {", ".join(f"avg({share}) FILTER ({share} BETWEEN 0 AND 100) AS mean_{fuel}" for fuel, share in SHARE_COLUMN_BY_FUEL.items())}
FROM (SELECT *, if(overall_intensity BETWEEN 0 AND 1000, overall_intensity, NULL) AS valid FROM readings)
GROUP BY ALL"""
