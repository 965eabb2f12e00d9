"""DuckDB reference queries for the final output of `streams`. For `stream_ingest`, see `loads_sql.LOADED_HOURS`."""

from carbonmix.plans.accuracy_sql import PAIRS_CTE
from carbonmix.plans.feeds_sql import REQUESTS_CTE
from carbonmix.plans.shared_sql import READINGS_CTE, RECORDS_CTE, RUNS_CTE
from carbonmix.plans.upkeep_sql import CHECKED_RECORDS_CTE

COMPLETE_POLLS = f"""WITH {REQUESTS_CTE}
SELECT area_id, poll_id, fetched_at, generation_fetched_at, intensity_body, generation_body
FROM paired WHERE intensity_error IS NULL AND generation_error IS NULL"""

TRIGGERED_FORECASTS = f"""WITH {READINGS_CTE}
SELECT o.area_id, 'overall_intensity' AS metric, 'seasonal_naive' AS model, o.hour_ts AS origin_ts,
       o.hour_ts + to_hours(step) AS target_ts, step::INT AS horizon, s.overall_intensity::DOUBLE AS predicted
FROM (SELECT *, unnest(range(1, 25)) AS step FROM readings) o
JOIN readings s ON s.area_id = o.area_id AND s.hour_ts = o.hour_ts + to_hours(step - 24)
WHERE s.id <= o.id AND s.overall_intensity IS NOT NULL"""

INTENSITY_ERRORS = f"""WITH {PAIRS_CTE}
SELECT area_id, model, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae
FROM pairs WHERE metric = 'overall_intensity' GROUP BY ALL"""

HOURLY_QUALITY = f"""WITH {RECORDS_CTE}, {CHECKED_RECORDS_CTE}
SELECT date_trunc('hour', received_at) AS hour_ts, count(*) AS n_records, count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (received_at > records.hour_ts + INTERVAL 2 HOUR) AS n_stale
FROM records JOIN checked USING (record_id) GROUP BY 1"""

AREA_TILES = f"""WITH {READINGS_CTE}
SELECT area_id, latest_hour, arg_max(overall_intensity, hour_ts) AS latest_intensity, count(*) AS n_hours,
       avg(overall_intensity) AS mean_24h, min(overall_intensity) AS min_24h, max(overall_intensity) AS max_24h
FROM (SELECT *, max(hour_ts) OVER (PARTITION BY area_id) AS latest_hour FROM usable)
WHERE hour_ts >= latest_hour - INTERVAL 23 HOUR GROUP BY ALL"""

FAILURE_INCIDENTS = f"""WITH {RUNS_CTE}, failures AS (
    SELECT *, run_timestamp > lag(run_timestamp) OVER (PARTITION BY area_id ORDER BY run_timestamp, id)
              + INTERVAL 60 MINUTE AS after_pause
    FROM runs WHERE failed AND run_timestamp IS NOT NULL
)
SELECT area_id, min(run_timestamp) AS started_at, max(run_timestamp) AS ended_at, count(*) AS n_failures
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY area_id ORDER BY run_timestamp, id) AS incident
      FROM failures)
GROUP BY area_id, incident"""
