"""DuckDB SQL reference queries for the `dashboard` plans."""

from carbonmix.plans.accuracy_sql import ACTUAL_VS_PREDICTED, PAIRS_CTE
from carbonmix.plans.shared_sql import (
    FORECASTS_CTE,
    METRIC_COLUMNS,
    OTHER_SHARE,
    READINGS_CTE,
    RUNS_CTE,
    IS_VALID_MIX,
    exact_share,
)
from carbonmix.schemas import SHARE_COLUMNS

_IS_RECENT = "ts > (SELECT max(ts) FROM stored) - INTERVAL 24 HOUR"

_ZONED_CTE = """
zoned AS (
    SELECT u.*, coalesce(zone_name, 'unassigned') AS zone FROM usable u LEFT JOIN areas USING (area_id)
)"""

DASHBOARD_PANEL = f"""WITH {PAIRS_CTE}
SELECT area_id, hour_ts, model, actual, predicted, {OTHER_SHARE} AS fuel_other_perc, mae AS typical_mae
FROM aligned JOIN readings USING (area_id, hour_ts) LEFT JOIN errors USING (model, metric, horizon)
WHERE metric = 'overall_intensity' AND {_IS_RECENT}"""

COMPLETE_MIX = f"""WITH {READINGS_CTE}
SELECT id, area_id, ts, {", ".join(f"{exact_share(share)} AS {share}" for share in SHARE_COLUMNS)},
       {OTHER_SHARE} AS fuel_other_perc, fuel_other_perc < 0 AS over_100
FROM stored"""

LAST_24_HOURS = f"WITH {READINGS_CTE} SELECT id, area_id, ts, {METRIC_COLUMNS} FROM stored WHERE {_IS_RECENT}"

ROLLING_24_HOURS = f"""WITH {READINGS_CTE}
SELECT area_id, hour_ts, overall_intensity, count(*) OVER last_day AS n_hours,
       avg(overall_intensity) OVER last_day AS mean_24h, min(overall_intensity) OVER last_day AS min_24h,
       max(overall_intensity) OVER last_day AS max_24h,
       overall_intensity - (SELECT e.overall_intensity FROM usable e
                            WHERE e.area_id = u.area_id AND e.hour_ts = u.hour_ts - INTERVAL 24 HOUR) AS change_24h
FROM usable u WINDOW last_day AS (PARTITION BY area_id ORDER BY hour_ts RANGE INTERVAL 23 HOUR PRECEDING)"""

FILLED_HOURLY_SERIES = f"""WITH {READINGS_CTE}, hours AS (
    SELECT area_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM usable GROUP BY area_id
)
SELECT h.area_id, h.hour_ts,
       a.overall_intensity + (b.overall_intensity - a.overall_intensity) * date_diff('hour', a.hour_ts, h.hour_ts)
           / greatest(date_diff('hour', a.hour_ts, b.hour_ts), 1) AS intensity,
       a.hour_ts <> h.hour_ts AS is_filled
FROM hours h
ASOF JOIN usable a ON a.area_id = h.area_id AND a.hour_ts <= h.hour_ts
ASOF JOIN usable b ON b.area_id = h.area_id AND b.hour_ts >= h.hour_ts"""

HOUR_OF_DAY_PROFILE = f"""WITH {READINGS_CTE}
SELECT area_id, hour(hour_ts)::INT AS hour_of_day, count(*) AS n_readings, avg(overall_intensity) AS mean_intensity,
       median(overall_intensity::DOUBLE) AS median_intensity,
       avg(fuel_wind_perc) FILTER (fuel_wind_perc BETWEEN 0 AND 100) AS mean_wind,
       avg(fuel_solar_perc) FILTER (fuel_solar_perc BETWEEN 0 AND 100) AS mean_solar
FROM usable GROUP BY ALL"""

ZONE_DAILY_ROLLUP = f"""WITH {READINGS_CTE}, {_ZONED_CTE}
SELECT if(grouping(zone) = 1, 'all', 'zone') AS grain, coalesce(zone, 'all') AS zone_name, utc_day,
       count(DISTINCT area_id) AS n_areas, count(*) AS n_readings, avg(overall_intensity) AS mean_intensity,
       avg(fuel_gas_perc) AS mean_gas, avg(fuel_nuclear_perc) AS mean_nuclear, avg(fuel_wind_perc) AS mean_wind,
       avg(fuel_solar_perc) AS mean_solar, 100 - mean_gas - mean_nuclear - mean_wind - mean_solar AS mean_other
FROM zoned WHERE {IS_VALID_MIX} GROUP BY utc_day, ROLLUP (zone)"""

SORTED_ZONE_INTENSITIES = f"""WITH {READINGS_CTE}, {_ZONED_CTE}
SELECT zone, utc_day, list(overall_intensity ORDER BY overall_intensity) FROM zoned GROUP BY ALL"""

AREA_FRESHNESS = f"""WITH {READINGS_CTE}, newest AS (
    SELECT * FROM stored WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY ts DESC, id) = 1
), ages AS (
    SELECT area_id, ts AS latest_ts, overall_intensity AS latest_intensity,
           (epoch_us((SELECT max(ts) FROM stored)) - epoch_us(ts)) / 3.6e9 AS age_hours
    FROM areas LEFT JOIN newest USING (area_id) WHERE is_watched
)
SELECT *, CASE WHEN latest_ts IS NULL THEN 'silent' WHEN age_hours > 2 THEN 'stale' ELSE 'fresh' END AS freshness
FROM ages"""

HOURLY_CHART = f"""WITH {READINGS_CTE}, {FORECASTS_CTE}, hours AS (
    SELECT hour_ts, count(*) AS n_rows, avg(overall_intensity) AS mean_intensity,
           avg({OTHER_SHARE}::DOUBLE) AS mean_other_perc
    FROM stored WHERE {_IS_RECENT} GROUP BY ALL
), errors AS (
    SELECT hour_ts, count(overall_intensity) AS n_pairs, avg(abs(predicted - overall_intensity)) AS mae
    FROM readings r JOIN newest_forecasts f ON r.area_id = f.area_id AND hour_ts = target_ts
    WHERE metric = 'overall_intensity' GROUP BY ALL
)
SELECT hours.*, coalesce(n_pairs, 0) AS n_pairs, mae FROM hours LEFT JOIN errors USING (hour_ts)"""

HOURLY_HEALTH_REPORT = f"""WITH {READINGS_CTE}, {RUNS_CTE}, measured AS (
    SELECT hour_ts, count(*) AS n_readings, avg(overall_intensity) AS mean_intensity FROM usable GROUP BY ALL
), logged AS (
    SELECT date_trunc('hour', run_timestamp) AS hour_ts, count(*) AS n_runs, count(*) FILTER (failed) AS n_failed,
           max(run_timestamp) AS last_run_at
    FROM runs WHERE run_timestamp IS NOT NULL GROUP BY ALL
)
SELECT hour_ts, hour_ts::DATE AS utc_day, hour(hour_ts)::INT AS hour_of_day, coalesce(n_readings, 0) AS n_readings,
       mean_intensity, coalesce(n_runs, 0) AS n_runs, coalesce(n_failed, 0) AS n_failed, last_run_at
FROM measured FULL JOIN logged USING (hour_ts)"""

RECENT_ACTUAL_VS_PREDICTED = f"""FROM ({ACTUAL_VS_PREDICTED})
WHERE hour_ts > (SELECT make_timestamp(epoch_us(max(ts))) - INTERVAL 24 HOUR FROM telemetry)"""
