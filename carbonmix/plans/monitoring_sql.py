"""DuckDB reference queries for the `monitoring` plans."""

from carbonmix.plans.feeds_sql import REQUESTS_CTE, VALIDATION_CTE
from carbonmix.plans.shared_sql import METRIC_COLUMNS, READINGS_CTE, RUNS_CTE
from carbonmix.plans.upkeep_sql import TELEMETRY_GAPS

RUN_HEALTH_DAILY = f"""WITH {RUNS_CTE}
SELECT area_id, utc_day, count(*) AS n_runs, count(*) FILTER (status = 'success') AS n_success,
       count(*) FILTER (status = 'skipped') AS n_skipped, count(*) FILTER (status = 'partial') AS n_partial,
       count(*) FILTER (status = 'failure') AS n_failure, coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted,
       (n_partial + n_failure) / n_runs AS failure_rate, avg(execution_time_ms) AS mean_ms,
       max(execution_time_ms) AS max_ms
FROM runs WHERE utc_day IS NOT NULL GROUP BY area_id, utc_day"""

SORTED_RUN_TIMES = f"""WITH {RUNS_CTE}
SELECT utc_day, status, list(execution_time_ms ORDER BY execution_time_ms) FROM runs
WHERE utc_day IS NOT NULL AND status IS NOT NULL AND execution_time_ms IS NOT NULL GROUP BY ALL"""

FAILURE_STREAKS = f"""WITH {RUNS_CTE}, ordered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER turn AS good_runs, lead(run_timestamp) OVER turn AS next_run
    FROM runs WHERE run_timestamp IS NOT NULL AND status IN ('success', 'skipped', 'failure', 'partial')
    WINDOW turn AS (PARTITION BY area_id ORDER BY run_timestamp, id)
)
SELECT area_id, first(id ORDER BY run_timestamp, id) AS first_run_id, min(run_timestamp) AS started_at,
       max(run_timestamp) AS last_failed_at, count(*) AS n_runs,
       last(next_run ORDER BY run_timestamp, id) AS recovered_at
FROM ordered WHERE failed GROUP BY area_id, good_runs"""

ZONE_OUTAGES = f"""WITH {RUNS_CTE}
SELECT coalesce(zone_name, 'unassigned') AS zone_name,
       time_bucket(INTERVAL 30 MINUTE, run_timestamp) AS slot_start, count(DISTINCT area_id) AS n_areas,
       n_areas - count(DISTINCT area_id) FILTER (NOT failed) AS n_areas_down
FROM runs LEFT JOIN areas USING (area_id)
WHERE run_timestamp IS NOT NULL AND status IN ('success', 'skipped', 'failure', 'partial')
GROUP BY 1, 2 HAVING n_areas_down >= 2 AND n_areas_down > n_areas / 2"""

ERROR_SIGNATURES = f"""WITH {RUNS_CTE}
SELECT regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g') AS signature, count(*) AS n_runs,
       count(DISTINCT area_id) AS n_areas, min(run_timestamp) AS first_seen, max(run_timestamp) AS last_seen,
       min(id) AS example_id
FROM runs WHERE error_message IS NOT NULL GROUP BY ALL"""

MISSED_RUNS = f"""WITH {RUNS_CTE}, used AS (
    SELECT area_id, time_bucket(INTERVAL 30 MINUTE, run_timestamp) AS slot, count(*) AS n
    FROM runs WHERE run_timestamp IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT area_id, unnest(generate_series(min(slot), max(slot), INTERVAL 30 MINUTE)) AS slot
    FROM used GROUP BY area_id
)
SELECT area_id, slot::DATE AS utc_day, count(*) AS n_expected, count(*) FILTER (n IS NULL) AS n_missed,
       count(*) FILTER (n > 1) AS n_crowded
FROM expected LEFT JOIN used USING (area_id, slot) GROUP BY ALL"""

ROW_COUNT_RECONCILIATION = f"""WITH {RUNS_CTE}, {READINGS_CTE}, logged AS (
    SELECT area_id, utc_day, sum(rows_inserted) AS n FROM runs WHERE utc_day IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT area_id, utc_day, count(*) AS n FROM stored
    WHERE utc_day BETWEEN (SELECT min(utc_day) FROM runs) AND (SELECT max(utc_day) FROM runs) GROUP BY ALL
)
SELECT area_id, utc_day, coalesce(logged.n, 0)::BIGINT AS logged_rows, coalesce(counted.n, 0) AS stored_rows,
       stored_rows - logged_rows AS difference
FROM logged FULL JOIN counted USING (area_id, utc_day)"""

STORED_QUALITY_AUDIT = """WITH faults AS (
    SELECT area_id, [fuel_gas_perc, fuel_nuclear_perc, fuel_wind_perc, fuel_solar_perc] AS shares,
           ts IS NULL AS no_ts, overall_intensity IS NULL AS no_intensity,
           overall_intensity NOT BETWEEN 0 AND 1000 AS bad_intensity, list_count(shares) < 4 AS no_share,
           len([s FOR s IN shares IF s NOT BETWEEN 0 AND 100 AND NOT isnan(s)]) > 0 AS bad_share,
           len([s FOR s IN shares IF isnan(s)]) > 0 AS nan_share
    FROM telemetry
)
SELECT area_id, count(*) AS n_rows, count(*) FILTER (no_ts) AS n_missing_ts,
       count(*) FILTER (no_intensity) AS n_missing_intensity, count(*) FILTER (bad_intensity) AS n_intensity_range,
       count(*) FILTER (no_share) AS n_missing_share, count(*) FILTER (bad_share) AS n_share_range,
       count(*) FILTER (no_ts OR no_intensity OR bad_intensity OR no_share OR bad_share) AS n_invalid,
       count(*) FILTER (nan_share) AS n_nan_share
FROM faults GROUP BY area_id"""

INTENSITY_SPIKES = f"""WITH {READINGS_CTE}, baselines AS (
    SELECT area_id, hour_ts, overall_intensity, count(*) OVER past AS n,
           avg(overall_intensity) OVER past AS baseline_mean, stddev_samp(overall_intensity) OVER past AS baseline_sd
    FROM usable WINDOW past AS (PARTITION BY area_id ORDER BY hour_ts
                                RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT * EXCLUDE (n), (overall_intensity - baseline_mean) / baseline_sd AS z_score
FROM baselines WHERE n >= 24 AND baseline_sd > 0 AND abs(z_score) > 3"""

FROZEN_READINGS = f"""WITH {READINGS_CTE}, numbered AS (
    SELECT *, hour_ts - to_hours(row_number() OVER (PARTITION BY area_id, {METRIC_COLUMNS} ORDER BY hour_ts)) AS stretch
    FROM readings WHERE len([value FOR value IN [{METRIC_COLUMNS}] IF NOT isnan(value)]) = 5
)
SELECT area_id, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*) AS n_hours, overall_intensity
FROM numbered GROUP BY area_id, {METRIC_COLUMNS}, stretch HAVING count(*) >= 3"""

MISSING_HOURS_BY_CAUSE = f"""WITH {RUNS_CTE}, gaps AS ({TELEMETRY_GAPS}), hours AS (
    SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS hour_ts FROM gaps
), logged AS (
    SELECT area_id, date_trunc('hour', run_timestamp) AS hour_ts,
           CASE WHEN bool_or(status IN ('success', 'skipped')) THEN 'reported_stored'
                WHEN bool_or(starts_with(error_message, 'Database write failed: ')) THEN 'write_failed'
                WHEN bool_or(starts_with(error_message, 'Pipeline failed: ')) THEN 'fetch_failed'
                ELSE 'unknown' END AS logged_cause
    FROM runs GROUP BY ALL
), causes AS (
    SELECT area_id, gap_start, gap_end,
           if(hour_ts BETWEEN (SELECT min(hour_ts) FROM logged) AND (SELECT max(hour_ts) FROM logged),
              coalesce(logged_cause, 'not_run'), 'outside_log') AS cause
    FROM hours LEFT JOIN logged USING (area_id, hour_ts)
)
SELECT *, count(*) AS n_hours FROM causes GROUP BY ALL"""

RUN_TRACES = f"""WITH {REQUESTS_CTE}, raw AS (FROM paired), {VALIDATION_CTE}, faults AS (
    SELECT area_id, poll_id,
           CASE WHEN intensity_fault IS NOT NULL THEN 'intensity'
                WHEN generation_fault IS NOT NULL THEN 'generation' END AS failed_feed,
           coalesce(intensity_error, intensity_fault, generation_error, generation_fault) AS cause
    FROM raw JOIN verdicts USING (area_id, poll_id)
), made AS (
    SELECT area_id, poll_id, count(*) AS n_attempts,
           sum(coalesce(elapsed_ms::BIGINT, 0) + if(attempt = attempts, 1000 * waited_s, 0)) AS fetch_ms,
           max(http_status) FILTER (feed = failed_feed AND attempt = attempts) AS http_status,
           max(transport_error) FILTER (feed = failed_feed AND attempt = attempts) AS transport_error
    FROM faults JOIN requests USING (area_id, poll_id) JOIN answers USING (area_id, poll_id, feed)
    WHERE attempt <= attempts
      AND (feed = 'intensity' OR feed = 'generation' AND failed_feed IS DISTINCT FROM 'intensity')
    GROUP BY ALL
)
SELECT area_id, poll_id, coalesce(n_attempts, 0)::INT AS n_attempts, coalesce(fetch_ms, 0)::BIGINT AS fetch_ms,
       failed_feed, cause, http_status, transport_error
FROM faults LEFT JOIN made USING (area_id, poll_id)"""
