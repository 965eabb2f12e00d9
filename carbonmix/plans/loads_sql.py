"""DuckDB SQL reference queries for the `loads` plans."""

from carbonmix.plans.feeds_sql import RAW_POLLS_CTE, REQUESTS_CTE, VALIDATION_CTE
from carbonmix.plans.shared_sql import METRIC_COLUMNS, OTHER_SHARE, READINGS_CTE


def build_load_ctes(raw_cte: str = RAW_POLLS_CTE, may_claim: str = "true") -> str:
    """Build the `outcomes` and `appended` CTEs for the polls defined by `raw_cte`, processed in fetch order."""
    return f"""{READINGS_CTE}, {raw_cte}, {VALIDATION_CTE},
converted AS (
    SELECT *, CASE WHEN value_type = 'number' THEN TRY_CAST(round_even(value_number, 0) AS INT)
                   WHEN regexp_full_match(value_text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(value_text AS INT)
              END AS overall_intensity,
           overall_intensity IS NOT NULL OR value_type = 'null' AS storable
    FROM verdicts
), turns AS (
    SELECT c.*, r.id IS NOT NULL AS stored_before,
           count(*) FILTER (decoded AND storable AND {may_claim}) OVER (
               PARTITION BY area_id, hour_ts ORDER BY fetched_at, poll_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS claimed_before
    FROM converted c LEFT JOIN readings r USING (area_id, hour_ts)
), outcomes AS (
    SELECT *, CASE WHEN NOT decoded THEN 'failure' WHEN NOT ({may_claim}) THEN 'partial'
                   WHEN stored_before OR claimed_before THEN 'skipped' WHEN storable THEN 'success'
                   WHEN violations <> '' THEN 'partial' ELSE 'failure' END AS status
    FROM turns
), appended AS (
    SELECT poll_id, area_id, hour_ts AS ts, {METRIC_COLUMNS} FROM outcomes WHERE status = 'success'
)"""


def _build_feed_error_sql(feed: str) -> str:
    return f"""CASE {feed}_fault WHEN 'empty' THEN 'No {feed} data returned'
        WHEN 'malformed' THEN 'Malformed {feed} response'
        WHEN 'fetch' THEN concat_ws(': ', 'Could not fetch the {feed} feed', {feed}_error) END"""


LOADED_HOURS = f"WITH {build_load_ctes()} SELECT * EXCLUDE (poll_id) FROM appended"

LOGGED_RUNS = f"""WITH {build_load_ctes()}
SELECT poll_id, area_id, status, (status = 'success')::INT AS rows_inserted,
       CASE WHEN NOT decoded
            THEN 'Pipeline failed: ' || coalesce({_build_feed_error_sql("intensity")}, {_build_feed_error_sql("generation")})
            WHEN status IN ('partial', 'failure')
            THEN 'Database write failed: the intensity is not a 32-bit integer' END AS error_message
FROM outcomes JOIN raw USING (area_id, poll_id)"""

RUN_OUTCOMES = f"""WITH {build_load_ctes()}
SELECT poll_id, area_id, status, (status = 'success')::INT AS rows_inserted,
       CASE WHEN NOT decoded THEN 'extract' WHEN status IN ('partial', 'failure') THEN 'write' END AS failed_step,
       if(decoded, violations, NULL) AS violations,
       if(decoded, fetched_at > hour_ts + INTERVAL 2 HOUR, NULL) AS is_stale
FROM outcomes"""

RUNS_LOADED_FROM_RESPONSES = f"""WITH {build_load_ctes(f"{REQUESTS_CTE}, raw AS (FROM paired)")}
SELECT area_id, poll_id, status, ts, {METRIC_COLUMNS}
FROM (SELECT area_id, poll_id, status FROM outcomes) LEFT JOIN appended USING (area_id, poll_id)"""

# Successfully loaded hours, numbered by the fetch order of their polls.
LOADED_HOURS_IN_ORDER = f"""WITH {build_load_ctes()}
SELECT area_id, hour_ts, overall_intensity, row_number() OVER (ORDER BY fetched_at, poll_id) AS turn
FROM outcomes WHERE status = 'success' ORDER BY turn"""

HOURS_LOADED_INTO_EMPTY_STORE = f"""WITH {build_load_ctes()}
SELECT area_id, hour_ts AS ts, {METRIC_COLUMNS} FROM outcomes WHERE decoded AND storable AND NOT claimed_before"""

TOTALS_AFTER_LOAD = f"""WITH {build_load_ctes()}, totals AS (
    SELECT area_id, count(*) AS stored_rows, sum(overall_intensity) AS intensity_sum
    FROM (FROM stored UNION ALL BY NAME FROM appended) GROUP BY area_id
)
SELECT area_id, coalesce(any_value(stored_rows), 0) AS stored_rows,
       coalesce(any_value(intensity_sum), 0)::BIGINT AS intensity_sum,
       count(*) FILTER (status = 'success') AS n_success, count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'partial') AS n_partial, count(*) FILTER (status = 'failure') AS n_failure
FROM outcomes LEFT JOIN totals USING (area_id) GROUP BY area_id"""

RUNS_WHEN_WRITES_FAIL = f"""WITH {build_load_ctes()}
SELECT poll_id, area_id,
       CASE WHEN NOT decoded THEN 'failure' WHEN stored_before THEN 'skipped'
            WHEN violations <> '' THEN 'partial' ELSE 'failure' END AS status,
       CASE WHEN NOT decoded THEN 'extract' WHEN NOT stored_before THEN 'write' END AS failed_step,
       0 AS rows_inserted
FROM turns"""

HOURS_LOADED_INTO_DATABASE = f"""WITH {build_load_ctes()}
SELECT area_id, ts, overall_intensity, if(isfinite(COLUMNS('^fuel_')), COLUMNS('^fuel_'), NULL) FROM appended"""

STRICT_LOAD_OUTCOMES = f"""WITH {build_load_ctes(may_claim="violations = ''")}
SELECT poll_id, area_id,
       CASE WHEN decoded AND violations <> '' THEN 'quarantined' WHEN status = 'success' THEN 'stored'
            WHEN status = 'skipped' THEN 'skipped' ELSE 'rejected' END AS outcome,
       if(outcome = 'quarantined', violations, NULL) AS violations, a.ts, a.overall_intensity
FROM outcomes LEFT JOIN appended a USING (area_id, poll_id)"""

DAILY_REPORT = f"""WITH {build_load_ctes()}, day_ahead AS (
    SELECT area_id, date_trunc('hour', ts) + INTERVAL 24 HOUR AS ts, overall_intensity::DOUBLE AS predicted
    FROM (FROM readings UNION ALL BY NAME FROM appended)
)
SELECT area_id, ts::DATE AS utc_day, count(*) AS n_hours, avg(overall_intensity) AS mean_intensity,
       avg({OTHER_SHARE}) AS mean_other_perc, count(predicted - overall_intensity) AS n_pairs,
       avg(predicted - overall_intensity) AS bias, avg(abs(predicted - overall_intensity)) AS mae
FROM appended LEFT JOIN day_ahead USING (area_id, ts) GROUP BY ALL"""
