"""DuckDB SQL reference queries for the `feeds` plans."""

from carbonmix.schemas import FUELS

_FALSY_JSON_VALUES = """('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')"""
_NUMERIC_JSON_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_UTC_OFFSET_PATTERN = "(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])"
_ISO_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,6})?)?"
    + _UTC_OFFSET_PATTERN
    + "?)?"
)


def _clock(text_col: str) -> str:
    return f"""CASE WHEN regexp_full_match({text_col}, '{_ISO_TIMESTAMP_PATTERN}')
        THEN TRY_CAST(regexp_replace({text_col}, '{_UTC_OFFSET_PATTERN}$', '') AS TIMESTAMP) END"""


def _build_utc_timestamp_sql(text_col: str) -> str:
    return f"""{_clock(text_col)} - to_minutes(CASE WHEN regexp_matches({text_col}, '[+-][0-9]{{2}}:[0-9]{{2}}$')
        THEN ({text_col}[-5:-4]::INT * 60 + {text_col}[-2:]::INT) * if({text_col}[-6] = '-', -1, 1) ELSE 0 END)"""


def _render_for_each_fuel(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("FUEL", fuel) for fuel in FUELS)


# Defines the `answers`, `requests` and `paired` CTEs.
REQUESTS_CTE = """
answers AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, poll_id, feed ORDER BY requested_at, response_id) AS attempt,
           CASE WHEN http_status IS NULL THEN 'transport' WHEN http_status >= 400 THEN 'http'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json' END AS error
    FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at) FROM feed_responses)
), requests AS (
    SELECT area_id, poll_id, feed, attempt::INT AS attempts, [0, 2, 6][attempt] AS waited_s,
           requested_at AS fetched_at, if(error IS NULL, body, NULL) AS body, error
    FROM answers WHERE attempt <= 3
    QUALIFY attempt = coalesce(min(if(error IS NULL, attempt, NULL)) OVER (PARTITION BY area_id, poll_id, feed),
                               max(attempt) OVER (PARTITION BY area_id, poll_id, feed))
), paired AS (
    SELECT area_id, poll_id, coalesce(i.fetched_at, g.fetched_at) AS fetched_at,
           i.body AS intensity_body, g.body AS generation_body,
           if(i.feed IS NULL, 'missing', i.error) AS intensity_error,
           if(g.feed IS NULL, 'missing', g.error) AS generation_error, g.fetched_at AS generation_fetched_at
    FROM (FROM requests WHERE feed = 'intensity') i
    FULL JOIN (FROM requests WHERE feed = 'generation') g USING (area_id, poll_id)
)"""

# Defines the `raw` CTE of deduplicated polls.
RAW_POLLS_CTE = "raw AS (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at) FROM polls)"

# Defines the `intensities` CTE. Requires `raw`.
_INTENSITIES_CTE = f"""
intensity_documents AS (
    SELECT *, TRY_CAST(intensity_body AS JSON) AS doc FROM raw
), intensity_records AS (
    SELECT poll_id, area_id, fetched_at,
           CASE WHEN intensity_error IS NOT NULL OR intensity_body IS NULL THEN 'fetch'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(json_extract(doc, '$.data')::VARCHAR, 'null') IN {_FALSY_JSON_VALUES} THEN 'empty'
                WHEN json_type(doc, '$.data[0]') IS DISTINCT FROM 'OBJECT'
                  OR json_type(doc, '$.data[0].intensity') <> 'OBJECT' THEN 'malformed' END AS error,
           if(error IS NULL, json_extract(doc, '$.data[0]'), NULL) AS record
    FROM intensity_documents
), intensity_fields AS (
    SELECT *, json_extract(record, '$.intensity.actual') AS actual,
           json_extract(record, '$.intensity.forecast') AS forecast,
           if(json_type(record, '$.from') = 'VARCHAR', json_extract_string(record, '$.from'), NULL) AS from_text,
           if(json_type(record, '$.to') = 'VARCHAR', json_extract_string(record, '$.to'), NULL) AS to_text
    FROM intensity_records
), intensity_choices AS (
    SELECT *, CASE WHEN error IS NULL
                   THEN if(coalesce(actual::VARCHAR, 'null') IN {_FALSY_JSON_VALUES}, 'forecast', 'actual') END AS taken_from,
           if(taken_from = 'actual', actual, forecast) AS value,
           {_build_utc_timestamp_sql("from_text")} AS from_ts, {_build_utc_timestamp_sql("to_text")} AS to_ts,
           date_trunc('hour', coalesce({_clock("from_text")}, fetched_at)) AS hour_ts
    FROM intensity_fields
), intensities AS (
    SELECT *, CASE WHEN error IS NOT NULL THEN NULL WHEN json_type(value) IN {_NUMERIC_JSON_TYPES} THEN 'number'
                   WHEN json_type(value) = 'VARCHAR' THEN 'string' WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
                   WHEN json_type(value) IN ('OBJECT', 'ARRAY') THEN 'container' ELSE 'null' END AS value_type,
           CASE value_type WHEN 'number' THEN TRY_CAST(value::VARCHAR AS DOUBLE)
                           WHEN 'boolean' THEN (value::VARCHAR = 'true')::INT END AS value_number,
           if(value_type = 'string', json_extract_string(value, '$'), NULL) AS value_text
    FROM intensity_choices
)"""

# Defines the `entries` and `mixes` CTEs. Requires `raw`.
_MIXES_CTE = f"""
generation_records AS (
    SELECT *, json_extract(doc, if(json_type(doc, '$.data') = 'ARRAY', '$.data[0]', '$.data')) AS record
    FROM (SELECT *, TRY_CAST(if(generation_error IS NULL, generation_body, NULL) AS JSON) AS doc FROM raw)
), entries AS (
    SELECT poll_id, area_id, entry_no::INT AS entry_no,
           if(json_type(entry, '$.fuel') = 'VARCHAR', json_extract_string(entry, '$.fuel'), NULL) AS fuel,
           CASE WHEN json_type(entry, '$.perc') = 'BOOLEAN' THEN (json_extract_string(entry, '$.perc') = 'true')::INT
                ELSE TRY_CAST(json_extract_string(entry, '$.perc') AS DOUBLE) END AS perc,
           json_type(entry, '$.perc') IS NOT NULL AS has_perc,
           json_type(entry) <> 'OBJECT' OR coalesce(json_type(entry, '$.fuel') <> 'VARCHAR', false) AS unreadable
    FROM (SELECT poll_id, area_id, unnest(mix) AS entry, generate_subscripts(mix, 1) AS entry_no
          FROM (SELECT *, json_extract(record, '$.generationmix[*]') AS mix FROM generation_records))
), lookups AS (
    SELECT area_id, poll_id, {_render_for_each_fuel("arg_min(e, entry_no) FILTER (unreadable OR lower(fuel) = 'FUEL') AS FUEL")}
    FROM entries e GROUP BY ALL
), mixes AS (
    SELECT poll_id, area_id,
           CASE WHEN generation_error IS NOT NULL OR generation_body IS NULL THEN 'fetch'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN coalesce(json_extract(doc, '$.data')::VARCHAR, 'null') IN {_FALSY_JSON_VALUES} THEN 'empty'
                WHEN json_type(record) <> 'OBJECT'
                  OR (json_type(record, '$.generationmix') <> 'ARRAY'
                      AND json_extract(record, '$.generationmix')::VARCHAR NOT IN ('{{}}', '""'))
                  OR {_render_for_each_fuel("FUEL.unreadable OR (FUEL.has_perc AND FUEL.perc IS NULL)", " OR ")}
                THEN 'malformed' END AS error,
           {_render_for_each_fuel("if(error IS NULL, coalesce(FUEL.perc, 0), NULL) AS fuel_FUEL_perc")}
    FROM generation_records LEFT JOIN lookups USING (area_id, poll_id)
)"""

_SHARE_CHECK = (
    "if(fuel_FUEL_perc BETWEEN 0 AND 100 OR isnan(fuel_FUEL_perc), NULL, 'FUEL:range')"
)

# Defines the `verdicts` CTE of per-poll validation results. Requires `raw`.
VALIDATION_CTE = f"""{_INTENSITIES_CTE}, {_MIXES_CTE},
verdicts AS (
    SELECT i.* RENAME (error AS intensity_fault), m.* EXCLUDE (area_id, poll_id) RENAME (error AS generation_fault),
           i.error IS NULL AND m.error IS NULL AS decoded,
           concat_ws(',', CASE WHEN value_type = 'null' THEN 'intensity:missing'
                               WHEN value_number IS NULL THEN 'intensity:type'
                               WHEN value_number NOT BETWEEN 0 AND 1000 THEN 'intensity:range' END,
                     {_render_for_each_fuel(_SHARE_CHECK)}) AS violations
    FROM intensities i JOIN mixes m USING (area_id, poll_id)
)"""

RESOLVED_REQUESTS = f"WITH {REQUESTS_CTE} SELECT * FROM requests"

PAIRED_FEEDS = (
    f"WITH {REQUESTS_CTE} SELECT * EXCLUDE (generation_fetched_at) FROM paired"
)

INTENSITY_RECORDS = f"""WITH {RAW_POLLS_CTE}, {_INTENSITIES_CTE}
SELECT poll_id, error, from_text, to_text, TRY_CAST(actual::VARCHAR AS DOUBLE) AS actual,
       TRY_CAST(forecast::VARCHAR AS DOUBLE) AS forecast
FROM intensities"""

INTENSITY_VALUES = f"""WITH {RAW_POLLS_CTE}, {_INTENSITIES_CTE}
SELECT poll_id, error, taken_from, value_type, value_number, value_text FROM intensities"""

TIME_WINDOWS = f"""WITH {RAW_POLLS_CTE}, {_INTENSITIES_CTE}
SELECT poll_id, from_ts, to_ts, hour_ts, date_trunc('hour', coalesce(from_ts, fetched_at)) AS true_hour_ts
FROM intensities WHERE error IS NULL"""

FUEL_ENTRIES = f"WITH {RAW_POLLS_CTE}, {_MIXES_CTE} SELECT poll_id, entry_no, fuel, perc FROM entries"

FUEL_MIXES = f"WITH {RAW_POLLS_CTE}, {_MIXES_CTE} SELECT * EXCLUDE (area_id) FROM mixes"

POLL_VALIDATION_RESULTS = f"""WITH {RAW_POLLS_CTE}, {VALIDATION_CTE}
SELECT poll_id, violations, violations = '' AS is_valid FROM verdicts WHERE decoded"""

STALE_FLAGS = f"""WITH {RAW_POLLS_CTE}, {_INTENSITIES_CTE}
SELECT poll_id, area_id, hour_ts, (epoch_us(fetched_at) - epoch_us(hour_ts)) / 3.6e9 AS age_hours,
       fetched_at > hour_ts + INTERVAL 2 HOUR AS is_stale
FROM intensities WHERE error IS NULL"""

OTHER_FUEL_BREAKDOWN = f"""WITH {RAW_POLLS_CTE}, {_MIXES_CTE}
SELECT area_id, name AS fuel, count(*) AS n_polls, avg(perc) AS mean_perc, max(perc) AS max_perc
FROM (SELECT *, lower(fuel) AS name FROM entries
      QUALIFY row_number() OVER (PARTITION BY poll_id, name ORDER BY entry_no) = 1)
WHERE name NOT IN {FUELS} AND perc BETWEEN 0 AND 100
GROUP BY area_id, name"""

FEED_FORECAST_ACCURACY = f"""WITH {RAW_POLLS_CTE}, {_INTENSITIES_CTE}, periods AS (
    SELECT area_id, TRY_CAST(actual::VARCHAR AS DOUBLE) AS a, TRY_CAST(forecast::VARCHAR AS DOUBLE) AS f
    FROM intensities
    WHERE from_ts IS NOT NULL AND a > 0 AND a <= 1000 AND f BETWEEN 0 AND 1000
    QUALIFY row_number() OVER (PARTITION BY area_id, from_ts ORDER BY fetched_at DESC, poll_id DESC) = 1
)
SELECT area_id, count(*) AS n_periods, avg(f - a) AS bias, avg(abs(f - a)) AS mae,
       100 * avg(abs(f - a) / a) AS mape
FROM periods GROUP BY area_id"""

DISCARDED_POLL_DRIFT = f"""WITH {RAW_POLLS_CTE}, {_INTENSITIES_CTE}
SELECT area_id, hour_ts, count(*) AS n_polls,
       first(value_number ORDER BY fetched_at, poll_id) AS first_intensity,
       last(value_number ORDER BY fetched_at, poll_id) AS last_intensity,
       avg(value_number) AS mean_intensity, max(value_number) - min(value_number) AS spread
FROM intensities WHERE value_type = 'number' AND value_number BETWEEN 0 AND 1000
GROUP BY area_id, hour_ts HAVING count(*) >= 2"""

_BODIES_CTE = """
bodies AS (
    SELECT poll_id, area_id, fetched_at, feed, body
    FROM raw UNPIVOT (body FOR feed IN (intensity_body AS intensity, generation_body AS generation))
)"""

PAYLOAD_SCHEMA_DRIFT = f"""WITH RECURSIVE {RAW_POLLS_CTE}, {_BODIES_CTE}, nodes AS (
    SELECT poll_id, fetched_at, feed, '$' AS json_path, TRY_CAST(body AS JSON) AS node FROM bodies
    UNION ALL
    SELECT poll_id, fetched_at, feed, json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
           unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT feed, json_path,
       CASE WHEN node IS NULL THEN 'invalid' WHEN json_type(node) IN {_NUMERIC_JSON_TYPES} THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT poll_id) AS n_polls, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM nodes GROUP BY ALL"""

EXACT_DISTINCT_PAYLOADS = f"""WITH {RAW_POLLS_CTE}, {_BODIES_CTE}
SELECT feed, coalesce(day::VARCHAR, 'all') AS day_label, count(*) AS n_responses,
       count(DISTINCT (area_id, body)) AS n_payloads
FROM (SELECT *, fetched_at::DATE AS day FROM bodies) GROUP BY feed, ROLLUP (day)"""

FEED_RELIABILITY_HOURLY = f"""WITH {REQUESTS_CTE}
SELECT feed, date_trunc('hour', requested_at) AS hour_ts, count(*) AS n_attempts,
       count(*) FILTER (attempt > 1) AS n_repeats, count(*) FILTER (http_status IS NULL) AS n_no_answer,
       count(*) FILTER (http_status = 429) AS n_rate_limited,
       count(*) FILTER (http_status BETWEEN 400 AND 499 AND http_status <> 429) AS n_client_error,
       count(*) FILTER (http_status >= 500) AS n_server_error, avg(elapsed_ms) AS mean_ms
FROM answers GROUP BY ALL"""

RETRY_EFFECTIVENESS = f"""WITH {REQUESTS_CTE}
SELECT feed, http_status AS first_status, count(*) AS n_requests, count(r.body) AS n_rescued,
       sum(attempts - 1)::BIGINT AS n_retries, sum(waited_s)::BIGINT AS waited_s
FROM answers a JOIN requests r USING (area_id, poll_id, feed)
WHERE attempt = 1 AND a.error IS NOT NULL GROUP BY ALL"""
