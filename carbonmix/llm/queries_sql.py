"""DuckDB reference SQL for the queries that do not depend on a fitted model."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

BYTES_WITHOUT_REPEATS = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, unnest(range(strlen(digits) // 2)) AS position, unnest(regexp_extract_all(digits, '..')) AS byte
    FROM texts
),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
),
starts AS (SELECT *, strlen(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats FROM strings),
covered AS (
    SELECT doc_id, position, byte,
        bool_or(repeats) OVER (in_order ROWS 49 PRECEDING) AS removed,
        coalesce(bool_or(repeats) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING), false) AS follows_removed
    FROM starts WINDOW in_order AS (PARTITION BY doc_id ORDER BY position)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND NOT follows_removed) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS own
    FROM split
),
shingles AS (SELECT doc_id, len(own) AS size, unnest(own) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT reachable.doc_id, other FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, len(own) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

TEXTS_WITHOUT_COMMON_LINES = rf"""
WITH texts AS (
    SELECT doc_id, split(coalesce(text, ''), chr(10)) AS own, split({_LOWER_TEXT}, chr(10)) AS lowered FROM documents
),
lines AS (
    SELECT doc_id, unnest(own) AS line, generate_subscripts(own, 1) AS number,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM texts
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same AS lost
    FROM lines WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (lost) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT lost), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
