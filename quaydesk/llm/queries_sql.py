"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

LINE_DEDUP = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split)
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

EXACT_DEDUP = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(bare) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY bare ORDER BY code_points DESC, doc_id NULLS LAST)
"""

SUBSTRING_DEDUP = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT row_no, doc_id, place, bytes[place:place + 49] AS content
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
), judged AS (
    SELECT row_no, place, hex(content[1:1]) AS digits,
           octet_length(content) = 50 AND doc_id IS DISTINCT FROM min(doc_id) OVER (PARTITION BY content) AS repeated
    FROM windows
), covered AS (
    SELECT *, coalesce(place - max(if(repeated, place, NULL)) OVER so_far < 50, false) AS removed
    FROM judged WINDOW so_far AS (PARTITION BY row_no ORDER BY place ROWS UNBOUNDED PRECEDING)
), cut AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed, count(*) FILTER (removed AND NOT follows) AS n_spans,
           string_agg(digits, '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY row_no ORDER BY place) AS follows FROM covered)
    GROUP BY row_no
)
SELECT doc_id, octet_length(bytes) AS n_bytes, coalesce(n_removed, 0) AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN cut USING (row_no)
"""
