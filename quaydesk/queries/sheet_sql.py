"""DuckDB SQL equivalents of the queries in ``quaydesk.queries.sheet``."""

from quaydesk.queries.common_sql import (
    DEFAULT_DOMAINS,
    FETCHED_MESSAGES,
    QUEUE,
    SHEET_VERSIONS,
    VERSION_VALID_AT_FETCH,
    clean_entity_answer,
    lookup_row_pos,
    trim_whitespace,
)

_EXTRACTED = f"(SELECT email_id, {clean_entity_answer()} AS entity_id FROM model_answers WHERE entity_id IS NOT NULL)"

READ_ENTITIES = """
    SELECT row_pos, coalesce(id, '') AS id, coalesce(status, '') AS status, coalesce(detail, '') AS detail FROM entities
"""

FIRST_ENTITY_PER_ID = """
    WITH keyed AS (SELECT upper(coalesce(id, '')) AS entity_key, * FROM entities),
    winners AS (SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY entity_key ORDER BY row_pos) = 1)
    SELECT w.*, count(*) - 1 AS hidden_rows,
           count(*) FILTER (w.status IS DISTINCT FROM k.status OR w.detail IS DISTINCT FROM k.detail)
               AS conflicting_rows
    FROM winners w JOIN keyed k USING (entity_key) GROUP BY ALL
"""

APPLY_SHEET_EDITS = f"""
    SELECT row_pos, id, status, detail, edit_id AS last_edit_id
    FROM {SHEET_VERSIONS} WHERE until IS NULL AND NOT is_deleted
"""

LOOKUP_ENTITIES = f"""
    SELECT email_id, entity_id, row_pos, status, detail
    FROM (SELECT *, {lookup_row_pos("entity_id")} AS row_pos FROM {_EXTRACTED}) LEFT JOIN entities USING (row_pos)
"""

LOOKUP_IN_LIVE_SHEET = f"""
    SELECT email_id, entity_id, row_pos, status, detail
    FROM {FETCHED_MESSAGES} JOIN {_EXTRACTED} USING (email_id)
    LEFT JOIN {SHEET_VERSIONS} ON upper(id) = upper(entity_id) AND {VERSION_VALID_AT_FETCH}
    QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY row_pos) = 1
"""

MISSING_ENTITIES = f"""
    SELECT *, (SELECT min(row_pos) FROM entities WHERE upper({trim_whitespace("id")}) = entity_key) AS padded_row_pos
    FROM (
        SELECT upper(found_id) AS entity_key, count(*) AS email_count, count(DISTINCT lower(address)) AS sender_count,
               min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
        FROM {QUEUE}
        WHERE domain IN {DEFAULT_DOMAINS} AND found_id IS NOT NULL AND {lookup_row_pos("found_id")} IS NULL
        GROUP BY entity_key
    )
"""

OUTDATED_REPLIES = f"""
    WITH told AS (
        SELECT email_id, address AS from_email, fetched_at, upper(found_id) AS entity_id, status AS told_status
        FROM {QUEUE} JOIN {SHEET_VERSIONS} ON upper(id) = upper(found_id) AND {VERSION_VALID_AT_FETCH}
        WHERE domain IN {DEFAULT_DOMAINS}
        QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY row_pos) = 1
    ), listed AS (
        SELECT upper(id) AS entity_id, row_pos, status FROM ({APPLY_SHEET_EDITS})
        QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY row_pos) = 1
    )
    SELECT told.*, status AS current_status, if(row_pos IS NULL, 'removed', 'new_status') AS change
    FROM told LEFT JOIN listed USING (entity_id) WHERE row_pos IS NULL OR status IS DISTINCT FROM told_status
"""
