"""DuckDB SQL that reproduces the final results of the queries in ``quaydesk.queries.streams``."""

from quaydesk.queries.common_sql import (
    FETCHED_MESSAGES,
    LOADED_EMAILS,
    QUEUE_WITH_SETTINGS,
    SHEET_VERSIONS,
    VERSION_VALID_AT_FETCH,
)
from quaydesk.queries.triage_sql import TRIAGE_UNREAD_MAIL

STREAM_INGEST = f"SELECT * FROM {LOADED_EMAILS}"

STREAM_TRIAGE = f"""
    SELECT email_id, domain, row_pos, if(row_pos IS NULL, 'forwarded', 'automated') AS outcome,
           if(row_pos IS NULL, forward_to, address) AS recipient
    FROM {QUEUE_WITH_SETTINGS}
    LEFT JOIN {SHEET_VERSIONS} ON upper(id) = upper(if(is_allowed, found_id, NULL)) AND {VERSION_VALID_AT_FETCH}
    QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY row_pos) = 1
"""

STREAM_TRIAGE_COUNTS = f"SELECT domain, outcome, count(*) AS email_count FROM ({TRIAGE_UNREAD_MAIL}) GROUP BY ALL"

STREAM_INBOX_VOLUME = f"""
    SELECT user_email, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS email_count,
           count(*) FILTER (NOT is_read) AS unread_count
    FROM {FETCHED_MESSAGES} WHERE received_at IS NOT NULL GROUP BY ALL
"""

STREAM_UNFLAGGED_SENDS = """
    SELECT DISTINCT call_id, email_id, called_at FROM mail_calls s
    WHERE call_kind = 'send' AND status_code = 202
      AND called_at + INTERVAL 5 MINUTE < (SELECT max(called_at) FROM mail_calls)
      AND NOT EXISTS (SELECT 1 FROM mail_calls f
                      WHERE f.email_id = s.email_id AND f.call_kind = 'mark_read' AND f.status_code = 200
                        AND f.called_at BETWEEN s.called_at AND s.called_at + INTERVAL 5 MINUTE)
"""
