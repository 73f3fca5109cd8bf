"""DuckDB SQL reference implementations of the queries in ``quaydesk.queries.ingest``."""

from quaydesk.queries.common_sql import (
    CONFIGURED_FOLDER_MESSAGES,
    FETCHED_MESSAGES,
    ITEMS,
    NEW_EMAILS,
    PAGES,
    RESOLVED_FOLDERS,
    lookup_folder_id,
    responses,
    trim_whitespace,
    utc_date,
)

RESOLVE_FOLDERS = f"SELECT * FROM {RESOLVED_FOLDERS}"

RESOLVE_MAILBOXES = f"""
    WITH watched AS (
        SELECT *, if(watched_folder != '', {lookup_folder_id("m.user_email", "m.watched_folder")}, NULL) AS folder_id
        FROM mailboxes m
    )
    SELECT request_id, r.user_email, watched_folder AS folder, folder_id,
           CASE WHEN w.user_email IS NULL THEN 'unknown_mailbox' WHEN coalesce(watched_folder, '') = '' THEN 'no_folder'
                WHEN folder_id IS NULL THEN 'folder_not_found' ELSE 'done' END AS status
    FROM ingest_requests r LEFT JOIN watched w ON r.user_email = w.user_email
"""

READ_MESSAGE_PAGES = f"""
    SELECT page_id, item_pos, run_date, folder_id, email_id, thread_id, from_name, from_email, subject, received_text,
           is_read, content_type, content
    FROM {ITEMS}
"""

REJECT_BAD_MESSAGES = f"""
    SELECT page_id, -1 AS item_pos, run_date, folder_id, NULL::VARCHAR AS email_id,
           if(doc IS NULL, 'bad_json', 'service_error') AS reason, page_json AS raw_json
    FROM {PAGES} WHERE doc IS NULL OR NOT readable AND json_exists(doc, '$.error')
    UNION ALL
    SELECT page_id, item_pos, run_date, folder_id, email_id,
           CASE WHEN NOT is_object THEN 'not_an_object' WHEN coalesce(email_id, '') = '' THEN 'missing_id'
                WHEN coalesce(received_text, '') = '' THEN 'missing_time' ELSE 'bad_time' END,
           json_normalize(coalesce(item, 'null'))::VARCHAR
    FROM {ITEMS} WHERE NOT well_formed
"""

LISTING_COMPLETENESS = f"""
    WITH RECURSIVE standing AS (
        SELECT run_date, folder_id, page_no, json_array_length(doc, '$.value') AS items,
               coalesce(doc ->> '$."@odata.nextLink"', '') != '' AS linked
        FROM {PAGES} WHERE readable
        QUALIFY row_number() OVER (PARTITION BY run_date, folder_id, page_no ORDER BY page_id DESC) = 1
    ), visited AS (
        SELECT * FROM standing WHERE page_no = 0
        UNION ALL
        SELECT s.* FROM visited v JOIN standing s USING (run_date, folder_id)
        WHERE v.linked AND s.page_no = v.page_no + 1
    )
    SELECT run_date, folder_id, coalesce(bool_or(NOT linked), false) AS is_complete,
           if(is_complete, NULL, count(page_no))::INTEGER AS missing_page_no,
           count(page_no) AS pages_reached, coalesce(sum(items), 0)::BIGINT AS items_reached
    FROM (SELECT DISTINCT run_date, folder_id FROM message_pages) LEFT JOIN visited USING (run_date, folder_id)
    GROUP BY run_date, folder_id
"""

UNION_FOLDERS = f"""
    SELECT * EXCLUDE (page_no) FROM {CONFIGURED_FOLDER_MESSAGES} QUALIFY folder_pos = min(folder_pos) OVER (PARTITION BY page_id)
"""

INSERT_NEW_EMAILS = f"SELECT * FROM {NEW_EMAILS}"

DAILY_MAIL_INGEST = f"""
    WITH stored AS (
        SELECT *, DATE '0001-01-01' AS refresh FROM email_group
        UNION ALL
        SELECT * EXCLUDE (page_id, item_pos), loaded_on FROM {NEW_EMAILS}
    ), when_written AS (
        SELECT * FROM stored
        QUALIFY refresh <= nth_value(refresh, 2) OVER (
            PARTITION BY thread_id ORDER BY refresh ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    )
    SELECT stored.* EXCLUDE (refresh), written.from_email AS from_email_resp, written.folder AS folder_resp,
           latest.response_time_seconds
    FROM stored
    LEFT JOIN {responses("when_written")} written USING (thread_id)
    LEFT JOIN {responses("stored")} latest USING (thread_id)
"""

INGEST_COMPLETE_LISTINGS = f"""
    WITH RECURSIVE standing AS (
        SELECT run_date, folder_id, page_no, page_id, coalesce(doc ->> '$."@odata.nextLink"', '') != '' AS linked
        FROM {PAGES} WHERE readable OR NOT json_exists(doc, '$.error')
        QUALIFY row_number() OVER (PARTITION BY run_date, folder_id, page_no ORDER BY page_id DESC) = 1
    ), visited AS (
        SELECT * FROM standing WHERE page_no = 0
        UNION ALL
        SELECT s.* FROM visited v JOIN standing s USING (run_date, folder_id)
        WHERE v.linked AND s.page_no = v.page_no + 1
    ), resolved AS MATERIALIZED {RESOLVED_FOLDERS},
    runs AS (
        SELECT user_email, run_date,
               (SELECT count(DISTINCT r.folder_id) FROM resolved r WHERE r.user_email = m.user_email AND NOT EXISTS (
                    SELECT 1 FROM visited v WHERE v.folder_id = r.folder_id AND v.run_date = d.run_date AND NOT linked
               )) AS broken_listings
        FROM mailboxes m, (SELECT DISTINCT run_date FROM message_pages) d
        WHERE user_email NOT IN (SELECT user_email FROM resolved WHERE NOT mailbox_ok)
    ), winners AS (
        SELECT runs.user_email, runs.run_date, email_id
        FROM {ITEMS} i JOIN resolved r USING (folder_id)
        JOIN runs ON runs.user_email = r.user_email AND runs.run_date = i.run_date
        WHERE broken_listings = 0 AND well_formed AND page_id IN (SELECT page_id FROM visited)
          AND email_id NOT IN (SELECT email_id FROM email_group)
        QUALIFY row_number() OVER (
            PARTITION BY email_id ORDER BY i.run_date, folder_pos, page_no, page_id, item_pos) = 1
    )
    SELECT user_email, run_date, if(broken_listings > 0, 'failed', 'loaded') AS status, broken_listings,
           count(email_id) AS inserted_emails
    FROM runs LEFT JOIN winners USING (user_email, run_date) GROUP BY ALL
"""

REQUESTED_MAIL_INGEST = f"""
    WITH requests AS (
        SELECT request_id, requested_at, {utc_date("requested_at")} AS run_date, folder_id, status
        FROM ingest_requests JOIN ({RESOLVE_MAILBOXES}) USING (request_id)
    ), fetched AS (
        SELECT request_id, status, folder_id, well_formed,
               well_formed AND email_id NOT IN (SELECT email_id FROM email_group)
                   AND row_number() OVER (PARTITION BY email_id, well_formed ORDER BY requested_at, request_id) = 1
                   AS inserted
        FROM requests LEFT JOIN {ITEMS} USING (folder_id, run_date)
    )
    SELECT request_id, status, folder_id, count(well_formed) AS fetched_items,
           count(*) FILTER (NOT well_formed) AS rejected_items, count(*) FILTER (inserted) AS inserted_emails
    FROM fetched GROUP BY ALL
"""

INGEST_RUN_AUDIT = f"""
    WITH item_counts AS (
        SELECT page_id, count(*) AS fetched, count(*) FILTER (NOT well_formed) AS rejected,
               count(n.email_id) AS inserted,
               count(*) FILTER (well_formed AND n.email_id IS NULL) AS skipped
        FROM {ITEMS} LEFT JOIN {NEW_EMAILS} n USING (page_id, item_pos) GROUP BY page_id
    )
    SELECT user_email, run_date, count(*) AS page_count, count(*) FILTER (NOT readable) AS unreadable_pages,
           coalesce(sum(fetched), 0)::BIGINT AS fetched_items, coalesce(sum(rejected), 0)::BIGINT AS rejected_items,
           coalesce(sum(inserted), 0)::BIGINT AS inserted_emails, coalesce(sum(skipped), 0)::BIGINT AS skipped_items
    FROM {PAGES} LEFT JOIN item_counts USING (page_id)
    WHERE folder_id IN (SELECT folder_id FROM {RESOLVED_FOLDERS} WHERE mailbox_ok)
    GROUP BY user_email, run_date
"""

CHANGED_REDELIVERIES = f"""
    WITH latest AS (
        SELECT email_id, subject AS latest_subject, if(is_inbox, 'Inbox', display_name) AS latest_folder
        FROM {ITEMS} LEFT JOIN mail_folders USING (folder_id) WHERE well_formed
        QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY run_date DESC, page_id DESC, item_pos DESC) = 1
    )
    SELECT email_id, subject AS stored_subject, latest_subject, folder AS stored_folder, latest_folder,
           subject IS DISTINCT FROM latest_subject AS subject_changed,
           latest_folder IS NOT NULL AND lower({trim_whitespace("folder")}) != lower({trim_whitespace("latest_folder")})
               AS folder_changed
    FROM email_group JOIN latest USING (email_id) WHERE subject_changed OR folder_changed
"""

UNSTORED_INBOX_MAIL = f"""
    SELECT user_email, count(*) AS fetched_emails, count(*) FILTER (unstored) AS unstored_emails,
           min(fetched_at) FILTER (unstored) AS first_unstored_at,
           unstored_emails / fetched_emails * 100 AS unstored_pct
    FROM (SELECT *, email_id NOT IN (SELECT email_id FROM email_group) AS unstored FROM {FETCHED_MESSAGES})
    GROUP BY user_email
"""

FOLDER_TREE_COVERAGE = f"""
    WITH RECURSIVE up AS (
        SELECT folder_id, folder_id AS ancestor, parent_id, is_inbox, 0 AS steps, display_name AS path,
               [folder_id] AS seen
        FROM mail_folders
        UNION ALL
        SELECT up.folder_id, p.folder_id, p.parent_id, p.is_inbox, steps + 1, p.display_name || '/' || path,
               list_append(seen, p.folder_id)
        FROM up JOIN mail_folders p ON p.folder_id = up.parent_id WHERE NOT list_contains(seen, p.folder_id)
    ), counts AS (
        SELECT folder_id, count(DISTINCT email_id) AS emails FROM {ITEMS} WHERE well_formed GROUP BY folder_id
    ), subtrees AS (
        SELECT ancestor AS folder_id, sum(emails) AS below FROM up JOIN counts USING (folder_id) GROUP BY ancestor
    ), places AS (
        SELECT folder_id, max(path) FILTER (parent_id IS NULL) AS path, min(steps) FILTER (is_inbox) AS inbox_depth
        FROM up GROUP BY folder_id
    )
    SELECT folder_id, path, inbox_depth, coalesce(inbox_depth <= 1, false) AS within_reach,
           coalesce(emails, 0) AS email_count, coalesce(below, 0)::BIGINT AS subtree_emails
    FROM places LEFT JOIN counts USING (folder_id) LEFT JOIN subtrees USING (folder_id)
"""

SCAN_EMAILS = """
    SELECT *, row_number() OVER (ORDER BY full_received_datetime DESC, email_id) AS list_pos
    FROM email_group WHERE folder = 'Support'
"""
