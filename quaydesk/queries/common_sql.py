"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL is deliberately naive, using plain windows, range joins and recursion, so that it verifies the scalable
operators independently instead of duplicating their logic.
"""

ID_PATTERN = "'[A-Za-z]{3}[0-9]{3}|[A-Z]{3,} [0-9]{1,4}'"
ALL_DOMAINS = "['Track and Trace', 'Vessel Schedule', 'Customs', 'Invoice', 'Other']"
DEFAULT_DOMAINS = "['Track and Trace', 'Vessel Schedule']"
DEFAULT_AGENT = "'agent@desk.example'"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    whitespace_pattern = r"[\s\v\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def seconds(start: str, end: str) -> str:
    """Return SQL for the number of seconds between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def clean_domain_answer(answer: str = "domain_answer") -> str:
    """Return SQL that trims a predicted domain and maps unknown values to ``Other``."""
    return f"if(list_contains({ALL_DOMAINS}, {trim_whitespace(answer)}), {trim_whitespace(answer)}, 'Other')"


def clean_entity_answer(answer: str = "entity_answer") -> str:
    """Return SQL that trims a predicted shipment ID and maps empty or ``NONE`` values to null."""
    return f"if(upper({trim_whitespace(answer)}) IN ('', 'NONE'), NULL, {trim_whitespace(answer)})"


def rank_thread_messages(emails: str = "email_group") -> str:
    """Return a subquery that ranks messages by received time within each thread, as ``n``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY full_received_datetime, email_id) AS n
        FROM {emails} WHERE thread_id IS NOT NULL
    )"""


def responses(emails: str = "email_group") -> str:
    """Return a subquery for the response time of each thread with at least two messages."""
    return f"""(
        SELECT thread_id, a.from_email, a.folder,
               {seconds("a.full_received_datetime", "b.full_received_datetime")} AS response_time_seconds
        FROM {rank_thread_messages(emails)} a JOIN {rank_thread_messages(emails)} b USING (thread_id) WHERE a.n = 1 AND b.n = 2
    )"""


def _select_first_fetches(condition: str) -> str:
    return f"""(
        WITH flat AS MATERIALIZED (
            SELECT * EXCLUDE (body, sender), coalesce(body.content, '') AS content, sender.address AS address
            FROM inbox_messages
        )
        SELECT *,
               CASE WHEN content ILIKE '%container%' THEN 'Track and Trace'
                    WHEN content ILIKE '%vessel%' THEN 'Vessel Schedule'
                    WHEN content ILIKE '%customs%' THEN 'Customs'
                    WHEN content ILIKE '%invoice%' THEN 'Invoice' ELSE 'Other' END AS domain,
               nullif(regexp_extract(content, {ID_PATTERN}), '') AS found_id
        FROM flat WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY fetch_id) = 1
    )"""


# All fetched messages and the triage queue, each deduplicated and with the rule-based domain and shipment ID.
FETCHED_MESSAGES = _select_first_fetches("true")
QUEUE = _select_first_fetches("NOT is_read AND address IS NOT NULL")

# Deduplicated pages. ``doc`` holds the payload if it is a valid JSON object, and is null otherwise.
PAGES = """(
    SELECT *, coalesce(json_type(doc, '$.value') = 'ARRAY', false) AS readable
    FROM (
        SELECT DISTINCT *,
               CASE WHEN json_valid(page_json) THEN if(json_type(page_json) = 'OBJECT', page_json, NULL) END AS doc
        FROM message_pages
    )
)"""

_TIME_PATTERN = (
    r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)'"
)

# Readable pages exploded to one row per item.
ITEMS = f"""(
    SELECT page_id, run_date, user_email, folder_id, page_no, item_pos::INTEGER AS item_pos, item,
           coalesce(json_type(item) = 'OBJECT', false) AS is_object,
           item ->> '$.id' AS email_id,
           item ->> '$.conversationId' AS thread_id,
           item ->> '$.from.emailAddress.name' AS from_name,
           item ->> '$.from.emailAddress.address' AS from_email,
           if(is_object AND NOT json_exists(item, '$.subject'), '', item ->> '$.subject') AS subject,
           item ->> '$.receivedDateTime' AS received_text,
           (item ->> '$.isRead')::BOOLEAN AS is_read,
           item ->> '$.body.contentType' AS content_type,
           item ->> '$.body.content' AS content,
           if(regexp_full_match(received_text, {_TIME_PATTERN}), try_cast(received_text AS TIMESTAMPTZ), NULL)
               AS full_received_datetime,
           coalesce(email_id != '' AND full_received_datetime IS NOT NULL, false) AS well_formed
    FROM (
        SELECT *, unnest(json_extract(doc, '$.value[*]')) AS item,
               generate_subscripts(json_extract(doc, '$.value[*]'), 1) - 1 AS item_pos
        FROM {PAGES} WHERE readable
    )
)"""


def lookup_folder_id(mailbox: str, folder_name: str) -> str:
    """Return SQL that resolves a folder name to its ID within a mailbox."""
    return f"""
        CASE WHEN lower({trim_whitespace(folder_name)}) = 'inbox'
             THEN (SELECT i.folder_id FROM mail_folders i WHERE i.is_inbox AND i.user_email = {mailbox})
             ELSE (SELECT c.folder_id FROM mail_folders i JOIN mail_folders c ON c.parent_id = i.folder_id
                   WHERE i.is_inbox AND i.user_email = {mailbox}
                     AND lower({trim_whitespace("c.display_name")}) = lower({trim_whitespace(folder_name)})
                   ORDER BY c.catalog_pos, c.folder_id LIMIT 1) END
    """


RESOLVED_FOLDERS = f"""(
    WITH parsed AS (
        SELECT user_email, coalesce(folder_names, '["Inbox"]') AS text, if(json_valid(text), text, '0') AS names
        FROM mailboxes
    ), lists AS (
        SELECT user_email,
               if(json_type(names) = 'ARRAY'
                  AND len(list_filter(json_type(names, '$[*]'), lambda t: t != 'VARCHAR')) = 0,
                  json_extract_string(names, '$[*]'), [NULL]) AS names
        FROM parsed
    ), requested AS (
        SELECT user_email, (generate_subscripts(names, 1) - 1)::INTEGER AS folder_pos, unnest(names) AS folder
        FROM lists
    ), found AS (
        SELECT *, {lookup_folder_id("r.user_email", "r.folder")} AS folder_id FROM requested r
    )
    SELECT *, CASE WHEN folder IS NULL THEN 'bad_list'
                   WHEN folder_id IS NULL THEN 'not_found' ELSE 'resolved' END AS status,
           count(*) OVER mailbox = count(folder_id) OVER mailbox AS mailbox_ok
    FROM found WINDOW mailbox AS (PARTITION BY user_email)
)"""

# Valid messages in the configured folders before deduplication, the rows that the daily runs insert, and the
# resulting message table.
CONFIGURED_FOLDER_MESSAGES = f"""(
    SELECT page_id, item_pos, folder_pos, email_id, thread_id, from_name, from_email, subject,
           try_cast(received_text[1:10] AS DATE) AS received_date, received_text[12:19] AS received_time,
           full_received_datetime, folder, run_date AS loaded_on, page_no
    FROM {ITEMS} JOIN {RESOLVED_FOLDERS} USING (folder_id) WHERE mailbox_ok AND well_formed
)"""
NEW_EMAILS = f"""(
    SELECT * EXCLUDE (page_id, item_pos, folder_pos, page_no), page_id, item_pos
    FROM {CONFIGURED_FOLDER_MESSAGES} WHERE email_id NOT IN (SELECT email_id FROM email_group)
    QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY loaded_on, folder_pos, page_no, page_id, item_pos) = 1
)"""
LOADED_EMAILS = f"(SELECT * FROM email_group UNION ALL SELECT * EXCLUDE (page_id, item_pos) FROM {NEW_EMAILS})"


def lookup_row_pos(entity_id: str) -> str:
    """Return SQL for the first ``row_pos`` that matches an ID in the unedited sheet, ignoring case."""
    return f"(SELECT min(s.row_pos) FROM entities s WHERE upper(s.id) = upper({entity_id}))"


# Every version of each sheet row, with its validity interval in epoch microseconds.
SHEET_VERSIONS = """(
    SELECT *, lead(since) OVER (PARTITION BY row_pos ORDER BY since NULLS FIRST, edit_id) AS until
    FROM (
        SELECT row_pos, NULL AS since, NULL AS edit_id, false AS is_deleted, id, status, detail FROM entities
        UNION
        SELECT row_pos, epoch_us(edited_at), edit_id, is_deleted, id, status, detail FROM sheet_edits
    )
)"""
VERSION_VALID_AT_FETCH = """
    NOT is_deleted AND coalesce(since <= epoch_us(fetched_at), true) AND coalesce(epoch_us(fetched_at) < until, true)
"""

# The triage queue joined to the settings as of each message's fetch time.
QUEUE_WITH_SETTINGS = f"""(
    SELECT q.*, update_id, coalesce(forward_to, {DEFAULT_AGENT}) AS forward_to,
           coalesce(list_contains(coalesce(allowed_domains, {DEFAULT_DOMAINS}), domain), false) AS is_allowed
    FROM {QUEUE} q LEFT JOIN triage_settings ON updated_at <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY updated_at DESC, update_id DESC) = 1
)"""

TEMPLATE_REPLY = r"""
    e'Hello,\n\nThank you for your message. This is the latest we have on your shipment:\n\n'
    || concat_ws(e'\n', 'ID: ' || nullif(id, ''), 'Status: ' || nullif(status, ''), 'Detail: ' || nullif(detail, ''))
    || e'\n\nKind regards,\nThe support desk'
"""
