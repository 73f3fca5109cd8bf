"""DuckDB SQL equivalents of the queries in ``quaydesk.queries.triage``."""

from quaydesk.queries.common_sql import (
    DEFAULT_AGENT,
    DEFAULT_DOMAINS,
    ITEMS,
    QUEUE,
    QUEUE_WITH_SETTINGS,
    TEMPLATE_REPLY,
    clean_domain_answer,
    clean_entity_answer,
    lookup_row_pos,
    trim_whitespace,
)


def _build_decisions_sql(queue_sql: str, reply_expr: str = TEMPLATE_REPLY) -> str:
    """Build the triage decisions query for a queue with ``domain`` and ``found_id`` columns."""
    return f"""
        WITH gated AS (SELECT *, if(domain IN {DEFAULT_DOMAINS}, found_id, NULL) AS entity_id FROM {queue_sql}),
        found AS (SELECT *, {lookup_row_pos("entity_id")} AS row_pos FROM gated)
        SELECT email_id, domain, entity_id, row_pos, 'automated' AS outcome, 'matched' AS reason, address AS recipient,
               concat('Re: ', subject) AS out_subject, {reply_expr} AS out_body
        FROM found JOIN entities USING (row_pos)
        UNION ALL
        SELECT email_id, domain, entity_id, NULL, 'forwarded',
               CASE WHEN domain NOT IN {DEFAULT_DOMAINS} THEN 'domain_not_allowed'
                    WHEN entity_id IS NULL THEN 'no_entity' ELSE 'entity_not_found' END,
               {DEFAULT_AGENT}, concat('FWD: ', subject), content
        FROM found WHERE row_pos IS NULL
    """


_CALL_COUNTS = """(
    SELECT email_id, count(DISTINCT call_id) FILTER (call_kind = 'send' AND status_code = 202) AS accepted_sends,
           count(DISTINCT call_id) FILTER (call_kind = 'mark_read' AND status_code = 200) AS accepted_flags,
           count(DISTINCT call_id) - accepted_sends - accepted_flags AS failed_calls, max(called_at) AS last_called_at
    FROM mail_calls GROUP BY email_id
)"""

TRIAGE_UNREAD_MAIL = _build_decisions_sql(QUEUE)

TRIAGE_WITH_MODEL_ANSWERS = _build_decisions_sql(f"""(
    SELECT * REPLACE ({clean_domain_answer()} AS domain, {clean_entity_answer()} AS found_id)
    FROM {QUEUE} JOIN model_answers USING (email_id)
)""")

TRIAGE_WITH_CALLER_FUNCTIONS = "SELECT email_id, domain, entity_id, outcome, out_body FROM ({})".format(
    _build_decisions_sql(
        f"""(
            SELECT * REPLACE (if(contains(content, 'container '), 'Track and Trace', 'Other') AS domain,
                              if(regexp_matches(word, '[0-9]'), {trim_whitespace("word")}, NULL) AS found_id)
            FROM (SELECT *, split_part(content[strpos(content, 'container ') + 10:], ' ', 1) AS word FROM {QUEUE})
        )""",
        trim_whitespace("concat(' Status: ', status)"),
    )
)

TRIAGE_UNDER_CHANGING_SETTINGS = f"""
    SELECT email_id, update_id, domain, if(answered, 'automated', 'forwarded') AS outcome,
           if(answered, address, forward_to) AS recipient
    FROM (SELECT *, is_allowed AND {lookup_row_pos("found_id")} IS NOT NULL AS answered FROM {QUEUE_WITH_SETTINGS})
"""

TRIAGE_CAPPED_RUNS = f"""
    SELECT email_id, user_email, (place // 10 + 1)::INTEGER AS run_no, (place % 10 + 1)::INTEGER AS queue_pos, outcome
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY user_email ORDER BY received_at DESC NULLS LAST, email_id) - 1 AS place
        FROM {QUEUE}
    ) JOIN ({TRIAGE_UNREAD_MAIL}) USING (email_id) WHERE place < 20
"""

ROUTE_MESSAGES = f"SELECT user_email, d.* FROM {QUEUE} JOIN ({TRIAGE_UNREAD_MAIL}) d USING (email_id)"

TRIAGE_RESUME_AFTER_STOP = f"""
    SELECT email_id, coalesce(c.accepted_sends, 0) AS accepted_sends,
           CASE WHEN accepted_flags > 0 THEN 'done' WHEN c.accepted_sends > 0 THEN 'flag_only' ELSE 'send_and_flag' END
               AS next_step,
           if(next_step = 'send_and_flag', d.recipient, NULL) AS recipient
    FROM ({TRIAGE_UNREAD_MAIL}) d LEFT JOIN {_CALL_COUNTS} c USING (email_id)
"""

TRIAGE_SNAPSHOT = f"""
    WITH decisions AS ({TRIAGE_UNREAD_MAIL}),
    breakdown AS (SELECT domain, count(*) AS email_count FROM decisions GROUP BY domain)
    SELECT count(*) FILTER (outcome = 'automated') AS automated, count(*) FILTER (outcome = 'forwarded') AS forwarded,
           (SELECT coalesce(list(breakdown ORDER BY domain), []) FROM breakdown) AS query_breakdown,
           {DEFAULT_DOMAINS} AS allowed_domains
    FROM decisions
"""

WRITE_OUTBOX = f"""
    SELECT email_id, recipient, out_subject AS subject, out_body AS body,
           to_json({{message: {{subject: out_subject, body: {{contentType: 'Text', content: out_body}},
                              toRecipients: [{{emailAddress: {{address: recipient}}}}]}}}})::VARCHAR AS payload_json
    FROM ({TRIAGE_UNREAD_MAIL})
"""

SETTLE_OUTBOX = f"""
    WITH sends AS (SELECT * FROM mail_calls WHERE call_kind = 'send')
    SELECT *, (SELECT count(DISTINCT call_id) FROM sends s WHERE s.email_id = o.email_id) AS failed_sends,
           (SELECT status_code FROM sends s WHERE s.email_id = o.email_id ORDER BY called_at DESC, call_id DESC LIMIT 1)
               AS last_status_code
    FROM ({WRITE_OUTBOX}) o WHERE email_id NOT IN (SELECT email_id FROM sends WHERE status_code = 202)
"""

READ_UNREAD = f"""
    WITH unread AS (
        SELECT i.* REPLACE (f.user_email AS user_email)
        FROM {ITEMS} i JOIN mail_folders f USING (folder_id)
        WHERE is_inbox AND well_formed AND NOT is_read AND from_email IS NOT NULL
          AND run_date = (SELECT max(p.run_date) FROM message_pages p WHERE p.folder_id = f.folder_id)
        QUALIFY row_number() OVER (PARTITION BY folder_id, email_id ORDER BY page_no, page_id, item_pos) = 1
    )
    SELECT user_email, email_id,
           row_number() OVER (PARTITION BY folder_id ORDER BY full_received_datetime DESC, email_id)::INTEGER
               AS queue_pos,
           from_email, coalesce(subject, '') AS subject, coalesce(content, '') AS body, content_type,
           full_received_datetime AS received_at
    FROM unread QUALIFY queue_pos <= 10
"""

MARK_READ = """
    WITH latest AS (
        SELECT *, (SELECT min(called_at) FROM mail_calls c
                   WHERE c.email_id = m.email_id AND call_kind = 'mark_read' AND status_code = 200) AS flagged_at
        FROM inbox_messages m QUALIFY row_number() OVER (PARTITION BY email_id ORDER BY fetch_id DESC) = 1
    )
    SELECT email_id, user_email, is_read AS was_read, flagged_at, if(flagged_at IS NULL, is_read, true) AS is_read
    FROM latest
"""

SEND_AUDIT = f"""
    SELECT email_id,
           CASE WHEN accepted_sends >= 2 THEN 'sent_twice'
                WHEN accepted_sends > 0 AND accepted_flags = 0 THEN 'not_flagged'
                WHEN accepted_sends = 0 AND accepted_flags > 0 THEN 'flagged_unsent'
                WHEN accepted_sends = 0 THEN 'never_sent' END AS problem,
           accepted_sends, accepted_flags, failed_calls, last_called_at
    FROM {_CALL_COUNTS} WHERE problem IS NOT NULL
"""
