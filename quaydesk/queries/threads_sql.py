"""DuckDB SQL equivalents of the queries in ``quaydesk.queries.threads``."""

from quaydesk.queries.common_sql import (
    rank_thread_messages,
    responses,
    seconds,
    utc_date,
)

_RESPONSE_SECONDS = seconds("a.full_received_datetime", "b.full_received_datetime")

THREAD_RESPONSE_TIMES = f"SELECT * FROM {responses()}"

FIRST_TWO_IN_THREAD = f"SELECT * EXCLUDE (n), n::INTEGER AS thread_pos FROM {rank_thread_messages()} WHERE n <= 2"

REFRESH_RESPONSE_METRICS = f"""
    WITH early AS (SELECT * FROM email_group WHERE loaded_on <= DATE '2024-03-15')
    SELECT b.thread_id, if(a.thread_id IS NULL, b.from_email, a.from_email) AS from_email,
           coalesce(a.folder, b.folder) AS folder, b.response_time_seconds,
           CASE WHEN a.thread_id IS NULL THEN 'inserted'
                WHEN a.response_time_seconds = b.response_time_seconds THEN 'unchanged'
                ELSE 'updated' END AS change_kind
    FROM {responses()} b LEFT JOIN {responses("early")} a ON a.thread_id = b.thread_id
"""

THREAD_ORDER = f"""
    SELECT email_id, thread_id,
           row_number() OVER (ORDER BY thread_id NULLS LAST, full_received_datetime, email_id) AS sort_pos,
           if(thread_id IS NULL, NULL, row_number() OVER thread) AS thread_pos,
           if(thread_id IS NULL, NULL, {seconds("lag(full_received_datetime) OVER thread", "full_received_datetime")})
               AS gap_seconds
    FROM email_group WINDOW thread AS (PARTITION BY thread_id ORDER BY full_received_datetime, email_id)
"""

FIRST_REPLY_FROM_OTHER_SENDER = f"""
    SELECT a.thread_id, a.email_id AS opener_id, b.email_id AS reply_id, {_RESPONSE_SECONDS} AS reply_seconds,
           b.n - 2 AS messages_between
    FROM (SELECT * FROM {rank_thread_messages()} WHERE n = 1) a
    LEFT JOIN {rank_thread_messages()} b ON a.thread_id = b.thread_id AND lower(a.from_email) != lower(b.from_email)
    QUALIFY row_number() OVER (PARTITION BY a.thread_id ORDER BY b.n) = 1
"""

UNANSWERED_EMAILS = f"""
    SELECT email_id, thread_id, folder, from_email, received_date,
           if(thread_id IS NULL, 'no_thread', 'single_message') AS cause,
           {seconds("full_received_datetime", "max(full_received_datetime) OVER ()")} AS waiting_seconds
    FROM email_group QUALIFY thread_id IS NULL OR count(*) OVER (PARTITION BY thread_id) = 1
"""

FOLDER_HANDOFFS = f"""
    SELECT a.folder AS first_folder, b.folder AS second_folder, count(*) AS thread_count,
           avg({_RESPONSE_SECONDS} / 60) AS avg_response_min,
           count(*) / sum(count(*)) OVER (PARTITION BY a.folder) * 100 AS share_pct
    FROM {rank_thread_messages()} a JOIN {rank_thread_messages()} b USING (thread_id) WHERE a.n = 1 AND b.n = 2 GROUP BY a.folder, b.folder
"""

RESPONSE_TIME_PERCENTILES = f"""
    SELECT folder, len(sorted) AS thread_count, list_avg(sorted) AS mean_seconds,
           sorted[ceil(50 * thread_count / 100)::BIGINT] AS p50_seconds,
           sorted[ceil(90 * thread_count / 100)::BIGINT] AS p90_seconds,
           sorted[ceil(99 * thread_count / 100)::BIGINT] AS p99_seconds, sorted[-1] AS max_seconds
    FROM (SELECT folder, list_sort(list(response_time_seconds)) AS sorted FROM {responses()} GROUP BY folder)
"""

SENDER_RESPONSE_SUMMARY = f"""
    SELECT lower(a.from_email) AS sender, count(*) FILTER (b.n = 1) AS threads_opened,
           count(*) FILTER (b.n = 2) AS threads_responded, count(*) AS email_count,
           avg({_RESPONSE_SECONDS} / 60) FILTER (b.n = 2) AS avg_response_min
    FROM {rank_thread_messages()} a JOIN {rank_thread_messages()} b USING (thread_id) WHERE a.n = 1 AND a.from_email IS NOT NULL GROUP BY sender
"""

RESPONSE_BACKLOG = f"""
    WITH threads AS (
        SELECT a.folder, {utc_date("a.full_received_datetime")} AS opened_on,
               {utc_date("b.full_received_datetime")} AS responded_on
        FROM {rank_thread_messages()} a LEFT JOIN {rank_thread_messages()} b ON a.thread_id = b.thread_id AND b.n = 2 WHERE a.n = 1
    ), days AS (
        SELECT folder, opened_on AS date FROM threads
        UNION
        SELECT folder, responded_on FROM threads WHERE responded_on IS NOT NULL
    )
    SELECT folder, date, count(*) FILTER (opened_on = date) AS threads_opened,
           count(*) FILTER (responded_on = date) AS threads_responded,
           count(*) FILTER (opened_on <= date AND coalesce(responded_on > date, true)) AS threads_waiting
    FROM days JOIN threads USING (folder) GROUP BY folder, date
"""

LATE_ARRIVALS_BY_LOAD = f"""
    SELECT loaded_on, count(*) AS loaded_emails, count(*) FILTER (delay > 1) AS late_emails,
           max(delay)::INTEGER AS max_delay_days, count(DISTINCT thread_id) FILTER (backdates) AS backdated_threads
    FROM (
        SELECT *, loaded_on - {utc_date("full_received_datetime")} AS delay,
               full_received_datetime < (SELECT min(o.full_received_datetime) FROM email_group o
                                         WHERE o.thread_id = e.thread_id AND o.loaded_on < e.loaded_on) AS backdates
        FROM email_group e
    ) GROUP BY loaded_on
"""

RESPONSE_METRIC_DRIFT = f"""
    WITH written AS (SELECT thread_id, list_sort(list(loaded_on))[2] AS written_on FROM email_group GROUP BY thread_id),
    by_then AS (SELECT * FROM email_group JOIN written USING (thread_id) WHERE loaded_on <= written_on)
    SELECT thread_id, written_on, a.from_email AS stored_from_email, a.folder AS stored_folder, b.from_email, b.folder
    FROM written JOIN {responses("by_then")} a USING (thread_id) JOIN {responses()} b USING (thread_id)
    WHERE a.from_email IS DISTINCT FROM b.from_email OR a.folder != b.folder
"""
