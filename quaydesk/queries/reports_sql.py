"""DuckDB SQL equivalents of the queries in ``quaydesk.queries.reports``."""

from quaydesk.queries.common_sql import FETCHED_MESSAGES, LOADED_EMAILS, responses


def _with_response_minutes(emails: str = "email_group") -> str:
    """Build a subquery that adds the thread's response ``minutes`` to each message (null if there is no response)."""
    return f"""(
        SELECT e.*, received_date AS date, response_time_seconds / 60 AS minutes, max(received_date) OVER () AS latest
        FROM {emails} e LEFT JOIN {responses(emails)} USING (thread_id)
    )"""


_SELECTED = f"(SELECT * FROM {_with_response_minutes()} WHERE date >= latest - 13)"
_COUNTS = "count(*) AS total_emails, count(minutes) AS responded_emails"
_RATE = "count(minutes) / count(*) * 100"
_METRICS = f"{_COUNTS}, {_RATE} AS response_rate_pct, avg(minutes) AS avg_response_min"

FOLDER_SUMMARY = f"""
    WITH totals AS (SELECT folder, count(*) AS total_emails FROM {_SELECTED} GROUP BY folder),
    responded AS (
        SELECT folder, count(*) AS responded_emails, avg(minutes) AS mean
        FROM {_SELECTED} WHERE minutes IS NOT NULL GROUP BY folder
    )
    SELECT folder, total_emails, responded_emails, round_even(coalesce(mean, 0) * 10, 0) / 10 AS avg_response_min,
           round_even(coalesce(responded_emails / total_emails * 100, 0) * 100, 0) / 100 AS response_rate_pct
    FROM totals LEFT JOIN responded USING (folder)
"""

DASHBOARD_REFRESH = f"""
    WITH selected AS {_SELECTED}
    SELECT 'folder_date' AS grain, folder, date, {_METRICS} FROM selected GROUP BY folder, date
    UNION ALL SELECT 'folder', folder, NULL, {_METRICS} FROM selected GROUP BY folder
    UNION ALL SELECT 'date', NULL, date, {_METRICS} FROM selected GROUP BY date
    UNION ALL SELECT 'overall', NULL, NULL, {_METRICS} FROM selected HAVING count(*) > 0
"""

DASHBOARD_CUSTOM_SELECTION = f"""
    WITH timed AS {_with_response_minutes()}
    SELECT selection, folder, {_METRICS}
    FROM (
        SELECT 'february' AS selection, * FROM timed
        WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
          AND folder IN ('Inbox', 'Support', 'Notices', 'Driver''s Queries')
        UNION ALL SELECT 'since_march', * FROM timed WHERE date >= DATE '2024-03-01'
        UNION ALL SELECT 'billing', * FROM timed WHERE date >= latest - 13 AND folder = 'Billing'
    ) GROUP BY selection, folder
"""

DASHBOARD_FILTER_OPTIONS = """
    SELECT DISTINCT folder, min(received_date) OVER () AS min_date, max(received_date) OVER () AS max_date,
           max_date - 13 AS default_start
    FROM email_group
"""

SELECTED_EMAILS = (
    "SELECT * FROM email_group QUALIFY received_date >= max(received_date) OVER () - 13"
)

VOLUME_BY_DATE_FOLDER = (
    f"SELECT date, folder, count(*) AS email_count FROM {_SELECTED} GROUP BY ALL"
)

VOLUME_BY_DATE = f"SELECT date, count(*) AS email_count FROM {_SELECTED} GROUP BY ALL"

OVERALL_RESPONSE_RATE = f"""
    SELECT {_COUNTS}, {_RATE} AS response_rate_pct, printf('%.2f', {_RATE}) AS rate_text
    FROM {_SELECTED} HAVING count(*) > 0
"""

AVG_RESPONSE_TIME = f"""
    SELECT count(minutes) AS responded_emails, avg(minutes) AS avg_response_min,
           printf('%.1f', avg(minutes)) AS minutes_text
    FROM {_SELECTED} HAVING count(minutes) > 0
"""

RESPONSE_RATE_BY_FOLDER = f"""
    SELECT folder, responded / total * 100 AS response_rate_pct
    FROM (SELECT folder, count(*) AS total FROM {_SELECTED} GROUP BY folder)
    LEFT JOIN (SELECT folder, count(*) AS responded FROM {_SELECTED} WHERE minutes IS NOT NULL GROUP BY folder)
        USING (folder)
"""

RESPONDED_BY_DATE_FOLDER = f"""
    SELECT date, folder, count(*) AS responded_emails FROM {_SELECTED} WHERE minutes IS NOT NULL GROUP BY ALL
"""

RESPONSE_RATE_BY_FOLDER_DATE = f"""
    SELECT folder, date, email_count AS total_emails, coalesce(r.responded_emails, 0) AS responded_emails,
           coalesce(r.responded_emails, 0) / email_count * 100 AS response_rate_pct
    FROM ({VOLUME_BY_DATE_FOLDER}) FULL JOIN ({RESPONDED_BY_DATE_FOLDER}) r USING (folder, date)
"""

AVG_RESPONSE_TIME_BY_FOLDER_DATE = f"""
    SELECT folder, date, avg(minutes) AS avg_response_min FROM {_SELECTED} WHERE minutes IS NOT NULL GROUP BY ALL
"""

PUBLISH_DASHBOARD_CHARTS = f"""
    WITH selected AS (
        SELECT * FROM {_with_response_minutes()}
        WHERE date BETWEEN DATE '2024-01-15' AND DATE '2024-03-15'
          AND folder IN ('Inbox', 'Support', 'Billing', 'Notices')
    )
    SELECT 'volume_by_date_folder' AS chart, folder, date, 'Email Count' AS label, count(*)::DOUBLE AS value
    FROM selected GROUP BY folder, date
    UNION ALL
    SELECT 'volume_by_date', NULL, date, 'Email Count', count(*) FROM selected GROUP BY date
    UNION ALL
    SELECT 'response_rate_by_folder', folder, NULL, 'Response Rate (%)', if(count(minutes) > 0, {_RATE}, NULL)
    FROM selected GROUP BY folder
    UNION ALL
    SELECT 'response_rate_by_folder_date', folder, date, 'Response Rate (%)', {_RATE}
    FROM selected GROUP BY folder, date
    UNION ALL
    SELECT 'avg_response_time_by_folder_date', folder, date, 'Avg. Response Time (min)', avg(minutes)
    FROM selected WHERE minutes IS NOT NULL GROUP BY folder, date
    UNION ALL
    SELECT 'responded_by_date_folder', folder, date, 'Responded Emails', count(*)
    FROM selected WHERE minutes IS NOT NULL GROUP BY folder, date
"""

JOIN_RESPONSES = f"""
    SELECT email_id, thread_id, e.from_email, e.folder, date, r.from_email AS from_email_resp, r.folder AS folder_resp,
           response_time_seconds, minutes AS response_minutes
    FROM {_SELECTED} e JOIN {responses()} r USING (thread_id)
"""

RESPONSE_TIME_BY_DOMAIN = f"SELECT domain, {_METRICS} FROM {_with_response_minutes()} JOIN {FETCHED_MESSAGES} USING (email_id) GROUP BY domain"

ROLLING_FOLDER_SUMMARY = f"""
    WITH calendar AS (
        SELECT unnest(generate_series(min(received_date), max(received_date), INTERVAL 1 DAY))::DATE AS end_date
        FROM email_group
    )
    SELECT end_date, folder, {_METRICS}
    FROM calendar JOIN {_with_response_minutes()} ON date BETWEEN end_date - 13 AND end_date GROUP BY end_date, folder
"""

INGEST_TO_FOLDER_REPORT = f"""
    WITH loaded AS {LOADED_EMAILS}
    SELECT folder, {_COUNTS}, avg(minutes) AS avg_response_min
    FROM {_with_response_minutes("loaded")} WHERE date >= latest - 13 GROUP BY folder
"""

INCREMENTAL_DAILY_REPORT = f"""
    WITH early AS (SELECT * FROM email_group WHERE loaded_on <= DATE '2024-03-29')
    SELECT now.*, now.total_emails - coalesce(built.total_emails, 0) AS added_emails,
           now.responded_emails - coalesce(built.responded_emails, 0) AS added_responded
    FROM (SELECT date, folder, {_COUNTS}, avg(minutes) AS avg_response_min FROM {_with_response_minutes()} GROUP BY ALL) now
    LEFT JOIN (SELECT date, folder, {_COUNTS} FROM {_with_response_minutes("early")} GROUP BY ALL) built USING (date, folder)
"""
