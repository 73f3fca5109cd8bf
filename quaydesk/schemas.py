"""Spark DDL schemas for the tables that the library reads and writes."""

# Input tables.

MESSAGES = """
    email_id string, thread_id string, from_name string, from_email string, subject string,
    received_date date, received_time string, full_received_datetime timestamp, folder string, loaded_on date
"""
MESSAGE_COLUMNS = tuple(field.split()[0] for field in MESSAGES.split(","))

PAGES = "page_id bigint, run_date date, user_email string, folder_id string, page_no int, page_json string"

MAILBOXES = "user_email string, watched_folder string, folder_names string"

FOLDERS = """
    folder_id string, user_email string, parent_id string, display_name string, is_inbox boolean, catalog_pos int
"""

INGEST_REQUESTS = "request_id bigint, user_email string, requested_at timestamp"

FETCHED_MAIL = """
    fetch_id bigint, email_id string, thread_id string, user_email string,
    sender struct<display_name: string, address: string>, subject string,
    body struct<content_type: string, content: string>,
    is_read boolean, received_at timestamp, fetched_at timestamp
"""

MODEL_ANSWERS = "email_id string, domain_answer string, entity_answer string"

SHEET = "row_pos bigint, id string, status string, detail string"

SHEET_EDITS = """
    edit_id bigint, row_pos bigint, edited_at timestamp, is_deleted boolean, id string, status string, detail string
"""

MAIL_CALLS = "call_id bigint, email_id string, call_kind string, status_code int, called_at timestamp"

SETTINGS_UPDATES = """
    update_id bigint, updated_at timestamp, listen_to string, forward_to string, allowed_domains array<string>
"""

# Tables maintained by the jobs, in addition to MESSAGES.

RESPONSES = (
    "thread_id string, from_email string, folder string, response_time_seconds double"
)

THREADS = f"{RESPONSES}, change_kind string, first_at timestamp, first_id string, second_at timestamp"

REJECTS = """
    page_id bigint, item_pos int, run_date date, folder_id string, email_id string, reason string, raw_json string
"""

MAILBOX_ERRORS = (
    "run_date date, user_email string, folder_pos int, folder string, status string"
)

LISTINGS = "run_date date, folder_id string, last_page_no int, missing_page_no int"

INGEST_RUNS = "user_email string, run_date date, status string, broken_listings bigint, inserted_emails bigint"

DAMAGED_LINES = (
    "line_key string, export_file string, reason string, damaged_line string"
)

DAILY_REPORT = "date date, folder string, total_emails bigint, responded_emails bigint, response_seconds decimal(38, 6)"

DECISIONS = """
    email_id string, user_email string, fetched_at timestamp, received_at timestamp, update_id bigint,
    domain string, entity_id string, row_pos bigint, outcome string, reason string,
    recipient string, out_subject string, out_body string, run_no int
"""

OUTBOX = """
    email_id string, user_email string, recipient string, subject string, body string, payload_json string, run_no int
"""

READ_RECEIPTS = "email_id string, flagged_at timestamp"

READ_STATES = "email_id string, user_email string, was_read boolean, flagged_at timestamp, is_read boolean"

QUARANTINED_MAIL = """
    email_id string, user_email string, subject string, body string, received_at timestamp, reason string
"""

RUN_COUNTS = "run_no int, domain string, outcome string, email_count bigint"

PROMPT_ANSWERS = "prompt_key string, answer string"

PROMPT_FAILURES = "prompt_key string, prompt string, reason string, failed_at timestamp"

TRIAGE_COUNTS = "domain string, outcome string, email_count bigint"

INBOX_VOLUME = (
    "user_email string, hour_start timestamp, email_count bigint, unread_count bigint"
)

WATCHED_SENDS = (
    "call_id bigint, email_id string, called_at timestamp, is_confirmed boolean"
)

ACCEPTED_FLAGS = "email_id string, called_at timestamp"
