"""Select delivered messages for insert-only ingestion. The first copy of a message is stored and never updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.functions.metrics import percent
from quaydesk.functions.text import folder_key
from quaydesk.operators.inbox import deduplicate_fetches
from quaydesk.operators.keyed import (
    first_per_key,
    is_broadcastable,
    build_key_filter,
    salted_join,
)
from quaydesk.operators.pages import (
    ITEM_KEY,
    LISTING,
    LISTING_ORDER,
    count_entries,
    flatten_messages,
    explode_pages,
    get_latest_valid_pages,
    well_formed,
)

# Sort keys that define the arrival order of duplicate messages in daily and on-demand runs, respectively.
DAILY_ORDER = ("run_date", "folder_pos", *LISTING_ORDER)
REQUEST_ORDER = ("requested_at", "request_id", *LISTING_ORDER)


def union_folders(
    pages: DataFrame,
    selected_folders: DataFrame,
    join_keys: Sequence[str] = ("folder_id",),
) -> DataFrame:
    """Return the entries in ``selected_folders``, joined with folder columns such as the requested name.

    Pages from other folders are filtered out before parsing, and no join shuffles message bodies.
    """
    unused_cols = ("is_read", "content_type", "content")
    if is_broadcastable(selected_folders):
        return explode_pages(pages.join(selected_folders, list(join_keys))).drop(
            *unused_cols
        )
    entries = explode_pages(
        pages.transform(build_key_filter(selected_folders, join_keys))
    ).drop(*unused_cols)
    return salted_join(
        entries, selected_folders, join_keys, ITEM_KEY, "inner", profile=pages
    )


def deduplicate_messages(
    entries: DataFrame, order_by: Sequence[str] = DAILY_ORDER
) -> DataFrame:
    """Return the first well-formed copy of each message."""
    return first_per_key(flatten_messages(entries), ["email_id"], order_by)


def insert_new_emails(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the first copy of each message whose ID is not in ``existing``."""
    return deduplicate_messages(entries).join(
        existing.select("email_id"), "email_id", "left_anti"
    )


def filter_complete_runs(entries: DataFrame, listings: DataFrame) -> DataFrame:
    """Keep entries on pages reached by pagination, for mailbox runs with no missing pages in their ``listings``."""
    run_window = Window.partitionBy("user_email", "run_date")
    complete_listings = listings.withColumn(
        "broken", F.count("missing_page_no").over(run_window)
    ).filter("broken = 0")
    pages = salted_join(
        get_latest_valid_pages(entries),
        complete_listings,
        LISTING,
        ["page_no"],
        "inner",
        profile=entries,
    )
    reachable_pages = pages.filter("page_no BETWEEN 0 AND last_page_no").select(
        "page_id", "user_email"
    )
    return salted_join(
        entries.drop("user_email"), reachable_pages, ["page_id"], ["item_pos"], "inner"
    )


def build_run_report(
    runs: DataFrame, listings: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Report each mailbox run's status (``failed`` or ``loaded``), incomplete listing count and insert count."""
    run_keys = ["user_email", "run_date"]
    events = (
        runs.selectExpr(*run_keys, "0 AS broken", "0 AS inserted")
        .union(listings.selectExpr(*run_keys, "int(missing_page_no IS NOT NULL)", "0"))
        .union(inserted.selectExpr(*run_keys, "0", "1"))
    )
    return events.groupBy(*run_keys).agg(
        F.expr("if(sum(broken) > 0, 'failed', 'loaded') AS status"),
        F.sum("broken").alias("broken_listings"),
        F.sum("inserted").alias("inserted_emails"),
    )


def audit_ingest_runs(existing: DataFrame, entries: DataFrame) -> DataFrame:
    """Count pages read and items rejected, inserted or skipped per mailbox and run date."""
    run_keys = ["user_email", "run_date"]
    return (
        count_entries(entries, *run_keys)
        .join(
            insert_new_emails(existing, entries).groupBy(*run_keys).count(),
            run_keys,
            "left",
        )
        .withColumn("inserted_emails", F.expr("coalesce(count, 0)"))
        .withColumn(
            "skipped_items", F.expr("fetched_items - rejected_items - inserted_emails")
        )
        .drop("count")
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest valid request per listing. Later requests read the same pages and would insert nothing."""
    earliest_requests = first_per_key(
        requests.filter("status = 'done'"), LISTING, ["requested_at", "request_id"]
    )
    return earliest_requests.select(*LISTING, "folder", "requested_at", "request_id")


def request_report(
    requests: DataFrame, entries: DataFrame, inserted: DataFrame
) -> DataFrame:
    """Report each request's status and its counts of fetched items, rejected items and inserted messages."""
    return (
        salted_join(requests, count_entries(entries, *LISTING), LISTING, ["request_id"])
        .join(
            inserted.groupBy("request_id").agg(F.count("*").alias("inserted_emails")),
            "request_id",
            "left",
        )
        .select(
            "request_id",
            "status",
            "folder_id",
            "fetched_items",
            "rejected_items",
            "inserted_emails",
        )
        .fillna(0)
    )


def find_changed_redeliveries(
    emails: DataFrame, pages: DataFrame, folders: DataFrame
) -> DataFrame:
    """Return stored messages whose latest delivered copy has a different subject or folder."""
    folder_names = folders.selectExpr(
        "folder_id", "if(is_inbox, 'Inbox', display_name) AS latest_folder"
    )
    deliveries = well_formed(explode_pages(pages)).withColumnRenamed(
        "subject", "latest_subject"
    )
    latest_deliveries = first_per_key(
        salted_join(deliveries, folder_names, ["folder_id"], ITEM_KEY, profile=pages),
        ["email_id"],
        [F.desc("run_date"), F.desc("page_id"), F.desc("item_pos")],
    )
    folder_changed = folder_key("stored_folder") != folder_key("latest_folder")
    return (
        emails.selectExpr(
            "email_id", "subject AS stored_subject", "folder AS stored_folder"
        )
        .join(latest_deliveries, "email_id")
        .select(
            "email_id",
            "stored_subject",
            "latest_subject",
            "stored_folder",
            "latest_folder",
            F.expr("NOT stored_subject <=> latest_subject AS subject_changed"),
            F.coalesce(folder_changed, F.lit(False)).alias("folder_changed"),
        )
        .filter("subject_changed OR folder_changed")
    )


def summarize_missing_inbox_mail(emails: DataFrame, inbox: DataFrame) -> DataFrame:
    """Count triage messages missing from the message table per mailbox, with the earliest fetch time among them."""
    stored_ids = emails.selectExpr("email_id", "true AS stored")
    return (
        deduplicate_fetches(inbox)
        .join(stored_ids, "email_id", "left")
        .groupBy("user_email")
        .agg(
            F.expr("count(*) AS fetched_emails"),
            F.expr("count_if(stored IS NULL) AS unstored_emails"),
            F.expr(
                "min(fetched_at) FILTER (WHERE stored IS NULL) AS first_unstored_at"
            ),
        )
        .withColumn("unstored_pct", percent("unstored_emails", "fetched_emails"))
    )
