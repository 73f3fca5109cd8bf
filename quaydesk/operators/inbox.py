"""Prepare inbox messages for triage. A message may be fetched many times, and its read flag may differ each time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.operators.keyed import (
    first_per_key,
    build_key_filter,
    salted_join,
    top_n_per_key,
)
from quaydesk.operators.pages import LISTING, LISTING_ORDER, explode_pages, well_formed
from quaydesk.session import checkpointed

# Default per-mailbox message limit for an on-demand run.
DEFAULT_MAX_MESSAGES = 10


def project_inbox(fetched: DataFrame) -> DataFrame:
    """Flatten fetched mail into the inbox schema. Null subjects and bodies become empty strings; HTML is preserved."""
    return fetched.selectExpr(
        "fetch_id",
        "email_id",
        "thread_id",
        "user_email",
        "sender.address AS from_email",
        "coalesce(subject, '') AS subject",
        "coalesce(body.content, '') AS body",
        "body.content_type",
        "is_read",
        "received_at",
        "fetched_at",
    )


def build_inbox_from_pages(pages: DataFrame, folders: DataFrame) -> DataFrame:
    """Convert each Inbox's latest exported listing to the inbox schema, using the listing position as ``fetch_id``."""
    latest_runs = pages.groupBy("folder_id").agg(F.max("run_date").alias("run_date"))
    listings = checkpointed(
        folders.filter("is_inbox")
        .select("folder_id", "user_email")
        .join(latest_runs, "folder_id")
    )
    filtered_pages = pages.drop("user_email").transform(
        build_key_filter(listings, LISTING)
    )
    inbox_pages = salted_join(filtered_pages, listings, LISTING, ["page_id"], "inner")
    return well_formed(explode_pages(inbox_pages)).selectExpr(
        f"struct({', '.join(LISTING_ORDER)}) AS fetch_id",
        "email_id",
        "thread_id",
        "user_email",
        "from_email",
        "coalesce(subject, '') AS subject",
        "coalesce(content, '') AS body",
        "content_type",
        "is_read",
        "full_received_datetime AS received_at",
        "timestamp_seconds(unix_date(run_date) * 86400L) AS fetched_at",
    )


def deduplicate_fetches(inbox: DataFrame) -> DataFrame:
    """Return the earliest fetch of each message."""
    return first_per_key(inbox, ["email_id"], ["fetch_id"])


def filter_unread(inbox: DataFrame) -> DataFrame:
    """Return fetches where ``is_read`` is false. A null flag does not count as unread."""
    return inbox.filter("NOT is_read")


def filter_answerable(inbox: DataFrame) -> DataFrame:
    """Return unread fetches that have a sender address to reply to."""
    return filter_unread(inbox).filter("from_email IS NOT NULL")


def build_unread_queue(inbox: DataFrame) -> DataFrame:
    """Build the triage queue from each message's earliest fetch that is unread and has a sender."""
    return deduplicate_fetches(filter_answerable(inbox))


def find_missing_sender_messages(inbox: DataFrame) -> DataFrame:
    """Return unread messages without a sender address for quarantine, deduplicated per mailbox."""
    messages = first_per_key(
        filter_unread(inbox).filter("from_email IS NULL"),
        ["user_email", "email_id"],
        ["fetch_id"],
    )
    return messages.withColumn("reason", F.lit("missing_sender"))


def limit_unread(
    queue: DataFrame, max_messages: int = DEFAULT_MAX_MESSAGES
) -> DataFrame:
    """Return the latest ``max_messages`` messages per mailbox, ranked in ``queue_pos``."""
    return top_n_per_key(
        queue,
        ["user_email"],
        [F.desc_nulls_last("received_at"), "email_id"],
        max_messages,
        "queue_pos",
    )


def read_unread(
    inbox: DataFrame, max_messages: int = DEFAULT_MAX_MESSAGES
) -> DataFrame:
    """Return each mailbox's next batch of unread messages. A message in two mailboxes appears in both batches."""
    return limit_unread(
        first_per_key(
            filter_answerable(inbox), ["user_email", "email_id"], ["fetch_id"]
        ),
        max_messages,
    )


def mark_read(inbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each message's current read state: read if it has a receipt, otherwise as of its latest fetch."""
    return (
        first_per_key(inbox, ["email_id"], [F.desc("fetch_id")])
        .join(receipts, "email_id", "left")
        .selectExpr(
            "email_id",
            "user_email",
            "is_read AS was_read",
            "flagged_at",
            "flagged_at IS NOT NULL OR is_read AS is_read",
        )
    )
