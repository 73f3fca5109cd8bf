"""Queries that read, validate and load the exported pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaydesk.operators import folder_tree, folders, ingest, pages
from quaydesk.operators.selection import newest_first
from quaydesk.operators.threads import join_responses
from quaydesk.plans.ingest import (
    backfill,
    load_pages,
    run_complete_ingest,
    list_run_dates,
    serve_requests,
)
from quaydesk.plans.metrics import refresh_stored_metrics
from quaydesk.queries.common import (
    read_inbox,
    read_pages,
    read_resolved_folders,
    create_seeded_warehouse,
)
from quaydesk.schemas import MESSAGE_COLUMNS
from quaydesk.session import checkpointed, run_concurrently, new_shared_path
from quaydesk.sources.inputs import read_input, repartition_small_scan
from quaydesk.sources.page_files import read_page_files, write_page_files
from quaydesk.sources.warehouse import Warehouse


def resolve_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each mailbox's configured folder names against its tree, since one invalid name blocks its load.

    Returns one row per configured name, with its resolved ``folder_id`` and a ``status`` of ``resolved``,
    ``not_found`` or ``bad_list``.
    """
    return read_resolved_folders(spark, data_dir).drop("is_loaded")


def resolve_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ingest request to the folder it would load, or report why it cannot be processed."""
    resolved_requests = folders.resolve_mailboxes(
        read_input(spark, data_dir, "ingest_requests"),
        read_input(spark, data_dir, "mailboxes"),
        read_input(spark, data_dir, "mail_folders"),
    )
    return resolved_requests.select(
        "request_id", "user_email", "folder", "folder_id", "status"
    )


def read_message_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pages as JSON files and read them back as one typed row per delivered message.

    Rows are not validated or deduplicated, so malformed items are included and a message appears once per delivery.
    """
    export_dir = new_shared_path(spark, "pages")
    write_page_files(read_pages(spark, data_dir), export_dir)
    return pages.get_delivered_messages(
        pages.explode_pages(read_page_files(spark, export_dir))
    )


def reject_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every exported page and item that cannot be loaded, and return the rejects table.

    For pages, ``reason`` is ``bad_json`` or ``service_error`` and ``item_pos`` is -1. For items, ``reason`` is
    ``not_an_object``, ``missing_id``, ``missing_time`` or ``bad_time``.
    """
    rejects = Warehouse.scratch(spark, data_dir).rejects
    rejects.insert_new(
        pages.reject_bad_messages(pages.explode_pages(read_pages(spark, data_dir)))
    )
    return rejects.read()


def listing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether pagination completed for each exported folder listing, and report where it stopped if not.

    Returns one row per run date and folder. ``missing_page_no`` is the page to resume fetching from.
    """
    return pages.check_listing_completeness(read_pages(spark, data_dir))


def union_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid message record in the configured folders, before deduplication by ``email_id``."""
    messages = pages.flatten_messages(_read_configured_entries(spark, data_dir))
    return messages.select(*pages.ITEM_KEY, "folder_pos", *MESSAGE_COLUMNS).distinct()


def insert_new_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all run dates at once, and return the inserted messages with their source page and item position.

    Stored messages are never overwritten. New messages are deduplicated by keeping the first record, ordered by
    run date, then configured folder order, then position in the listing.
    """
    warehouse, resolved_folders = run_concurrently(
        spark,
        lambda: create_seeded_warehouse(spark, data_dir),
        lambda: read_resolved_folders(spark, data_dir),
    )
    inserted_messages = load_pages(
        warehouse, read_pages(spark, data_dir), resolved_folders
    )
    return inserted_messages.select(*MESSAGE_COLUMNS, *pages.ITEM_KEY)


def daily_mail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each exported date in order, and return every stored message with its thread's response metrics.

    The warehouse is seeded from ``email_group``. Mailboxes with an unresolved folder name are skipped. The
    metric columns are null for a message whose thread has no response.
    """
    warehouse, exported_pages, resolved_folders, run_dates = _prepare_ingest_inputs(
        spark, data_dir
    )
    backfill(warehouse, exported_pages, resolved_folders, run_dates)
    return join_responses(warehouse.scan_emails(), warehouse.scan_responses(), "left")


def ingest_complete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each mailbox's daily export on an all-or-nothing basis, and return the outcome of each run.

    A run is marked ``failed`` if any of its folders is missing a page, including the first. A failed run stores no
    messages, leaving them for a later run.
    """
    warehouse, exported_pages, resolved_folders, run_dates = _prepare_ingest_inputs(
        spark, data_dir
    )
    refresh_stored_metrics(warehouse)
    for run_date in run_dates:
        run_complete_ingest(
            warehouse,
            exported_pages,
            read_input(spark, data_dir, "mailboxes"),
            resolved_folders,
            run_date,
        )
    return warehouse.ingest_runs.read()


def requested_mail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the on-demand ingest requests, and return the fetched, rejected and inserted counts for each.

    Requests are processed in submission order, so each message is attributed to the first request that fetches
    it.
    """
    return serve_requests(
        create_seeded_warehouse(spark, data_dir),
        read_input(spark, data_dir, "ingest_requests"),
        read_pages(spark, data_dir),
        read_input(spark, data_dir, "mailboxes"),
        read_input(spark, data_dir, "mail_folders"),
    )


def ingest_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the items fetched by each daily load into rejected, inserted and skipped counts.

    Returns one row per mailbox and run date. An item is skipped if its message was already stored by any mailbox.
    """
    entries = checkpointed(_read_configured_entries(spark, data_dir))
    return ingest.audit_ingest_runs(read_input(spark, data_dir, "email_group"), entries)


def changed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored messages whose folder or subject later changed. Loads are insert-only and never apply such updates.

    Each message is compared with its latest exported record. Folder comparison ignores case and outer whitespace.
    """
    emails = read_input(spark, data_dir, "email_group")
    folder_catalog = read_input(spark, data_dir, "mail_folders")
    return ingest.find_changed_redeliveries(
        emails, read_pages(spark, data_dir), folder_catalog
    )


def unstored_inbox_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per mailbox that were fetched for triage but never ingested, and so are missing from reports."""
    return ingest.summarize_missing_inbox_mail(
        read_input(spark, data_dir, "email_group"), read_inbox(spark, data_dir)
    )


def folder_tree_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's path, depth and exported message counts to identify gaps in ingest coverage.

    Only the Inbox and its direct children can be loaded. ``subtree_emails`` totals a folder and its descendants.
    """
    messages = pages.well_formed(pages.explode_pages(read_pages(spark, data_dir)))
    return folder_tree.compute_folder_tree_coverage(
        read_input(spark, data_dir, "mail_folders"), messages
    )


def scan_emails(
    spark: SparkSession, data_dir: str, folder: str | None = "Support"
) -> DataFrame:
    """Load the messages into a table and return those in ``folder``, newest first."""
    return newest_first(create_seeded_warehouse(spark, data_dir).scan_emails(folder))


def _prepare_ingest_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame, DataFrame, list[date]]:
    """Return a seeded warehouse, the exported pages, the resolved folders and the run dates."""
    exported_pages = read_input(spark, data_dir, "message_pages")
    warehouse, resolved_folders, run_dates = run_concurrently(
        spark,
        lambda: create_seeded_warehouse(spark, data_dir),
        lambda: read_resolved_folders(spark, data_dir),
        lambda: list_run_dates(exported_pages),
    )
    return (
        warehouse,
        repartition_small_scan(exported_pages, slices=len(run_dates)),
        resolved_folders,
        run_dates,
    )


def _read_configured_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.union_folders(
        read_pages(spark, data_dir),
        folders.get_folders_to_load(read_resolved_folders(spark, data_dir)),
    )
