"""Daily and on-demand jobs that load exported pages into the message table.

Writes are idempotent, and the response table records the last batch it includes. An interrupted job can therefore
be recovered by rerunning it, and any later run completes its pending metrics refresh.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.times import utc_date
from quaydesk.operators import ingest
from quaydesk.operators.folders import get_folders_to_load, resolve_mailboxes
from quaydesk.operators.pages import LISTING, find_listing_ends, reject_bad_messages
from quaydesk.plans.metrics import refresh_stored_metrics
from quaydesk.session import checkpointed, run_concurrently, stored
from quaydesk.sources.page_files import damaged_lines, extract_valid_pages
from quaydesk.sources.warehouse import Warehouse


def load_pages(
    warehouse: Warehouse,
    pages: DataFrame | None,
    resolved_folders: DataFrame,
    with_metrics: bool = False,
) -> DataFrame:
    """Append and return the new messages from the pages of ``resolved_folders``.

    Corrupt pages and malformed items are written to the rejects table and do not fail the load.
    """
    if pages is None:
        raise ValueError("There is no batch of pages to load.")
    entries = _parse_pages_and_prepare_tables(
        warehouse, pages, get_folders_to_load(resolved_folders)
    )
    return _ingest_entries(warehouse, entries, entries, with_metrics=with_metrics)


def run_daily_ingest(
    warehouse: Warehouse, pages: DataFrame, resolved_folders: DataFrame, run_date: date
) -> None:
    """Load all readable messages for one run date and refresh the metrics.

    Skipped mailboxes and listings with missing pages are recorded.
    """
    backfill(warehouse, pages, resolved_folders, [run_date])


def backfill(
    warehouse: Warehouse,
    pages: DataFrame,
    resolved_folders: DataFrame,
    run_dates: Sequence[date],
) -> None:
    """Refresh the metrics for already stored messages, then run the daily ingest for each run date in order.

    Dates are pipelined: while one is written, the next is parsed and the previous one's metrics are refreshed. Each
    batch records the refresh that was due before it, so an interruption cannot change a thread's sender or folder.
    """

    def parse_pages(run_date: date) -> DataFrame:
        return checkpointed(
            ingest.union_folders(
                pages.filter(F.col("run_date") == run_date),
                get_folders_to_load(resolved_folders),
            )
        )

    def load_entries(entries: DataFrame, run_date: date) -> None:
        _ingest_run_dates(
            warehouse,
            entries,
            resolved_folders,
            [run_date],
            refresh_due=warehouse.messages.last_batch(),
        )

    def build_refresh_task() -> Callable[[], None]:
        return partial(
            refresh_stored_metrics, warehouse, through=warehouse.messages.last_batch()
        )

    warehouse.ensure_tables()
    write_task = warehouse.messages.index_ids
    for run_date in run_dates:
        entries, *_ = run_concurrently(
            warehouse.spark,
            partial(parse_pages, run_date),
            write_task,
            build_refresh_task(),
        )
        write_task = partial(load_entries, entries, run_date)
    run_concurrently(warehouse.spark, write_task, build_refresh_task())
    refresh_stored_metrics(warehouse)


def catch_up(
    warehouse: Warehouse, pages: DataFrame, resolved_folders: DataFrame
) -> None:
    """Run the daily ingest for all run dates in ``pages`` as a single batch."""
    _ingest_run_dates(
        warehouse,
        _parse_pages_and_prepare_tables(
            warehouse, pages, get_folders_to_load(resolved_folders)
        ),
        resolved_folders,
        list_run_dates(pages),
    )
    refresh_stored_metrics(warehouse)


def run_complete_ingest(
    warehouse: Warehouse,
    pages: DataFrame,
    mailboxes: DataFrame,
    resolved_folders: DataFrame,
    run_date: date,
) -> None:
    """Run the daily ingest, but skip any mailbox with a page missing from a listing. Other mailboxes still load.

    Each mailbox's status is recorded in ``warehouse.ingest_runs``. Rerunning the date retries the failed mailboxes
    and leaves the loaded ones unchanged.
    """
    successful_runs = warehouse.ingest_runs.read().filter(
        (F.col("run_date") == run_date) & (F.col("status") == "loaded")
    )
    skipped_mailboxes = (
        resolved_folders.filter("NOT mailbox_ok")
        .select("user_email")
        .union(successful_runs.select("user_email"))
    )
    pending_runs = _explode_run_dates(
        mailboxes.join(skipped_mailboxes, "user_email", "left_anti"), [run_date]
    )
    pending_folders = stored(
        resolved_folders.filter("is_loaded").join(
            skipped_mailboxes, "user_email", "left_anti"
        ),
        "folders",
    )
    entries = _parse_pages_and_prepare_tables(
        warehouse,
        pages.filter(F.col("run_date") == run_date),
        get_folders_to_load(pending_folders),
    )
    folder_owners = pending_folders.select("folder_id", "user_email")
    listings = stored(
        find_listing_ends(
            entries, _explode_run_dates(pending_folders, [run_date])
        ).join(folder_owners, "folder_id"),
        "listings",
    )
    inserted, *_ = run_concurrently(
        warehouse.spark,
        lambda: _ingest_entries(
            warehouse,
            entries,
            checkpointed(ingest.filter_complete_runs(entries, listings)),
        ),
        lambda: warehouse.listings.upsert(listings),
        lambda: record_mailbox_errors(warehouse, resolved_folders, [run_date]),
    )
    warehouse.ingest_runs.upsert(
        ingest.build_run_report(pending_runs, listings, inserted)
    )


def serve_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    pages: DataFrame,
    mailboxes: DataFrame,
    folders: DataFrame,
) -> DataFrame:
    """Load the watched folder of each requested mailbox, refresh the metrics and return a per-request report.

    Each request reads the pages exported on its UTC date. Requests that cannot be served only receive a status.
    """
    dated_requests = requests.withColumn("run_date", utc_date("requested_at"))
    resolved_requests = stored(
        resolve_mailboxes(dated_requests, mailboxes, folders), "requests"
    )
    start_date, end_date = resolved_requests.agg(
        F.min("run_date"), F.max("run_date")
    ).first()
    pages_in_range = pages.filter(F.col("run_date").between(start_date, end_date))
    entries = _parse_pages_and_prepare_tables(
        warehouse,
        pages_in_range,
        ingest.deduplicate_requests(resolved_requests),
        LISTING,
    )
    return ingest.request_report(
        resolved_requests,
        entries,
        _ingest_entries(warehouse, entries, entries, ingest.REQUEST_ORDER),
    )


def quarantine_damaged_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine export lines whose page cannot be identified, and return the pages from the remaining lines."""
    warehouse.damaged_lines.insert_new(damaged_lines(lines))
    return extract_valid_pages(lines)


def record_mailbox_errors(
    warehouse: Warehouse, resolved_folders: DataFrame, run_dates: list[date]
) -> None:
    """For each run date, upsert the unresolved names that prevented their mailboxes from loading."""
    warehouse.mailbox_errors.upsert(
        _explode_run_dates(resolved_folders.filter("status != 'resolved'"), run_dates)
    )


def list_run_dates(pages: DataFrame) -> list[date]:
    """Return the distinct non-null run dates in ``pages``, in ascending order."""
    return sorted(
        row.run_date for row in pages.select("run_date").dropna().distinct().collect()
    )


def _ingest_run_dates(
    warehouse: Warehouse,
    entries: DataFrame,
    resolved_folders: DataFrame,
    run_dates: list[date],
    **marks: int,
) -> None:
    expected_listings = _explode_run_dates(
        get_folders_to_load(resolved_folders), run_dates
    )
    run_concurrently(
        warehouse.spark,
        lambda: _ingest_entries(
            warehouse, entries, entries, with_metrics=False, **marks
        ),
        lambda: warehouse.listings.upsert(
            find_listing_ends(entries, expected_listings)
        ),
        lambda: record_mailbox_errors(warehouse, resolved_folders, run_dates),
    )


def _explode_run_dates(df: DataFrame, run_dates: list[date]) -> DataFrame:
    return df.withColumn("run_date", F.explode(F.lit(run_dates).cast("array<date>")))


def _parse_pages_and_prepare_tables(
    warehouse: Warehouse,
    pages: DataFrame,
    folders_to_load: DataFrame,
    join_keys: Sequence[str] = ("folder_id",),
) -> DataFrame:
    """Ensure the tables exist, then parse and checkpoint the selected pages while indexing the stored message IDs."""
    warehouse.ensure_tables()
    entries, _ = run_concurrently(
        warehouse.spark,
        lambda: checkpointed(ingest.union_folders(pages, folders_to_load, join_keys)),
        warehouse.messages.index_ids,
    )
    return entries


def _ingest_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    candidates: DataFrame,
    order_by: Sequence[str] = ingest.DAILY_ORDER,
    with_metrics: bool = True,
    **marks: int,
) -> DataFrame:
    """Quarantine invalid ``entries``, and append and return the messages in ``candidates`` that are not yet stored."""

    def append_new_messages() -> DataFrame:
        new_messages = warehouse.messages.unseen(
            ingest.deduplicate_messages(candidates, order_by), candidates
        )
        warehouse.messages.append(new_messages, **marks)
        if with_metrics:
            refresh_stored_metrics(warehouse)
        return new_messages

    def quarantine_rejects() -> None:
        warehouse.rejects.insert_new(reject_bad_messages(entries))

    appended, _ = run_concurrently(
        warehouse.spark, append_new_messages, quarantine_rejects
    )
    return appended
