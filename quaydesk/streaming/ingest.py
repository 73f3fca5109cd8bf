"""Streaming ingestion and response times. State lives in the warehouse tables, so late data is never dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quaydesk.operators.threads import THREAD_ORDER_COLUMNS
from quaydesk.plans.ingest import (
    load_pages,
    quarantine_damaged_lines,
    record_mailbox_errors,
    list_run_dates,
)
from quaydesk.plans.metrics import refresh_response_metrics
from quaydesk.sources.page_files import CORRUPT_RECORD_COLUMN
from quaydesk.sources.warehouse import Warehouse
from quaydesk.streaming.runner import start_foreach_batch


def start_ingest(
    warehouse: Warehouse,
    pages: DataFrame,
    resolve_folders: Callable[[], DataFrame],
    trigger_interval: str | None = None,
    with_metrics: bool = True,
) -> StreamingQuery:
    """Ingest a stream of pages or export lines, deduplicating messages and quarantining invalid records.

    ``resolve_folders`` is called for every batch, so changes to the mailboxes' folder lists need no restart.
    Disable ``with_metrics`` if another job maintains the response times.
    """
    warehouse.ensure_tables()

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if CORRUPT_RECORD_COLUMN in batch_df.columns:
            batch_df = quarantine_damaged_lines(warehouse, batch_df)
        resolved_folders = resolve_folders()
        record_mailbox_errors(warehouse, resolved_folders, list_run_dates(batch_df))
        load_pages(warehouse, batch_df, resolved_folders, with_metrics)

    return start_foreach_batch(
        pages, process_batch, warehouse.progress_dir("ingest"), trigger_interval
    )


def start_response_times(
    warehouse: Warehouse, emails: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the response table from a stream of messages.

    The table tracks each thread's first two messages by ID, so a retried batch cannot pair a message with itself.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        refresh_response_metrics(warehouse.responses, batch_df.distinct())

    messages = emails.select("thread_id", *THREAD_ORDER_COLUMNS, "from_email", "folder")
    return start_foreach_batch(
        messages,
        process_batch,
        warehouse.progress_dir("response_times"),
        trigger_interval,
    )
