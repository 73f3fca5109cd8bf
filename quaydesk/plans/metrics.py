"""Incrementally refresh the stored response time metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.operators.threads import build_thread_state, upsert_responses
from quaydesk.sources.tables import BATCH
from quaydesk.sources.warehouse import ResponseTable, Warehouse


def refresh_response_metrics(
    responses: ResponseTable, emails: DataFrame, **watermarks: int
) -> None:
    """Upsert the threads changed by ``emails``, which must be deduplicated but may include already processed messages.

    Only the first two messages of each affected thread are shuffled, never the full table or unrelated messages.
    """
    incoming_state = responses.aligned(build_thread_state(emails))
    responses.upsert(
        upsert_responses(responses.read_around(emails), incoming_state), **watermarks
    )


def refresh_stored_metrics(warehouse: Warehouse, through: int | None = None) -> None:
    """Refresh response times from all batches since the last completed refresh, regardless of which job wrote them.

    Batches numbered above ``through`` are excluded, so they can still be in progress. If an earlier refresh was
    interrupted after a newer batch had been written, that refresh is completed first.
    """
    messages = warehouse.messages
    responses = warehouse.responses
    target_batch = messages.last_batch() if through is None else through
    for batch_no in (min(messages.mark("refresh_due"), target_batch), target_batch):
        if (watermark := responses.mark("load")) < batch_no:
            emails = messages.read_batches(after=watermark).filter(
                F.col(BATCH) <= batch_no
            )
            refresh_response_metrics(responses, emails, load=batch_no)
