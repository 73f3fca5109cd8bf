"""Running counts over an inbox stream. Each message is counted once, no matter how late a duplicate arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaydesk.functions.times import utc_hour
from quaydesk.operators.inbox import filter_answerable
from quaydesk.operators.settings import Settings
from quaydesk.operators.sheet import Sheet
from quaydesk.operators.triage_stats import count_routes, with_rule_predictions
from quaydesk.session import checkpointed
from quaydesk.sources.tables import UpsertTable
from quaydesk.sources.warehouse import Warehouse
from quaydesk.streaming.runner import start_foreach_batch


def deduplicate_inbox_stream(inbox: DataFrame, *columns: str) -> DataFrame:
    """In update mode, emit ``columns`` once per message, from its earliest fetch in the first batch containing it.

    ``dropDuplicates`` would keep an arbitrary fetch and shuffle all duplicates to one task, whereas ``groupBy``
    partially aggregates before the shuffle. In a stream ``current_timestamp`` is the checkpointed batch timestamp,
    so a message is new if and only if all of its rows have the same timestamp, even when the batch is retried.
    """
    return (
        inbox.select(
            "email_id",
            "fetch_id",
            F.struct(*columns).alias("fetch"),
            F.current_timestamp().alias("seen_at"),
        )
        .groupBy("email_id")
        .agg(
            F.min_by("fetch", "fetch_id").alias("fetch"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
        .filter("is_new")
        .select("fetch.*")
    )


def start_triage_counts(
    warehouse: Warehouse,
    inbox: DataFrame,
    load_sheet: Callable[[], Sheet],
    settings: Settings = Settings(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``warehouse.triage_counts``: queued message counts by domain and outcome under the built-in rules."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        routes = count_routes(checkpointed(batch_df), load_sheet(), settings)
        deltas = routes.groupBy("domain", "outcome").agg(
            F.sum("email_count").alias("email_count")
        )
        increment_counts(warehouse.triage_counts, deltas, batch_id)

    queued = deduplicate_inbox_stream(
        with_rule_predictions(filter_answerable(inbox)), "domain", "entity_key"
    )
    return start_foreach_batch(
        queued,
        process_batch,
        warehouse.progress_dir("triage_counts"),
        trigger_interval,
        "update",
    )


def start_inbox_volume(
    warehouse: Warehouse, inbox: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``warehouse.inbox_volume``: total and unread message counts by mailbox and UTC hour received."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = (
            batch_df.filter("received_at IS NOT NULL")
            .groupBy("user_email", utc_hour("received_at").alias("hour_start"))
            .agg(
                F.count("*").alias("email_count"),
                F.expr("count_if(NOT is_read) AS unread_count"),
            )
        )
        increment_counts(warehouse.inbox_volume, deltas, batch_id)

    messages = deduplicate_inbox_stream(inbox, "user_email", "received_at", "is_read")
    return start_foreach_batch(
        messages,
        process_batch,
        warehouse.progress_dir("inbox_volume"),
        trigger_interval,
        "update",
    )


def increment_counts(table: UpsertTable, deltas: DataFrame, batch_id: int) -> None:
    """Add a batch's counts to the stored totals. The table records the last batch ID, so retries are idempotent."""
    # Materialize the batch even on a retry, because evaluating it is what commits the stream's state.
    deltas = checkpointed(deltas)
    if table.mark("stream_batch", -1) < batch_id:
        stored = table.read_around(deltas).select(
            *table.key, F.struct("*").alias("stored")
        )
        count_columns = deltas.drop(*table.key).columns
        totals = {
            name: F.expr(f"{name} + coalesce(stored.{name}, 0)")
            for name in count_columns
        }
        table.upsert(
            table.aligned(deltas).join(stored, table.key, "left").withColumns(totals),
            stream_batch=batch_id,
        )
