"""Orchestrate triage runs.

A run first commits its decisions atomically. The outbox, read receipts and counts are then derived from the
*stored* decisions, so they stay consistent even if a model is nondeterministic. Each of those tables keeps a
watermark of the last run it includes, and an interrupted run is completed before any new mail is processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.operators import calls as call_log
from quaydesk.operators.inbox import (
    filter_answerable,
    limit_unread,
    mark_read,
    find_missing_sender_messages,
)
from quaydesk.operators.keyed import build_key_filter
from quaydesk.operators.reading import Reader
from quaydesk.operators.routing import (
    build_outbox_messages,
    route_messages,
    build_routing_queue,
)
from quaydesk.operators.settings import Settings, SettingsLog
from quaydesk.operators.sheet import LiveSheet, Sheet
from quaydesk.operators.triage_stats import triage_snapshot
from quaydesk.session import checkpointed, run_concurrently, materialize_to_path
from quaydesk.sources.tables import BATCH
from quaydesk.sources.warehouse import Warehouse


def run_triage(
    warehouse: Warehouse,
    inbox: DataFrame,
    sheet: Sheet | LiveSheet,
    settings: Settings | SettingsLog = Settings(),
    reader: Reader = Reader(),
    max_messages: int | None = None,
    await_sends: bool = False,
) -> DataFrame:
    """Triage unread messages that have not been processed yet, and return this run's stored decisions.

    ``max_messages`` limits the run to that many of the newest messages per mailbox. With ``await_sends``, a
    message's read receipt is deferred until ``settle_outbox`` confirms that its send was accepted.
    """
    _finish_run(warehouse, is_restart=True)
    queue = _filter_unprocessed(warehouse, build_routing_queue(inbox), inbox)
    if max_messages is not None:
        # Select only the IDs first to avoid shuffling the message bodies of a large backlog.
        selected_ids = checkpointed(
            limit_unread(queue, max_messages).select("email_id")
        )
        queue = build_routing_queue(
            inbox.transform(build_key_filter(selected_ids, ["email_id"]))
        ).join(selected_ids, "email_id", "left_semi")
    decisions, _ = run_concurrently(
        warehouse.spark,
        lambda: _process_routed_messages(
            warehouse, route_messages(queue, sheet, settings, reader), await_sends
        ),
        lambda: quarantine_missing_senders(warehouse, inbox),
    )
    return decisions


def resume_from_call_log(
    warehouse: Warehouse,
    inbox: DataFrame,
    calls: DataFrame,
    sheet: Sheet | LiveSheet,
    settings: Settings | SettingsLog = Settings(),
    reader: Reader = Reader(),
) -> DataFrame:
    """Resume triage when the mail service's call log is its only record, and return each message's next step.

    Messages that were sent but not flagged as read only get a read receipt, which avoids duplicate sends.
    """
    _finish_run(warehouse, is_restart=True)
    next_steps = checkpointed(
        call_log.determine_next_steps(
            filter_answerable(inbox).select("email_id").distinct(), calls
        )
    )
    warehouse.read_receipts.insert_new(
        _build_read_receipts(next_steps.filter("next_step = 'flag_only'"))
    )
    unsent = build_routing_queue(inbox).join(
        next_steps.filter("next_step = 'send_and_flag'"), "email_id", "left_semi"
    )
    run_concurrently(
        warehouse.spark,
        lambda: _process_routed_messages(
            warehouse,
            route_messages(
                _filter_unprocessed(warehouse, unsent, next_steps),
                sheet,
                settings,
                reader,
            ),
        ),
        lambda: quarantine_missing_senders(warehouse, inbox),
    )
    return next_steps.join(
        warehouse.outbox.read().select("email_id", "recipient"), "email_id", "left"
    )


def quarantine_missing_senders(warehouse: Warehouse, inbox: DataFrame) -> None:
    """Quarantine unread messages that have no sender address."""
    warehouse.quarantined_mail.insert_new(find_missing_sender_messages(inbox))


def write_outbox(warehouse: Warehouse) -> None:
    """Append an outgoing message for each stored decision that is not yet in the outbox."""
    if (watermark := warehouse.outbox.mark("run")) < (
        latest_run := warehouse.decisions.last_batch()
    ):
        warehouse.outbox.append(
            build_outbox_messages(warehouse.decisions.read_batches(after=watermark)),
            run=latest_run,
        )


def settle_outbox(warehouse: Warehouse, calls: DataFrame) -> DataFrame:
    """Reconcile the outbox with the mail service's full call log, then publish and return the pending sends.

    Messages whose send was accepted get a read receipt. The rest are listed for the delivery tool with their
    stored payload, ``failed_sends`` and ``last_status_code``.
    """
    outbox = warehouse.outbox.read()
    send_outcomes = checkpointed(
        outbox.select("email_id").join(
            call_log.summarize_send_attempts(calls), "email_id", "left"
        )
    )
    accepted = send_outcomes.filter("accepted_at IS NOT NULL")
    unconfirmed = send_outcomes.filter("accepted_at IS NULL")
    warehouse.read_receipts.insert_new(
        accepted.selectExpr("email_id", "accepted_at AS flagged_at")
    )
    pending_sends = (
        outbox.transform(build_key_filter(unconfirmed, ["email_id"]))
        .join(unconfirmed, "email_id")
        .selectExpr(
            *("email_id", "recipient", "subject", "body", "payload_json"),
            *("coalesce(sends, 0) AS failed_sends", "last_status_code", "user_email"),
        )
    )
    with warehouse.editions("pending_sends").publishing() as version_dir:
        return materialize_to_path(pending_sends, version_dir)


def record_read_flags(
    warehouse: Warehouse, inbox: DataFrame, calls: DataFrame
) -> DataFrame:
    """Store a receipt for each fetched message that the service flagged, then publish and return all read states."""
    receipts = call_log.read_receipts(calls).join(
        inbox.select("email_id").distinct(), "email_id", "left_semi"
    )
    warehouse.read_receipts.insert_new(receipts)
    warehouse.read_states.replace(mark_read(inbox, warehouse.read_receipts.read()))
    return warehouse.read_states.read()


def publish_snapshot(
    warehouse: Warehouse, settings: Settings = Settings()
) -> DataFrame:
    """Publish statistics for all completed runs as one JSON record, and return them as a single row."""
    snapshot = checkpointed(triage_snapshot(warehouse.run_counts.read(), settings))
    record = snapshot.selectExpr(
        "struct(automated, forwarded) AS totals",
        "map_from_entries(query_breakdown) AS query_breakdown",
        "allowed_domains",
    )
    with warehouse.editions("triage_snapshot").publishing() as version_dir:
        record.write.json(version_dir)
    return snapshot


def _build_read_receipts(messages: DataFrame) -> DataFrame:
    return messages.select("email_id", F.current_timestamp().alias("flagged_at"))


def _filter_unprocessed(
    warehouse: Warehouse, messages: DataFrame, message_ids: DataFrame
) -> DataFrame:
    """Drop messages that have a read receipt or a pending send.

    ``message_ids`` must contain every ID in ``messages`` and should be cheap to compute.
    """
    unflagged = warehouse.read_receipts.unseen(messages, message_ids)
    return (
        warehouse.decisions.unseen(unflagged, message_ids)
        if warehouse.decisions.mark("awaiting_run")
        else unflagged
    )


def _process_routed_messages(
    warehouse: Warehouse, routed_messages: DataFrame, await_sends: bool = False
) -> DataFrame:
    run_no = warehouse.decisions.last_batch() + 1
    watermarks = {"awaiting_run": run_no} if await_sends else {}
    warehouse.decisions.append(
        routed_messages.withColumn("run_no", F.lit(run_no)), **watermarks
    )
    _finish_run(warehouse, is_restart=False)
    return warehouse.decisions.read_batches(after=run_no - 1).drop(BATCH)


def _finish_run(warehouse: Warehouse, is_restart: bool) -> None:
    """Write any missing outbox rows, receipts and counts for the latest run. Only that run's files are read."""
    run_no = warehouse.decisions.last_batch()
    receipts = warehouse.read_receipts

    def read_run_decisions() -> DataFrame:
        return warehouse.decisions.read_batches(after=run_no - 1)

    def write_receipts() -> None:
        if run_no not in (
            receipts.mark("run"),
            warehouse.decisions.mark("awaiting_run"),
        ):
            # Receipts for this run can only exist already after a restart, so skip deduplication otherwise.
            (receipts.insert_new if is_restart else receipts.append)(
                _build_read_receipts(read_run_decisions()), run=run_no
            )

    def write_run_counts() -> None:
        if warehouse.run_counts.mark("run") < run_no:
            counts = (
                read_run_decisions()
                .groupBy("run_no", "domain", "outcome")
                .agg(F.count("*").alias("email_count"))
            )
            warehouse.run_counts.append(counts, run=run_no)

    if run_no:
        run_concurrently(
            warehouse.spark,
            lambda: write_outbox(warehouse),
            write_receipts,
            write_run_counts,
        )
