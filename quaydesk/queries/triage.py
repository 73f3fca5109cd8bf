"""Triage queries. Each run writes its decisions, outbox, read receipts and counts to a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from quaydesk.operators import calls, inbox, routing
from quaydesk.operators.reading import Reader
from quaydesk.operators.settings import Settings, SettingsLog
from quaydesk.plans import triage
from quaydesk.queries.common import read_inbox, read_pages, read_sheet
from quaydesk.queries.sample_reader import build_sample_reader
from quaydesk.session import checkpointed
from quaydesk.sources.inputs import read_input
from quaydesk.sources.warehouse import Warehouse

DECISION_COLUMNS = (
    "email_id",
    "domain",
    "entity_id",
    "row_pos",
    "outcome",
    "reason",
    "recipient",
    "out_subject",
    "out_body",
)


def triage_unread_mail(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Reply to or forward all unread messages using the built-in text rules.

    Returns one row per message with its ``outcome``, ``reason``, and outgoing recipient, subject and body.
    """
    return _run(Warehouse.scratch(spark, data_dir), data_dir, settings=settings).select(
        *DECISION_COLUMNS
    )


def route_messages(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Preview what triage would send for all unread messages, without persisting or flagging anything."""
    queue_df = routing.build_routing_queue(read_inbox(spark, data_dir))
    return routing.route_messages(
        queue_df, read_sheet(spark, data_dir), settings
    ).select("user_email", *DECISION_COLUMNS)


def triage_with_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run triage using stored language model answers. Messages without answers stay unread."""
    reader = Reader.from_answers(read_input(spark, data_dir, "model_answers"))
    return _run(Warehouse.scratch(spark, data_dir), data_dir, reader=reader).select(
        *DECISION_COLUMNS
    )


def triage_with_caller_functions(
    spark: SparkSession, data_dir: str, reader: Reader | None = None
) -> DataFrame:
    """Run triage with a custom classifier, extractor and reply writer, defaulting to ``build_sample_reader()``."""
    decisions_df = _run(
        Warehouse.scratch(spark, data_dir),
        data_dir,
        reader=reader or build_sample_reader(),
    )
    return decisions_df.select("email_id", "domain", "entity_id", "outcome", "out_body")


def triage_under_changing_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the route of each unread message using the settings as of its fetch time.

    ``update_id`` identifies those settings and is null before the first update.
    """
    settings = SettingsLog(read_input(spark, data_dir, "triage_settings"))
    queue_df = routing.build_routing_queue(read_inbox(spark, data_dir))
    routes_df = routing.decide_routes(queue_df, read_sheet(spark, data_dir), settings)
    return routes_df.select("email_id", "update_id", "domain", "outcome", "recipient")


def triage_capped_runs(
    spark: SparkSession, data_dir: str, max_messages: int = inbox.DEFAULT_MAX_MESSAGES
) -> DataFrame:
    """Run triage twice with a per-mailbox limit. The second run resumes from the first run's read receipts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    run_dfs = [_run(warehouse, data_dir, max_messages=max_messages) for _ in range(2)]
    first_run_df, second_run_df = (
        inbox.limit_unread(decisions_df, max_messages) for decisions_df in run_dfs
    )
    return first_run_df.unionByName(second_run_df).select(
        "email_id", "user_email", "run_no", "queue_pos", "outcome"
    )


def triage_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume interrupted triage from the call log so that every message is flagged and none is sent twice.

    Returns one row per unread message, with a ``next_step`` of ``done``, ``flag_only`` or ``send_and_flag``. Only
    ``send_and_flag`` rows have a recipient.
    """
    calls_df = read_input(spark, data_dir, "mail_calls")
    inbox_df = read_inbox(spark, data_dir)
    sheet_df = read_sheet(spark, data_dir)
    return triage.resume_from_call_log(
        Warehouse.scratch(spark, data_dir), inbox_df, calls_df, sheet_df
    )


def triage_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Run triage and publish operator statistics: totals, message counts per domain and the allowed domains."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _run(warehouse, data_dir, settings=settings)
    return triage.publish_snapshot(warehouse, settings)


def write_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run triage and return the outbox, with one send payload per decision."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _run(warehouse, data_dir)
    return warehouse.outbox.read().select(
        "email_id", "recipient", "subject", "body", "payload_json"
    )


def settle_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run triage and return the outbox rows to retry because the mail service has not accepted them.

    Only messages with an accepted send get a read receipt. ``failed_sends`` counts a row's attempts so far, and
    ``last_status_code`` is the status of the latest attempt.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    _run(warehouse, data_dir, await_sends=True)
    return triage.settle_outbox(
        warehouse, read_input(spark, data_dir, "mail_calls")
    ).drop("user_email")


def read_unread(
    spark: SparkSession, data_dir: str, max_messages: int = inbox.DEFAULT_MAX_MESSAGES
) -> DataFrame:
    """Return each mailbox's next triage batch: its latest unread Inbox messages from the exported pages.

    Only the latest export of each Inbox is read. Messages without a sender are quarantined first, so they do not
    count toward ``max_messages``.
    """
    inbox_df = inbox.build_inbox_from_pages(
        read_pages(spark, data_dir), read_input(spark, data_dir, "mail_folders")
    )
    unread_df = checkpointed(inbox.filter_unread(inbox_df))
    triage.quarantine_missing_senders(Warehouse.scratch(spark, data_dir), unread_df)
    return inbox.read_unread(unread_df, max_messages).select(
        "user_email",
        "email_id",
        "queue_pos",
        "from_email",
        "subject",
        "body",
        "content_type",
        "received_at",
    )


def mark_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accepted read flags into the fetched messages and return each message's current read state.

    ``was_read`` is the flag at the last fetch, and ``flagged_at`` is the time of the first accepted flag.
    """
    calls_df = read_input(spark, data_dir, "mail_calls")
    return triage.record_read_flags(
        Warehouse.scratch(spark, data_dir), read_inbox(spark, data_dir), calls_df
    )


def send_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that earlier runs sent twice, never flagged, flagged without a send, or never sent."""
    return calls.send_audit(read_input(spark, data_dir, "mail_calls"))


def _run(warehouse: Warehouse, data_dir: str, **options) -> DataFrame:
    spark = warehouse.spark
    return triage.run_triage(
        warehouse, read_inbox(spark, data_dir), read_sheet(spark, data_dir), **options
    )
