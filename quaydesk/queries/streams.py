"""Queries that backfill a stream by replaying an input table, stopping and restarting the stream during the replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk.operators.settings import SettingsLog
from quaydesk.queries.common import (
    read_inbox,
    read_live_sheet,
    read_pages,
    read_sheet,
    read_resolved_folders,
    create_seeded_warehouse,
)
from quaydesk.sources.inputs import read_input
from quaydesk.sources.warehouse import Warehouse
from quaydesk.streaming.alerts import start_send_alerts
from quaydesk.streaming.counts import start_inbox_volume, start_triage_counts
from quaydesk.streaming.ingest import start_ingest, start_response_times
from quaydesk.streaming.runner import replay
from quaydesk.streaming.triage import start_triage


def stream_ingest(spark: SparkSession, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Ingest the pages as a stream, keeping each run date in a single delivery, and return the message table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    resolved_folders = read_resolved_folders(spark, data_dir)
    replay(
        read_pages(spark, data_dir),
        F.unix_date("run_date"),
        deliveries,
        lambda stream: start_ingest(
            warehouse, stream, lambda: resolved_folders, with_metrics=False
        ),
    )
    return warehouse.scan_emails()


def stream_response_times(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Update response times incrementally as messages arrive in load order, and return the result.

    Response times match a full recompute. Sender and folder keep the values from the thread's initial insert.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    emails = read_input(spark, data_dir, "email_group")
    replay(
        emails,
        F.unix_date("loaded_on"),
        deliveries,
        lambda stream: start_response_times(warehouse, stream),
    )
    return warehouse.scan_responses()


def stream_triage(spark: SparkSession, data_dir: str, deliveries: int = 2) -> DataFrame:
    """Triage the email stream using the sheet and settings as of each fetch time, and return the decisions."""
    warehouse = Warehouse.scratch(spark, data_dir)
    sheet = read_live_sheet(spark, data_dir)
    settings = SettingsLog(read_input(spark, data_dir, "triage_settings"))
    replay(
        read_inbox(spark, data_dir),
        F.col("fetch_id"),
        deliveries,
        lambda stream: start_triage(warehouse, stream, lambda: sheet, lambda: settings),
    )
    return warehouse.decisions.read().select(
        "email_id", "domain", "row_pos", "outcome", "recipient"
    )


def stream_triage_counts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Maintain running counts of unread emails by domain and outcome, and return the final counts."""
    warehouse = Warehouse.scratch(spark, data_dir)
    replay(
        read_inbox(spark, data_dir),
        F.col("fetch_id"),
        deliveries,
        lambda stream: start_triage_counts(
            warehouse, stream, lambda: read_sheet(spark, data_dir)
        ),
    )
    return warehouse.triage_counts.read()


def stream_inbox_volume(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Maintain running counts of total and unread emails by mailbox and hour, and return the final counts.

    Each message is counted once, in the UTC hour it was received, regardless of how late it is fetched.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    inbox = read_inbox(spark, data_dir).drop("subject", "body")
    replay(
        inbox,
        F.col("fetch_id"),
        deliveries,
        lambda stream: start_inbox_volume(warehouse, stream),
    )
    return warehouse.inbox_volume.read()


def stream_unflagged_sends(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Stream the call log and return alerts for sends whose email is not marked as read within five minutes.

    A send whose five-minute window is still open at the end of the log does not trigger an alert.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    calls = read_input(spark, data_dir, "mail_calls")
    replay(
        calls,
        F.col("call_id"),
        deliveries,
        lambda stream: start_send_alerts(warehouse, stream),
    )
    return warehouse.send_alerts.read()
