"""Read-only queries that apply the built-in text rules to fetched emails."""

from pyspark.sql import DataFrame, SparkSession

from quaydesk.functions.times import utc_date
from quaydesk.operators import cases, reading, sketches, triage_stats
from quaydesk.operators.inbox import deduplicate_fetches, build_unread_queue
from quaydesk.operators.settings import Settings
from quaydesk.queries.common import read_inbox, read_sheet
from quaydesk.sources.inputs import read_input


def classify_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message by support domain and flag whether that domain allows automated replies.

    Both read and unread messages are included. Each is classified once, using the body from its first fetch.
    """
    messages = deduplicate_fetches(
        triage_stats.with_rule_predictions(read_inbox(spark, data_dir))
    )
    return reading.flag_allowed_domains(Settings().attach(messages)).select(
        "email_id", "domain", "is_allowed"
    )


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first container or vessel ID from each message and count the distinct IDs it mentions."""
    return triage_stats.extract_entity_mentions(read_inbox(spark, data_dir))


def compose_replies(
    spark: SparkSession, data_dir: str, reader: reading.Reader = reading.Reader()
) -> DataFrame:
    """Compose one reply per sheet row requested by unread emails, shared by all emails that request that row."""
    inquiries = triage_stats.get_shipment_inquiries(read_inbox(spark, data_dir))
    requested_rows = triage_stats.get_requested_sheet_rows(
        inquiries, read_sheet(spark, data_dir)
    )
    return reading.compose_replies(requested_rows, reader).select(
        "row_pos", "cells.id", "email_count", "reply"
    )


def automation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unread emails that triage would answer automatically and those it would forward."""
    return triage_stats.automation_totals(_load_route_counts(spark, data_dir))


def domain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unread emails by domain."""
    return triage_stats.domain_breakdown(_load_route_counts(spark, data_dir))


def automation_by_date_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the automation rate by fetch date and domain, with a count for each forwarding reason."""
    return triage_stats.automation_by_date_domain(
        _load_route_counts(spark, data_dir, "date")
    )


def automation_potential_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unread emails in each domain that would be answered automatically if the domain were allowed."""
    return triage_stats.automation_potential_by_domain(
        read_inbox(spark, data_dir), read_sheet(spark, data_dir)
    )


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule and language model predictions to find where the rules could replace paid model calls.

    Returns one row per (rule domain, model domain) pair, with the message count and the number of messages for which
    both extract the same ID or neither extracts one.
    """
    return triage_stats.rule_model_agreement(
        read_inbox(spark, data_dir), read_input(spark, data_dir, "model_answers")
    )


def approx_frequent_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent shipment IDs without counting every ID.

    Only the first ID in each message counts. Among messages with an ID, every ID with a frequency of at least 0.1%
    is returned, and none below 0.05%.
    """
    return sketches.approx_frequent_entities(
        deduplicate_fetches(
            triage_stats.with_rule_predictions(read_inbox(spark, data_dir))
        )
    )


def link_threads_into_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails that share a thread or shipment into support cases.

    Links are transitive, so a case may span many threads. Each case is identified by its minimum message ID.
    """
    return cases.link_threads_into_cases(
        read_inbox(spark, data_dir), read_sheet(spark, data_dir)
    )


def _load_route_counts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    queue = build_unread_queue(
        triage_stats.with_rule_predictions(read_inbox(spark, data_dir))
    )
    queue_with_date = queue.withColumn("date", utc_date("fetched_at"))
    return triage_stats.count_routes(
        queue_with_date, read_sheet(spark, data_dir), keys=keys
    )
