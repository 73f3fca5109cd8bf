"""Routing logic that decides whether each message gets an automated reply or is forwarded to a person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.payloads import build_outgoing_payload, build_outgoing_subject
from quaydesk.operators.inbox import build_unread_queue
from quaydesk.operators.reading import (
    Reader,
    classify_messages,
    compose_replies,
    extract_entities,
    flag_allowed_domains,
    with_rule_predictions,
)
from quaydesk.operators.settings import Settings, SettingsLog
from quaydesk.operators.sheet import LiveSheet, Sheet
from quaydesk.session import checkpointed

FORWARD_REASONS = ("domain_not_allowed", "no_entity", "entity_not_found")

_ASSESSED = (
    *("email_id", "user_email", "from_email", "fetched_at", "received_at"),
    *("update_id", "forward_to", "domain", "is_allowed", "entity_id"),
)


def build_routing_queue(inbox: DataFrame) -> DataFrame:
    """Build the unread queue with precomputed rule predictions, so rule-based routing does not shuffle message bodies."""
    return build_unread_queue(with_rule_predictions(inbox))


def with_outcome(lookup_results: DataFrame) -> DataFrame:
    """Add ``reason`` and ``outcome`` based on ``is_allowed``, ``entity_id`` and the ``row_pos`` from the sheet lookup."""
    reason = """
        CASE WHEN NOT is_allowed THEN 'domain_not_allowed'
             WHEN entity_id IS NULL THEN 'no_entity'
             WHEN row_pos IS NULL THEN 'entity_not_found'
             ELSE 'matched' END
    """
    outcome = "if(reason = 'matched', 'automated', 'forwarded')"
    return lookup_results.withColumn("reason", F.expr(reason)).withColumn(
        "outcome", F.expr(outcome)
    )


def decide_routes(
    queue: DataFrame,
    sheet: Sheet | LiveSheet,
    settings: Settings | SettingsLog = Settings(),
    reader: Reader = Reader(),
) -> DataFrame:
    """Return each queued message's ``outcome``, ``reason``, ``recipient`` and any ``reply``, without its subject or body.

    A message gets a reply if its domain is allowed and its shipment is in the sheet; otherwise it is forwarded.
    The reader's predictions are checkpointed, so they are computed once even if the lookup reads them repeatedly.
    """
    flagged = flag_allowed_domains(classify_messages(settings.attach(queue), reader))
    predictions = checkpointed(extract_entities(flagged, reader).select(*_ASSESSED))
    lookup_results = sheet.lookup_entities(
        predictions, lambda rows: compose_replies(rows, reader)
    )
    recipient = F.expr("if(outcome = 'automated', from_email, forward_to)")
    return with_outcome(lookup_results).withColumn("recipient", recipient)


def route_messages(
    queue: DataFrame,
    sheet: Sheet | LiveSheet,
    settings: Settings | SettingsLog = Settings(),
    reader: Reader = Reader(),
) -> DataFrame:
    """Return the ``decide_routes`` result with the outgoing subject and body added.

    The message content is joined last, reusing the queue's partitioning.
    """
    is_automated = F.col("outcome") == "automated"
    content = queue.select("email_id", "subject", "body")
    return content.join(
        decide_routes(queue, sheet, settings, reader).hint("merge"), "email_id"
    ).withColumns(
        {
            "out_subject": build_outgoing_subject(is_automated, "subject"),
            "out_body": F.when(is_automated, F.col("reply")).otherwise(F.col("body")),
        }
    )


def build_outbox_messages(decisions: DataFrame) -> DataFrame:
    """Build one outbox row per routing decision, including the JSON payload used to send it."""
    outbox = decisions.selectExpr(
        "email_id",
        "user_email",
        "recipient",
        "out_subject AS subject",
        "out_body AS body",
        "run_no",
    )
    return outbox.withColumn(
        "payload_json",
        build_outgoing_payload(F.col("recipient"), F.col("subject"), F.col("body")),
    )
