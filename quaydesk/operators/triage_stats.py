"""Triage statistics: actual outcomes, and outcomes simulated with the built-in rules.

Messages are reduced to their domain and shipment ID during the scan, and pre-aggregated by ID before the join with
the sheet. This avoids shuffling message bodies and reduces a frequently requested shipment to one row in the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.metrics import percent
from quaydesk.functions.rules import (
    DOMAINS,
    all_entities,
    clean_domain,
    clean_entity,
    first_entity,
    keyword_domain,
)
from quaydesk.functions.text import entity_key, normalize_address, trim_whitespace
from quaydesk.operators.inbox import deduplicate_fetches, build_unread_queue
from quaydesk.operators.reading import flag_allowed_domains
from quaydesk.operators.routing import FORWARD_REASONS, with_outcome
from quaydesk.operators.settings import Settings
from quaydesk.operators.sheet import LiveSheet, Sheet
from quaydesk.session import checkpointed


def with_rule_predictions(inbox: DataFrame) -> DataFrame:
    """Replace ``body`` with its rule-based ``domain`` and its uppercased shipment ID, ``entity_key``."""
    predictions = {
        "domain": keyword_domain(F.col("body")),
        "entity_key": entity_key(first_entity("body")),
    }
    return inbox.withColumns(predictions).drop("body")


def extract_entity_mentions(inbox: DataFrame) -> DataFrame:
    """Extract each message's first shipment ID, that ID's kind, and the number of distinct IDs mentioned."""
    mentions = inbox.select(
        "email_id", "fetch_id", all_entities("body").alias("found")
    ).selectExpr(
        "email_id",
        "fetch_id",
        "get(found, 0) AS entity_id",
        "size(array_distinct(transform(found, id -> upper(id)))) AS candidate_count",
    )
    return deduplicate_fetches(mentions).selectExpr(
        "email_id",
        "entity_id",
        "CASE contains(entity_id, ' ') WHEN true THEN 'vessel' WHEN false THEN 'container' END AS entity_kind",
        "candidate_count",
    )


def count_routes(
    messages: DataFrame,
    sheet: Sheet,
    settings: Settings = Settings(),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count messages by ``keys``, domain, outcome and reason. The messages must already have rule predictions."""
    entity_counts = (
        messages.groupBy(*keys, "domain", "entity_key")
        .count()
        .join(sheet.keys(), "entity_key", "left")
    )
    routed = with_outcome(
        flag_allowed_domains(settings.attach(entity_counts)).withColumnRenamed(
            "entity_key", "entity_id"
        )
    )
    return routed.groupBy(*keys, "domain", "outcome", "reason").agg(
        F.sum("count").alias("email_count")
    )


def automation_totals(counts: DataFrame) -> DataFrame:
    """Sum per-outcome counts into a single row of ``automated`` and ``forwarded`` totals."""
    return counts.selectExpr(
        _sum_emails_where("outcome = 'automated'", "automated"),
        _sum_emails_where("outcome = 'forwarded'", "forwarded"),
    )


def domain_breakdown(counts: DataFrame) -> DataFrame:
    """Sum message counts across all outcomes for each domain in ``counts``."""
    return counts.groupBy("domain").agg(F.sum("email_count").alias("email_count"))


def triage_snapshot(counts: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return a single row with the automation totals, the breakdown by domain and the allowed domains."""
    breakdown = domain_breakdown(counts).selectExpr(
        "sort_array(collect_list(struct(domain, email_count)))"
    )
    return automation_totals(counts).withColumns(
        {
            "query_breakdown": breakdown.scalar(),
            "allowed_domains": settings.columns()["allowed_domains"],
        }
    )


def automation_by_date_domain(routes: DataFrame) -> DataFrame:
    """Compute the automation rate and the count for each forwarding reason, by date and domain."""
    agg_exprs = [
        _sum_emails_where("true", "email_count"),
        _sum_emails_where("outcome = 'automated'", "automated"),
    ]
    agg_exprs += [
        _sum_emails_where(f"reason = '{reason}'", reason) for reason in FORWARD_REASONS
    ]
    counts = routes.groupBy("date", "domain").agg(*map(F.expr, agg_exprs))
    return counts.withColumn("automation_pct", percent("automated", "email_count"))


def automation_potential_by_domain(inbox: DataFrame, sheet: Sheet) -> DataFrame:
    """For each of the five domains, compute how much unread mail would be automated if the domain were allowed."""
    routes = count_routes(
        build_unread_queue(with_rule_predictions(inbox)),
        sheet,
        Settings(allowed_domains=DOMAINS),
    )
    all_domains = inbox.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(DOMAINS))).alias("domain")
    )
    agg_exprs = [
        _sum_emails_where("true", "email_count"),
        _sum_emails_where("reason != 'no_entity'", "with_entity"),
        _sum_emails_where("reason = 'matched'", "matched"),
    ]
    return (
        routes.unionByName(all_domains, allowMissingColumns=True)
        .groupBy("domain")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("automation_pct", percent("matched", "email_count"))
    )


def get_shipment_inquiries(
    inbox: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the queued messages that are in an allowed domain and mention a shipment ID."""
    queue = build_unread_queue(with_rule_predictions(inbox))
    return flag_allowed_domains(settings.attach(queue)).filter(
        "is_allowed AND entity_key IS NOT NULL"
    )


def get_requested_sheet_rows(inquiries: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the sheet rows matched by ``inquiries``, each with its ``email_count``."""
    inquiry_counts = inquiries.groupBy("entity_key").agg(
        F.count("*").alias("email_count")
    )
    return sheet.winners().join(inquiry_counts, "entity_key")


def missing_entities(inquiries: DataFrame, sheet: Sheet) -> DataFrame:
    """Return requested IDs missing from the sheet, with the first row, if any, that would match once trimmed."""
    inquiry_stats = inquiries.groupBy("entity_key").agg(
        F.count("*").alias("email_count"),
        F.count_distinct(normalize_address("from_email")).alias("sender_count"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    trimmed_keys = sheet.entities.groupBy(
        entity_key(trim_whitespace("id")).alias("entity_key")
    ).agg(
        F.min("row_pos").alias("padded_row_pos"),
        F.bool_or(trim_whitespace("id") == F.col("id")).alias("is_listed"),
    )
    return (
        inquiry_stats.join(trimmed_keys, "entity_key", "left")
        .filter("is_listed IS NOT TRUE")
        .drop("is_listed")
    )


def outdated_replies(inquiries: DataFrame, sheet: LiveSheet) -> DataFrame:
    """Return the inquiries that matched a sheet row when fetched but would get a different answer now.

    ``change`` is ``removed`` if the shipment is no longer in the sheet, otherwise ``new_status``.
    """
    messages = inquiries.selectExpr(
        "email_id", "from_email", "fetched_at", "entity_key AS entity_id"
    )
    matched = sheet.lookup_entities(checkpointed(messages)).filter(
        "row_pos IS NOT NULL"
    )
    original_statuses = checkpointed(
        matched.selectExpr(*messages.columns, "cells.status AS told_status")
    )
    change_sql = """
        CASE WHEN row_pos IS NULL THEN 'removed'
             WHEN NOT cells.status <=> told_status THEN 'new_status' END AS change
    """
    return (
        sheet.latest()
        .lookup_entities(original_statuses)
        .selectExpr(
            *original_statuses.columns, "cells.status AS current_status", change_sql
        )
        .filter("change IS NOT NULL")
    )


def rule_model_agreement(inbox: DataFrame, model_predictions: DataFrame) -> DataFrame:
    """Cross-tabulate rule and model domains, counting all messages and those where both extract the same ID."""
    same_entity = F.col("entity_key").eqNullSafe(
        entity_key(clean_entity("entity_answer"))
    )
    return (
        deduplicate_fetches(with_rule_predictions(inbox))
        .join(model_predictions, "email_id")
        .groupBy(
            F.col("domain").alias("rule_domain"),
            clean_domain("domain_answer").alias("model_domain"),
        )
        .agg(
            F.count("*").alias("email_count"),
            F.count_if(same_entity).alias("same_entity"),
        )
    )


def _sum_emails_where(condition: str, alias: str) -> str:
    return f"coalesce(sum(email_count) FILTER (WHERE {condition}), 0) AS {alias}"
