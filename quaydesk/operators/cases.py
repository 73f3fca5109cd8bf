"""Support cases: messages linked, directly or transitively, by a shared thread or a shipment in the sheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.rules import all_entities
from quaydesk.functions.text import entity_key
from quaydesk.operators.components import connected_components
from quaydesk.operators.inbox import deduplicate_fetches
from quaydesk.operators.keyed import salted_join
from quaydesk.operators.sheet import Sheet
from quaydesk.session import checkpointed


def link_threads_into_cases(inbox: DataFrame, sheet: Sheet) -> DataFrame:
    """Return each message with its ``case_id`` (the minimum message ID in the case) and the case's message count.

    Edges connect threads to the shipments they mention, never messages to each other, so the graph has at most
    one edge per mention. A message without a thread ID is treated as its own thread.
    """
    mentions = inbox.select(
        "email_id",
        "fetch_id",
        F.expr("coalesce('thread ' || thread_id, 'message ' || email_id) AS node"),
        F.array_distinct(
            F.transform(all_entities("body"), lambda entity: entity_key(entity))
        ).alias("named"),
    )
    messages = checkpointed(deduplicate_fetches(mentions))

    entities = messages.selectExpr("node", "explode(named) AS entity_key")
    matched_entities = salted_join(
        entities.distinct(),
        sheet.keys(),
        ["entity_key"],
        ["node"],
        "left_semi",
        profile=entities,
    )
    components = connected_components(
        matched_entities.selectExpr("node AS a", "'shipment ' || entity_key AS b")
    )

    threads = checkpointed(
        messages.groupBy("node")
        .agg(F.min("email_id").alias("least_id"), F.count("*").alias("emails"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    cases = threads.groupBy("component").agg(
        F.min("least_id").alias("case_id"), F.sum("emails").alias("case_emails")
    )
    thread_cases = salted_join(threads, cases, ["component"], ["node"], "inner")
    return salted_join(messages, thread_cases, ["node"], ["email_id"], "inner").select(
        "email_id", "case_id", "case_emails"
    )
