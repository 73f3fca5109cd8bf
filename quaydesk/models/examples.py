"""Build labelled examples from stored LLM responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.metrics import percent
from quaydesk.functions.rules import clean_domain, clean_entity
from quaydesk.functions.text import entity_key


def label_examples(
    messages: DataFrame, answers: DataFrame, test_from: datetime
) -> DataFrame:
    """Add ``split``, ``domain_label`` and ``entity_label`` to messages.

    Messages with an LLM response are ``train`` before ``test_from`` and ``test`` from then on, so accuracy is
    measured on later mail; the rest are ``unlabelled``. ``entity_label`` is null if the ID is not in the body.
    """
    has_answer = F.col("answered").isNotNull()
    extracted_id = entity_key(clean_entity("entity_answer"))
    split = (
        F.when(~has_answer, "unlabelled")
        .when(F.col("fetched_at") < test_from, "train")
        .otherwise("test")
    )
    return messages.join(
        answers.withColumn("answered", F.lit(True)), "email_id", "left"
    ).select(
        "email_id",
        "body",
        split.alias("split"),
        F.when(has_answer, clean_domain("domain_answer")).alias("domain_label"),
        F.when(F.upper("body").contains(extracted_id), extracted_id).alias(
            "entity_label"
        ),
    )


def compute_test_accuracy(
    predictions: DataFrame, label_col: str, *keys: str
) -> DataFrame:
    """Compute test-split accuracy per ``keys``, comparing ``answer`` to ``label_col`` with null-safe equality."""
    return (
        predictions.filter("split = 'test'")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("test_emails"),
            F.expr(f"count_if(answer <=> {label_col}) AS correct"),
        )
        .withColumn("accuracy_pct", percent("correct", "test_emails"))
    )
