"""Queries that run inference on messages with a trained or hosted model."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quaydesk.models.chat import BulkCaller
from quaydesk.models.examples import label_examples
from quaydesk.models.hosted import HostedModel
from quaydesk.operators.inbox import deduplicate_fetches, build_unread_queue
from quaydesk.plans.learning import (
    load_trained_reader,
    train_all_models,
    train_domain_classifier,
    train_entity_extractor,
)
from quaydesk.plans.triage import run_triage
from quaydesk.queries.common import read_inbox, read_sheet
from quaydesk.queries.text import compose_replies
from quaydesk.queries.triage import DECISION_COLUMNS
from quaydesk.session import checkpointed
from quaydesk.sources.inputs import read_input
from quaydesk.sources.warehouse import Warehouse

# Default train/test cutoff: messages fetched at or after this timestamp are held out of training.
TEST_FROM = datetime(2024, 3, 30, tzinfo=UTC)


def learn_domain_classifier(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train a domain classifier on stored LLM responses, and classify all messages without calling the LLM.

    Labeled messages fetched at or after ``test_from`` form the test split. Each row has its ``split``, its stored
    ``label`` and the prediction.
    """
    examples = _build_labeled_examples(
        deduplicate_fetches(read_inbox(spark, data_dir)), data_dir, test_from
    )
    predictions = train_domain_classifier(Warehouse.scratch(spark, data_dir), examples)
    return predictions.selectExpr(
        "email_id",
        "split",
        "domain_label AS label",
        "answer AS predicted_domain",
        "confidence",
    )


def learn_entity_extractor(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train an entity extractor on stored LLM responses, and extract the relevant shipment ID from each message.

    Labeled messages fetched at or after ``test_from`` form the test split. Labels and predictions are uppercased,
    and null when there is no ID.
    """
    examples = _build_labeled_examples(
        deduplicate_fetches(read_inbox(spark, data_dir)), data_dir, test_from
    )
    predictions = train_entity_extractor(Warehouse.scratch(spark, data_dir), examples)
    return predictions.selectExpr(
        "email_id", "split", "entity_label AS label", "answer AS predicted_entity"
    )


def triage_with_learned_models(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train both models on labeled messages from the unread queue, then use them to triage the whole queue."""
    warehouse = Warehouse.scratch(spark, data_dir)
    inbox = read_inbox(spark, data_dir)
    examples = _build_labeled_examples(build_unread_queue(inbox), data_dir, test_from)
    train_all_models(warehouse, examples)
    decisions = run_triage(
        warehouse,
        inbox,
        read_sheet(spark, data_dir),
        reader=load_trained_reader(warehouse),
    )
    return decisions.join(examples, "email_id").select(
        "email_id", "split", "domain", "entity_id", "row_pos", "outcome"
    )


def triage_with_hosted_model(
    spark: SparkSession, data_dir: str, name: str, ask: Callable[[str], str]
) -> DataFrame:
    """Triage all unread messages by calling ``ask``, such as a ``ChatEndpoint``, once per distinct prompt.

    Responses are persisted as they arrive to avoid paying for the same calls again after a restart.
    """
    warehouse = Warehouse.scratch(spark, data_dir)
    reader = HostedModel(warehouse, name, BulkCaller(ask)).reader()
    decisions = run_triage(
        warehouse,
        read_inbox(spark, data_dir),
        read_sheet(spark, data_dir),
        reader=reader,
    )
    return decisions.select(*DECISION_COLUMNS)


def generate_replies_with_model(
    spark: SparkSession, data_dir: str, name: str, ask: Callable[[str], str]
) -> DataFrame:
    """Call the model through ``ask`` to generate a reply for each sheet row referenced by an unread message."""
    model = HostedModel(Warehouse.scratch(spark, data_dir), name, BulkCaller(ask))
    return compose_replies(spark, data_dir, model.reader())


def _build_labeled_examples(
    messages: DataFrame, data_dir: str, test_from: datetime
) -> DataFrame:
    model_answers = read_input(messages.sparkSession, data_dir, "model_answers")
    return checkpointed(label_examples(messages, model_answers, test_from))
