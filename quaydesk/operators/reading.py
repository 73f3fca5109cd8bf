"""The three text-processing steps of triage: message classification, shipment ID extraction and reply generation.

A *step* takes a DataFrame and an input column, and returns the DataFrame with an ``answer`` column. It must not
run inference on null inputs. A step may omit a message that it cannot process yet, which then stays unread.
Outputs are normalized in this module, so steps may return raw text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.rules import (
    clean_domain,
    clean_entity,
    first_entity,
    keyword_domain,
    render_template_reply,
)
from quaydesk.functions.text import trim_whitespace

Step = Callable[[DataFrame, Column], DataFrame]

_RULES = {"_rule_domain": keyword_domain, "_rule_entity": first_entity}


def make_expression_step(expr_fn: Callable[[Column], Column]) -> Step:
    """Create a step that computes ``answer`` with a column expression."""
    return lambda rows, input_col: rows.withColumn("answer", expr_fn(input_col))


def with_rule_predictions(messages: DataFrame) -> DataFrame:
    """Precompute the built-in rules' predictions, so the message body need not be shuffled to evaluate them later."""
    return messages.withColumns(
        {name: rule(F.col("body")) for name, rule in _RULES.items()}
    )


def make_rule_step(name: str) -> Step:
    """Create a step that applies a built-in rule, reusing its precomputed prediction column if present."""
    return lambda rows, body: rows.withColumn(
        "answer", F.col(name) if name in rows.columns else _RULES[name](body)
    )


def make_batch_step(
    predict_fn: Callable[[pd.Series | pd.DataFrame], Sequence[str | None]],
) -> Step:
    """Create a step that calls ``predict_fn`` on the executors, one Arrow batch at a time.

    A classifier or extractor receives a Series of bodies, and a writer a DataFrame of sheet cells. The function
    must return one output per input, in order. Only the input column leaves the JVM.
    """

    @F.pandas_udf("string")
    def predict_batch(inputs: pd.Series) -> pd.Series:
        non_null_inputs = inputs.dropna(how="all")
        predictions = (
            list(predict_fn(non_null_inputs.reset_index(drop=True)))
            if len(non_null_inputs)
            else []
        )
        return pd.Series(
            predictions, index=non_null_inputs.index, dtype="string"
        ).reindex(inputs.index)

    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and evaluate it twice.
    return make_expression_step(predict_batch.asNondeterministic())


def make_lookup_step(answers: DataFrame, answer_col: str) -> Step:
    """Create a step that looks up each message's answer in a table keyed by ``email_id``."""
    return lambda rows, _input_col: rows.join(
        answers.select("email_id", F.col(answer_col).alias("answer")), "email_id"
    )


def template_step(rows: DataFrame, cells: Column) -> DataFrame:
    """Generate replies from the built-in template. This is the default writer step."""
    return rows.withColumn("answer", _render_template(rows, cells))


@dataclass(frozen=True)
class Reader:
    """The text-processing steps for a triage run. Each defaults to its built-in implementation."""

    classifier: Step = make_rule_step("_rule_domain")
    extractor: Step = make_rule_step("_rule_entity")
    writer: Step = template_step

    @classmethod
    def from_answers(cls, answers: DataFrame) -> "Reader":
        """Create a reader from a language model's stored ``domain_answer`` and ``entity_answer``."""
        return cls(
            make_lookup_step(answers, "domain_answer"),
            make_lookup_step(answers, "entity_answer"),
        )


def classify_messages(messages: DataFrame, reader: Reader = Reader()) -> DataFrame:
    """Add ``domain`` by classifying each message on its body only."""
    return (
        reader.classifier(messages, F.col("body"))
        .withColumn("domain", clean_domain("answer"))
        .drop("answer")
    )


def flag_allowed_domains(classified: DataFrame) -> DataFrame:
    """Add ``is_allowed``: whether the domain exactly matches one of the message's ``allowed_domains``."""
    return classified.withColumn(
        "is_allowed", F.expr("array_contains(allowed_domains, domain) IS TRUE")
    )


def extract_entities(flagged: DataFrame, reader: Reader = Reader()) -> DataFrame:
    """Add ``entity_id``. Only the bodies of allowed messages are passed to the extractor."""
    is_allowed = F.col("is_allowed")
    extracted = reader.extractor(flagged, F.when(is_allowed, F.col("body")))
    return extracted.withColumn(
        "entity_id", F.when(is_allowed, clean_entity("answer"))
    ).drop("answer")


def compose_replies(rows: DataFrame, reader: Reader = Reader()) -> DataFrame:
    """Add ``reply`` to sheet rows using only their ``cells``. Fall back to the template if the writer's output is blank."""
    cells = F.col("cells")
    reply = F.coalesce(
        F.nullif(trim_whitespace("answer"), F.lit("")), _render_template(rows, cells)
    )
    return reader.writer(rows, cells).withColumn("reply", reply).drop("answer")


def _render_template(rows: DataFrame, cells: Column) -> Column:
    return render_template_reply(cells, rows.select(cells).schema[0].dataType.names)
