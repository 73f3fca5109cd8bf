"""Tests for the trained domain classifier and entity extractor, evaluated on held-out emails."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quaydesk.functions.rules import DOMAINS
from quaydesk.models.entity import EntityModel
from quaydesk.plans.learning import (
    DOMAIN_MODEL,
    load_trained_reader,
    train_domain_classifier,
)
from quaydesk.queries import common_sql, learning, triage_sql
from tests.building import create_df, read_table, write_tables
from tests.comparing import assert_results_equal, sorted_rows, run_sql

LABELS = f"""
    SELECT email_id,
           CASE WHEN a.email_id IS NULL THEN 'unlabelled'
                WHEN fetched_at < '2024-03-30' THEN 'train' ELSE 'test' END AS split,
           if(a.email_id IS NULL, NULL, {common_sql.clean_domain_answer()}) AS domain,
           if(contains(upper(content), upper({common_sql.clean_entity_answer()})),
              upper({common_sql.clean_entity_answer()}), NULL) AS entity,
           content
    FROM {common_sql.FETCHED_MESSAGES} LEFT JOIN model_answers a USING (email_id)
"""


def accuracy(pairs) -> float:
    return sum(label == predicted for label, predicted in pairs) / len(pairs)


@pytest.mark.parametrize(
    ("query", "prediction", "least"),
    [
        (learning.learn_domain_classifier, "predicted_domain", 0.88),
        (learning.learn_entity_extractor, "predicted_entity", 0.95),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, sample_dir, tmp_path, query, prediction, least
):
    predictions_df = query(spark, sample_dir)
    held_out_df = predictions_df.filter("split = 'test'")
    assert accuracy(sorted_rows(held_out_df, "label", prediction)) >= least

    wrong_labels = {"domain_answer": "Customs", "entity_answer": "e"}
    label_overrides = {
        email_id: wrong_labels for (email_id,) in sorted_rows(held_out_df, "email_id")
    }
    answers = [
        row | label_overrides.get(row["email_id"], {})
        for row in read_table(sample_dir, "model_answers")
    ]
    messages = read_table(sample_dir, "inbox_messages")
    mislabelled_dir = write_tables(
        tmp_path, {"inbox_messages": messages, "model_answers": answers}
    )
    assert_results_equal(
        query(spark, mislabelled_dir).drop("label"), predictions_df.drop("label")
    )


def test_classifier_predicts_domain_for_every_message(spark, data_dir):
    predictions_df = learning.learn_domain_classifier(spark, data_dir)
    labels = run_sql(LABELS, data_dir)
    assert sorted_rows(predictions_df, "email_id", "split", "label") == sorted_rows(
        labels, "email_id", "split", "domain"
    )
    content_by_id = dict(sorted_rows(labels, "email_id", "content"))
    prediction_by_content = {}
    for email_id, domain, confidence in sorted_rows(
        predictions_df, "email_id", "predicted_domain", "confidence"
    ):
        assert domain in DOMAINS and 0 <= confidence <= 1
        assert prediction_by_content.setdefault(
            content_by_id[email_id], (domain, confidence)
        ) == (domain, confidence)


def test_every_extracted_id_occurs_in_its_message(spark, data_dir):
    predictions_df = learning.learn_entity_extractor(spark, data_dir)
    labels = run_sql(LABELS, data_dir)
    assert sorted_rows(predictions_df, "email_id", "split", "label") == sorted_rows(
        labels, "email_id", "split", "entity"
    )
    content_by_id = dict(sorted_rows(labels, "email_id", "content"))
    for email_id, entity in sorted_rows(predictions_df, "email_id", "predicted_entity"):
        assert entity is None or entity and entity in content_by_id[email_id].upper()


def test_learned_triage_agreement_with_llm_meets_threshold(spark, sample_dir):
    expected = dict(
        sorted_rows(
            run_sql(triage_sql.TRIAGE_WITH_MODEL_ANSWERS, sample_dir),
            "email_id",
            "outcome",
        )
    )
    decisions_df = learning.triage_with_learned_models(spark, sample_dir)
    assert sorted_rows(decisions_df, "email_id") == sorted_rows(
        run_sql(triage_sql.TRIAGE_UNREAD_MAIL, sample_dir), "email_id"
    )
    held_out_rows = sorted_rows(
        decisions_df.filter("split = 'test'"), "email_id", "outcome"
    )
    assert (
        accuracy([(expected[email_id], outcome) for email_id, outcome in held_out_rows])
        >= 0.9
    )


def test_domains_without_training_examples_do_not_shift_label_indices(spark, warehouse):
    rows = [("pay the bill", "train", "Invoice"), ("good day", "train", "Other")] * 5
    rows.append(("the bill", "test", "Invoice"))
    examples_df = create_df(
        spark, "body string, split string, domain_label string", rows
    )
    train_domain_classifier(
        warehouse, examples_df.withColumn("email_id", F.monotonically_increasing_id())
    )
    [report_path] = Path(warehouse.editions(DOMAIN_MODEL).latest()).glob(
        "accuracy/*.json"
    )
    expected = {
        "domain_label": "Invoice",
        "test_emails": 1,
        "correct": 1,
        "accuracy_pct": 100,
    }
    assert json.loads(report_path.read_text()) == expected


def test_entity_context_features_ignore_extra_whitespace(spark):
    rows = [
        (f"m{n}", f"ticket ABC{n} container ABC{n + 1}", f"ABC{n + 1}")
        for n in range(100, 120)
    ]
    model = EntityModel.fit(
        create_df(spark, "email_id string, body string, entity_label string", rows)
    )
    body = "ticket ABC700 container ABC800".replace(" ", " " * 99)
    padded_df = create_df(spark, "email_id string, body string", [("p", body)])
    assert sorted_rows(model.predict(padded_df, F.col("body")), "answer") == [
        ("ABC800",)
    ]


def test_load_trained_reader_raises_without_trained_models(warehouse):
    with pytest.raises(FileNotFoundError):
        load_trained_reader(warehouse)
