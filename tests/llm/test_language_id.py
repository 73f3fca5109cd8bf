import random

import numpy as np
import pytest

from quaydesk.llm.language_id import (
    TrainingConfig,
    drop_low_confidence_languages,
    identify_languages,
    train_language_model,
)
from quaydesk.llm.subword_model import Example, calibrate
from tests.llm.corpora import (
    SYLLABLES,
    to_multiset,
    create_df,
    make_document_rows,
    generate_text,
)

TRAINING_CONFIG = TrainingConfig(max_examples=200, steps=1500)
UNCLASSIFIABLE_DOCUMENTS = [(None, None, "ee", None), (1, "1 2", "ff", None)]


def generate_labelled_documents(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 2, 1, 1], k=count)
    return [
        (doc_id, generate_text(rng, rng.randint(8, 80), lang), lang, None)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        create_df(
            spark, [*generate_labelled_documents(1, 600), *UNCLASSIFIABLE_DOCUMENTS]
        ),
        TRAINING_CONFIG,
    )


def test_unseen_texts_are_identified_and_accepted(spark, model):
    rows = generate_labelled_documents(2, 300)
    predictions = (
        identify_languages(create_df(spark, rows).drop("lang", "source"), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == tuple(SYLLABLES)
    assert (
        sum(
            row.lang_pred == lang and not row.rejected
            for row, (_, _, lang, _) in zip(predictions, rows)
        )
        >= 298
    )


def test_prediction_uses_full_text_and_rejects_unknown_script(spark, model):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 2000, 'aa')} {generate_text(rng, 50_000, 'bb')}",
        "这是一种没有学过的语言 它的文字也没有见过",
    ]
    mixed, unknown = (
        identify_languages(create_df(spark, make_document_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (mixed.lang_pred, mixed.rejected) == ("bb", False)
    assert unknown.rejected and unknown.lang_pred in model.languages


def test_only_texts_without_letters_are_undetermined_and_filter_drops_rejected_rows(
    docs, rows, model
):
    predictions = identify_languages(docs, model).collect()
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text, *_ in rows
    )
    assert all(
        0 <= row.score <= 1 and (row.rejected or row.lang_pred != "und")
        for row in predictions
    )
    accepted = drop_low_confidence_languages(docs, model)
    assert accepted.columns == docs.columns
    assert to_multiset(accepted.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in predictions if not row.rejected
    )


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    rows = [
        *generate_labelled_documents(1, 600)[::-1],
        *generate_labelled_documents(1, 600),
        *UNCLASSIFIABLE_DOCUMENTS,
    ]
    retrained = train_language_model(
        create_df(spark, rows).repartition(5), TRAINING_CONFIG
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_all_texts_are_undetermined_without_training_labels(spark):
    docs = create_df(spark, make_document_rows(["some words", None]))
    assert to_multiset(
        identify_languages(docs, train_language_model(docs))
    ) == to_multiset([(0, "und", 0, True), (1, "und", 0, True)])


def test_threshold_depends_on_error_cost_and_is_robust_to_label_noise():
    embeddings = np.array([[4.0, 0], [1.0, 0]])
    weights = np.eye(2)
    confident = [Example(0, np.array([0]), np.array([50.0]))] * 100
    ambiguous = [
        Example(label, np.array([1]), np.array([50.0])) for label in (0, 0, 1)
    ] * 20
    mislabelled = [Example(1, np.array([0, 1]), np.array([40.0, 10.0]))] * 5
    assert (
        calibrate(
            confident + ambiguous + mislabelled, embeddings, weights, error_cost=1
        ).threshold
        == 0.5
    )
    strict = calibrate(confident + ambiguous, embeddings, weights, error_cost=4)
    scores = strict.probabilities(embeddings, np.full(2, 50.0)).max(axis=1)
    assert (scores >= strict.threshold).tolist() == [True, False]
