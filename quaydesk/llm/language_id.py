"""Document-level language identification with rejection of low-confidence predictions.

The model is trained on a bounded sample of labelled rows, and its size is independent of the corpus size. It is
broadcast, so texts are scored without a shuffle.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaydesk.llm import subword_model
from quaydesk.llm.arrays import iter_slices
from quaydesk.llm.subword_model import Calibration, Example
from quaydesk.operators.keyed import first_per_key, top_n_per_key

UNDETERMINED = "und"
_CALIBRATION_INTERVAL = 5
_CUTOFFS_SCHEMA = "map<string, double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language classifier.

    ``max_examples`` caps the number of labelled rows used and is split evenly across languages. One in five examples
    is held out to calibrate the scores and the rejection threshold. ``error_cost`` is the number of correct
    predictions that may be rejected to filter out one incorrect prediction.
    """

    max_examples: int = 2000
    steps: int = 5000
    rate: float = 0.05
    error_cost: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, subword embeddings, softmax weights and calibration."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    calibration: Calibration


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no language label or no letters.

    Sampling is based on a hash of the text, so it is unaffected by row order or duplicates. If there are no training
    examples, the model labels every text as undetermined.
    """
    sample = (
        _sample_training_examples(docs, config)
        .toArrow()
        .sort_by([("lang", "ascending"), ("draw", "ascending")])
    )
    languages = sample["lang"].unique().to_pylist()
    examples = [
        Example(
            languages.index(lang.as_py()),
            buckets.values.to_numpy(),
            counts.values.to_numpy(),
        )
        for lang, buckets, counts in zip(
            sample["lang"], sample["buckets"], sample["counts"]
        )
    ]
    train_set, calibration_set = [], []
    for label in range(len(languages)):
        for position, example in enumerate(
            (example for example in examples if example.label == label), 1
        ):
            (train_set if position % _CALIBRATION_INTERVAL else calibration_set).append(
                example
            )
    embeddings, weights = subword_model.fit(
        train_set, len(languages), config.steps, config.rate, config.seed
    )
    calibration = subword_model.calibrate(
        calibration_set, embeddings, weights, config.error_cost
    )
    return LanguageModel(tuple(languages), embeddings, weights, calibration)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely ``lang_pred``, its probability ``score`` and ``rejected`` for every row.

    Null texts and texts without letters are labelled ``und`` with score 0. They are rejected, as is any text scoring
    below the calibrated threshold. Ties are broken by language name. Predictions use only the ``text`` column.
    """
    return docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("found")
    ).select("doc_id", "found.*")


def drop_low_confidence_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with all their columns."""
    return docs.filter(~_predict_language(docs.sparkSession, model)["rejected"])


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sanitize_text() -> Column:
    return F.when(_has_letter(), F.make_valid_utf8("text"))


def _sample_training_examples(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return subword features for a sample of distinct texts, stratified by language.

    Each language's quota is filled by the texts with the lowest ``draw``, a hash scaled to between 0 and 1.
    """
    sample_key = F.xxhash64(F.lit(config.seed), "text") / 2.0**64 + 0.5
    labelled = docs.filter(F.isnotnull("lang") & _has_letter()).select(
        "lang", "text", sample_key.alias("draw")
    )
    lang_counts = (
        labelled.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(config.max_examples + 1)
    )
    if len(lang_counts) > config.max_examples:
        raise ValueError("There are more languages than max_examples.")
    quota = config.max_examples // max(len(lang_counts), 1)
    # Sample keys are uniform, so the scan can filter each language down to a modest margin above its quota.
    cutoffs = F.from_json(
        F.lit(
            json.dumps(
                {lang: (1.5 * quota + 20) / count for lang, count in lang_counts}
            )
        ),
        _CUTOFFS_SCHEMA,
    )
    deduplicated = first_per_key(
        labelled.filter(F.col("draw") <= cutoffs[F.col("lang")]),
        ["lang", "draw"],
        ["text"],
    )
    examples = deduplicated.select(
        "lang", "draw", _extract_features(_sanitize_text()).alias("features")
    )
    return top_n_per_key(examples, ["lang"], ["draw"], quota, "place").select(
        "lang", "draw", "features.*"
    )


def _extract_features(text: Column) -> Column:
    @F.arrow_udf("buckets array<int>, counts array<float>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = [
            subword_model.count_subwords(texts.slice(row, 1))
            for row in range(len(texts))
        ]
        buckets = pa.array(
            [buckets.astype(np.int32) for buckets, _ in features], pa.list_(pa.int32())
        )
        counts = pa.array(
            [counts.astype(np.float32) for _, counts in features],
            pa.list_(pa.float32()),
        )
        return pa.StructArray.from_arrays([buckets, counts], ["buckets", "counts"])

    return featurize(text)


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.expr(
            f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D, 'rejected', true)"
        )
    # Averaging is linear, so with few languages it is cheaper to apply the softmax weights first.
    if len(model.languages) < subword_model.DIMENSIONS:
        lookup_table, weights = model.embeddings @ model.weights, np.eye(
            len(model.languages)
        )
    else:
        lookup_table, weights = model.embeddings, model.weights
    lookup_table = spark.sparkContext.broadcast(np.ascontiguousarray(lookup_table.T))
    labels = [*model.languages, UNDETERMINED]
    calibration = model.calibration

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        means, subword_counts = zip(
            *(
                subword_model.average_embeddings(chunk, lookup_table.value)
                for chunk in iter_slices(texts)
            )
        )
        probabilities = calibration.probabilities(
            np.vstack(means) @ weights, np.concatenate(subword_counts)
        )
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        languages = pa.array(labels).take(
            np.where(is_valid, probabilities.argmax(axis=1), len(labels) - 1)
        )
        scores = np.where(is_valid, probabilities.max(axis=1), 0)
        columns = [languages, scores, scores < calibration.threshold]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])

    return predict(_sanitize_text())
