"""Train the text models. Each published version contains a saved model and its test set accuracy."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.models.domain import DomainModel
from quaydesk.models.entity import EntityModel
from quaydesk.models.examples import compute_test_accuracy
from quaydesk.operators.reading import Reader
from quaydesk.session import checkpointed, run_concurrently, materialize_to_path
from quaydesk.sources.files import VersionedStore
from quaydesk.sources.warehouse import Warehouse

DOMAIN_MODEL = "domain_model"
ENTITY_MODEL = "entity_model"


def train_domain_classifier(
    warehouse: Warehouse, examples: DataFrame, scoring_df: DataFrame | None = None
) -> DataFrame:
    """Fit the domain classifier on the train split and publish it with its per-domain accuracy.

    Returns predictions for ``scoring_df``, which defaults to all examples and must include the test split.
    """
    return _train_and_publish(
        warehouse.editions(DOMAIN_MODEL),
        DomainModel,
        examples,
        scoring_df,
        "domain_label",
        "domain_label",
    )


def train_entity_extractor(
    warehouse: Warehouse, examples: DataFrame, scoring_df: DataFrame | None = None
) -> DataFrame:
    """Fit and publish the entity extractor. See ``train_domain_classifier`` for the arguments and return value."""
    return _train_and_publish(
        warehouse.editions(ENTITY_MODEL),
        EntityModel,
        examples,
        scoring_df,
        "entity_label",
    )


def train_all_models(warehouse: Warehouse, examples: DataFrame) -> None:
    """Train and publish both models, scoring only the test split needed to compute accuracy."""
    test_df = examples.filter("split = 'test'")
    run_concurrently(
        warehouse.spark,
        lambda: train_domain_classifier(warehouse, examples, test_df),
        lambda: train_entity_extractor(warehouse, examples, test_df),
    )


def load_trained_reader(warehouse: Warehouse) -> Reader:
    """Load the latest published classifier and extractor as a ``Reader`` for triage."""
    version_dirs = [
        warehouse.editions(name).latest() for name in (DOMAIN_MODEL, ENTITY_MODEL)
    ]
    if None in version_dirs:
        raise FileNotFoundError(
            f"{warehouse.root} has no trained classifier and extractor."
        )
    classifier, extractor = (
        warehouse.spark.read.parquet(f"{version_dir}/model")
        for version_dir in version_dirs
    )
    return Reader(DomainModel(classifier).predict, EntityModel(extractor).predict)


def _train_and_publish(
    store: VersionedStore,
    model_cls: type[DomainModel | EntityModel],
    examples: DataFrame,
    scoring_df: DataFrame | None,
    label_col: str,
    *group_cols: str,
) -> DataFrame:
    """Fit and publish a model, then return predictions from the reloaded copy so accuracy reflects what was saved."""
    scoring_df = examples if scoring_df is None else scoring_df
    with store.publishing() as version_dir:
        saved_model = model_cls(
            materialize_to_path(
                model_cls.fit(examples.filter("split = 'train'")).scores,
                f"{version_dir}/model",
            )
        )
        predictions = checkpointed(
            saved_model.predict(scoring_df, F.col("body")).drop("body")
        )
        accuracy = checkpointed(
            compute_test_accuracy(predictions, label_col, *group_cols)
        )
        accuracy.write.json(f"{version_dir}/accuracy")
    logging.getLogger(__name__).info(
        "Held-out accuracy of %s: %s", version_dir, accuracy.collect()
    )
    return predictions
