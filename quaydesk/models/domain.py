"""A domain classifier trained on stored LLM responses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.rules import DOMAINS
from quaydesk.models import bayes

# Each feature is a word plus its position bucket (zone). The first bucket holds this many words and each later
# one doubles in size, so a message's opening question can outweigh an aside or a quoted thread.
FIRST_ZONE_WORDS = 16


@dataclass(frozen=True)
class DomainModel:
    """Classifies a message body using all of its words and their positions."""

    scores: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "DomainModel":
        """Train a model to predict ``domain_label`` from ``body``."""
        label = F.array_position(F.lit(list(DOMAINS)), F.col("domain_label")) - 1
        return cls(
            bayes.fit(
                _with_terms(examples, F.col("body")).withColumn("label", label),
                len(DOMAINS),
            )
        )

    def predict(self, df: DataFrame, body: Column) -> DataFrame:
        """Add the predicted domain as ``answer`` and its probability as ``confidence``. Usable as a triage step."""
        confidence = F.array_max("probabilities")
        answer = F.element_at(
            F.lit(list(DOMAINS)),
            F.array_position("probabilities", confidence).cast("int"),
        )
        scored = bayes.probabilities(
            self.scores, _with_terms(df, body), ["email_id"], len(DOMAINS)
        )
        return df.join(
            scored.select(
                "email_id", answer.alias("answer"), confidence.alias("confidence")
            ),
            "email_id",
        )


def _with_terms(df: DataFrame, body: Column) -> DataFrame:
    def add_position_bucket(word: Column, position: Column) -> Column:
        return F.concat_ws("@", word, F.floor(F.log2(position / FIRST_ZONE_WORDS + 1)))

    return df.withColumn(
        "terms",
        F.array_distinct(
            F.transform(bayes.words(bayes.strip_html_tags(body)), add_position_bucket)
        ),
    )
