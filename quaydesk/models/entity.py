"""A shipment ID extractor trained on stored LLM responses."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.functions.text import entity_key
from quaydesk.models import bayes
from quaydesk.operators.keyed import first_per_key
from quaydesk.session import checkpointed

# Match any word followed by a number. Much broader than the built-in rule; the model filters out false positives.
_LATIN = "A-Za-zÀ-ÖØ-öø-ž"
CANDIDATE_PATTERN = rf"(?<![{_LATIN}\d])[{_LATIN}]{{2,}}+ ?\d++(?![{_LATIN}])"


@dataclass(frozen=True)
class EntityModel:
    """Scores each candidate ID in a body by word shape, letter prefix and context words, and selects the best."""

    scores: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "EntityModel":
        """Train a model to identify which candidate in ``body`` matches the upper-cased ``entity_label``."""
        candidates = _extract_candidates(examples, F.col("body"), "entity_label")
        return cls(
            bayes.fit(
                candidates.withColumn(
                    "label", F.expr("int(candidate <=> entity_label)")
                ),
                classes=2,
            )
        )

    def predict(self, df: DataFrame, body: Column) -> DataFrame:
        """Add the upper-cased ID as ``answer``, or null if no candidate scores above 0.5. Usable as a triage step."""
        df = checkpointed(df)
        candidates = _extract_candidates(df, body, "email_id")
        scored = bayes.probabilities(
            self.scores, candidates, ["email_id", "place", "candidate"], classes=2
        )
        top_candidates = first_per_key(
            scored.withColumn("score", F.col("probabilities")[1]),
            ["email_id"],
            [F.desc("score"), "place"],
        )
        return df.join(
            top_candidates.selectExpr(
                "email_id", "if(score > 0.5, candidate, NULL) AS answer"
            ),
            "email_id",
            "left",
        )


def _extract_candidates(df: DataFrame, body: Column, passthrough_col: str) -> DataFrame:
    """Return one row per candidate in the full body, with its match index (``place``) and features (``terms``)."""
    text = bayes.strip_html_tags(body)
    matches = df.select(
        passthrough_col,
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0).alias("found"),
        F.transform(F.split(text, CANDIDATE_PATTERN), bayes.words).alias("gaps"),
    ).selectExpr(
        passthrough_col,
        """inline(transform(found, (written, place) -> struct(
            written, place, slice(reverse(gaps[place]), 1, 2), slice(gaps[place + 1], 1, 1)
        ))) AS (written, place, before, after)""",
    )
    shape = F.col("written")
    for pattern, symbol in ((r"\p{Lu}", "A"), (r"\p{Ll}", "a"), (r"\d", "9")):
        shape = F.regexp_replace(shape, pattern, symbol)
    features = {
        "shape": shape,
        "length": F.upper(shape),
        "letters": F.slice(bayes.words(F.col("written")), 1, 1),
        "word before": F.slice("before", 1, 1),
        "words before": F.col("before"),
        "word after": F.col("after"),
    }
    terms = F.array(
        *(F.concat_ws(":", F.lit(name), value) for name, value in features.items())
    )
    return matches.select(
        passthrough_col,
        entity_key("written").alias("candidate"),
        "place",
        terms.alias("terms"),
    )
