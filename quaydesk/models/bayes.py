"""Naive Bayes classifier over sets of string features, shared by both text models.

Training takes a single pass regardless of data size, and counts and scores are independent of partitioning. Feature
hashing lets the model use every feature while staying small enough to broadcast. The model is a DataFrame with one
row per feature index (``slot``) seen in training, holding its log-likelihood per class.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.session import checkpointed

NUM_FEATURES = 2**20

# This feature is added to every row, so its counts give the class priors.
_PRIOR_FEATURE_INDEX = -1
# Log-likelihoods are stored as fixed-point multiples of this unit, so sums are independent of summation order.
_SCORE_UNIT = 1e-9


def strip_html_tags(text: Column) -> Column:
    """Replace each HTML tag with a newline."""
    return F.regexp_replace(text, "<[^<>]*+>", "\n")


def words(text: Column) -> Column:
    """Tokenize text into lowercase words, normalizing every number to ``0``."""
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text), r"\d+", "0"), F.lit(r"\p{L}+|0"), 0
    )


def fit(examples: DataFrame, classes: int) -> DataFrame:
    """Fit a model with Laplace smoothing to predict ``label``, an index below ``classes``, from string ``terms``."""
    class_counts = F.array(
        *(F.count_if(F.col("label") == label) + 1 for label in range(classes))
    ).alias("counts")
    counts = checkpointed(
        _hash_features(examples, ["label"]).groupBy("slot").agg(class_counts)
    )
    is_prior = F.col("slot") == _PRIOR_FEATURE_INDEX
    totals = (
        counts.filter(~is_prior)
        .agg(*(F.sum(F.col("counts")[label]) for label in range(classes)))
        .first()
    )
    likelihoods = [
        F.col("counts")[label] / F.when(is_prior, 1).otherwise(total)
        for label, total in enumerate(totals)
    ]
    scores = F.array(
        *((F.log(likelihood) / _SCORE_UNIT).cast("long") for likelihood in likelihoods)
    )
    return counts.select("slot", scores.alias("scores"))


def probabilities(
    model: DataFrame, df: DataFrame, keys: Sequence[str], classes: int
) -> DataFrame:
    """Score each row's ``terms`` and return its ``keys``, which must be unique, and per-class ``probabilities``."""
    scored = _hash_features(df, keys).join(F.broadcast(model), "slot", "left")
    log_scores = (
        F.coalesce(F.sum(F.col("scores")[label]), F.lit(0)) * _SCORE_UNIT
        for label in range(classes)
    )
    softmax = "transform(logs, own -> 1 / aggregate(logs, 0D, (sum, other) -> sum + exp(other - own)))"
    return (
        scored.groupBy(*keys)
        .agg(F.array(*log_scores).alias("logs"))
        .selectExpr(*keys, f"{softmax} AS probabilities")
    )


def _hash_features(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    hashed = f"transform(coalesce(terms, array()), term -> pmod(xxhash64(term), {NUM_FEATURES}))"
    return df.selectExpr(
        *passthrough_cols,
        f"explode_outer(array_append({hashed}, {_PRIOR_FEATURE_INDEX}L)) AS slot",
    )
