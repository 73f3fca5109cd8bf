"""Mix sources to target weights using hash-threshold sampling, which avoids sorting documents.

Each row gets a deterministic hash of its ID and text. A source's target is met by a number of full passes over the
source, plus one extra copy of the rows whose hash is below a threshold. Thresholds grow with the target, so mixes are
nested: the mix for a smaller budget is a subset of the mix for any larger one.

The thresholds are broadcast. If there are too many sources to broadcast, the join falls back to a salted shuffle join
that spreads skewed sources across tasks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.llm.frames import broadcast_or_salted_join, text_or_empty
from quaydesk.operators.ordering import number_rows
from quaydesk.session import stored

SAMPLE_HASH_BITS = 60
HISTOGRAM_BITS = 12

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a function that assigns weights by source name. The ``None`` key matches a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "place")
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_passes: float,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's copy count for a mix of ``budget`` times the corpus word count.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and ``copies`` for
    every row. The budget is allocated by weight. Each source is capped at ``max_passes`` times its size and deviates
    from its target by at most half of one document. Rows with a null source are grouped as a separate source. Null or
    blank text has size 0. Duplicate rows share a hash, so they count as one document of their combined size.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    plan = _with_copy_counts(
        doc_sizes, _compute_mix_thresholds(doc_sizes, weight_fn, budget, max_passes)
    )
    return plan.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float,
    max_passes: float,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row according to its copy count in ``plan_mix``, preserving all columns."""
    thresholds = _compute_mix_thresholds(
        _compute_doc_sizes(docs, seed), weight_fn, budget, max_passes
    )
    plan = _with_copy_counts(
        docs.select(F.struct("*").alias("row"), "source", _sample_hash(seed)),
        thresholds,
    )
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def allocate_budget(sources: DataFrame, budget: float, max_passes: float) -> DataFrame:
    """Add a ``target`` column from ``source_size`` and ``weight``, redistributing excess budget from capped sources."""
    cap = F.col("source_size") * float(max_passes)
    weight = F.greatest("weight", F.lit(0.0))
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def find_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, histogram_bits: int = HISTOGRAM_BITS
) -> DataFrame:
    """Add the number of full ``passes`` and the hash ``threshold`` for the final partial pass to each target.

    ``targets`` has the columns ``source``, ``source_size`` and ``target``. A source may have several targets, which
    share its histograms. Word counts in ``doc_sizes`` are summed by source and the leading bits of the ``draw`` hash.
    Only the bucket in which a target is reached is split further, until it contains a single hash value.
    """
    target_count = targets.count()
    targets = targets.selectExpr(
        "source", "source_size", "target", "bigint(round(target)) AS words"
    ).selectExpr(
        *("source", "source_size", "target"),
        "words div greatest(source_size, 1) AS passes",
        "words % greatest(source_size, 1) AS wanted",
    )
    bucket_window = Window.partitionBy("source", "outer").orderBy("bucket")
    rows = doc_sizes
    boundaries = targets.filter("wanted > 0").withColumn("outer", F.lit(0))
    shift = SAMPLE_HASH_BITS
    while True:
        parent_shift = shift
        shift = max(shift - histogram_bits, 0)
        histogram = (
            rows.groupBy("source", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn("outer", F.shiftright("low", parent_shift))
            .withColumn("before", F.sum("words").over(bucket_window) - F.col("words"))
        )
        boundaries = stored(
            _join_on_source(
                histogram, boundaries, target_count, "outer", spread_by="bucket"
            )
            .filter("before <= wanted AND wanted < before + words")
            .withColumns(
                {"wanted": F.expr("wanted - before"), "outer": F.col("bucket")}
            )
            .withColumn(
                "threshold",
                F.expr("if(low = high, low + int(2 * wanted >= words), NULL)"),
            )
            .select(*targets.columns, "outer", "threshold"),
            "boundaries",
        )
        if boundaries.filter("threshold IS NULL").isEmpty():
            full_pass_targets = targets.filter("wanted = 0").withColumn(
                "threshold", F.lit(0)
            )
            return (
                boundaries.drop("outer").unionByName(full_pass_targets).drop("wanted")
            )
        buckets = boundaries.select("source", "outer")
        bucketed_rows = rows.select(
            "source", "size", "draw", F.shiftright("draw", shift).alias("outer")
        )
        rows = stored(
            _join_on_source(
                bucketed_rows, buckets, target_count, "outer", how="left_semi"
            ),
            "boundary-rows",
        )


def _sample_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - SAMPLE_HASH_BITS
    ).alias("draw")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long")
    return stored(
        docs.select("doc_id", "source", word_count.alias("size"), _sample_hash(seed)),
        "sizes",
    )


def _compute_mix_thresholds(
    doc_sizes: DataFrame, weight_fn: WeightFunction, budget: float, max_passes: float
) -> DataFrame:
    sources = stored(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))),
        "sources",
    )
    return find_thresholds(doc_sizes, allocate_budget(sources, budget, max_passes))


def _with_copy_counts(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined = _join_on_source(df, thresholds, thresholds.count())
    return joined.withColumn("copies", F.expr("passes + int(draw < threshold)"))


def _join_on_source(
    df: DataFrame,
    table: DataFrame,
    table_row_count: int,
    *keys: str,
    spread_by: str = "draw",
    how: str = "inner"
) -> DataFrame:
    """Join on ``source`` and ``keys``, wrapping ``source`` in a struct to make its comparison null-safe."""
    left, right = (
        side.withColumn("source", F.struct("source")) for side in (df, table)
    )
    joined = broadcast_or_salted_join(
        left, right, table_row_count, ["source", *keys], [spread_by], how
    )
    return joined.withColumn("source", F.col("source.source"))
