import random
from collections import Counter

import pytest

from quaydesk.llm.mixing import (
    find_thresholds,
    mix_documents,
    named_weights,
    plan_mix,
    cyclic_weights,
    allocate_budget,
)
from tests.llm.corpora import to_multiset

WEIGHTING = cyclic_weights([5, 2, 1])


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name in weights
            if weights[name] * budget_per_weight > 2 * sizes[name]
        }
        targets |= capped or {
            name: weight * budget_per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


@pytest.fixture(scope="module")
def planned(docs):
    return plan_mix(docs, WEIGHTING, 1.5, 2).collect()


def test_sampled_size_per_source_is_within_half_a_document_of_target(planned, rows):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, _, source in rows
    ]
    assert to_multiset(row[:3] for row in planned) == to_multiset(doc_sizes)
    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    for source, target in reference_targets(sizes).items():
        group = [row for row in planned if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row.size * row.copies for row in group) - target)
            <= max(row.size for row in group) / 2 + 1
        )
        assert {row.copies for row in group} <= {0, 1, 2}


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(docs, planned):
    mixed_df = mix_documents(docs.repartition(5), WEIGHTING, 1.5, 2)
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df.select("doc_id", "source")) == to_multiset(
        row[:2] for row in planned for _ in range(row.copies)
    )


def test_skewed_source_is_spread_across_partitions_when_broadcast_limit_is_exceeded(
    scattered, docs, planned, monkeypatch
):
    monkeypatch.setattr("quaydesk.llm.frames.MAX_BROADCAST_ROWS", 0)
    results = (
        plan_mix(docs, WEIGHTING, 1.5, 2)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert to_multiset(row[:-1] for row in results) == to_multiset(planned)
    for source in ("web", None):
        assert len({row.task for row in results if row.source == source}) > 2


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(spark):
    sources_df = spark.createDataFrame(
        [("a", 10), ("b", 30), (None, 100), ("d", 0), ("e", 20)],
        ["source", "source_size"],
    )
    weighted_df = named_weights({"a": 5, "b": 2, None: 1, "d": 9})(sources_df)
    assert {
        row.source: row.target for row in allocate_budget(weighted_df, 1, 2).collect()
    } == {
        "a": 20,
        "b": 60,
        None: 80,
        "d": 0,
        "e": 0,
    }


def test_thresholds_match_full_sort_and_increase_with_target(spark):
    rng = random.Random(4)
    draws = sorted(rng.getrandbits(rng.choice([60, 45])) for _ in range(200))
    sizes_df = spark.createDataFrame(
        [("web", 10, draw) for draw in draws], "source string, size long, draw long"
    )
    targets = [
        ("web", 2000, target) for target in (0.0, 333.0, 337.0, 1500.0, 2000.0, 2333.0)
    ]
    result_df = find_thresholds(
        sizes_df, spark.createDataFrame(targets, ["source", "source_size", "target"])
    )
    actual = [
        (row.passes, sum(draw < row.threshold for draw in draws))
        for row in result_df.orderBy("target").collect()
    ]
    assert actual == [(0, 0), (0, 33), (0, 34), (0, 150), (1, 0), (1, 33)]
