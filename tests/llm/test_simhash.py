import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from quaydesk.llm.bk_trees import build_forest, search_forest
from quaydesk.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
    shard_members,
)
from tests.llm.corpora import (
    to_multiset,
    components,
    create_df,
    make_document_rows,
    generate_text,
    rank,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


@pytest.fixture(scope="module")
def expected(rows):
    hashes = [reference_fingerprint(row[1]) for row in rows]
    groups = components(
        len(rows), lambda a, b: hamming_distance(hashes[a], hashes[b]) <= 3
    )
    assert any(len({hashes[member] for member in group}) > 5 for group in groups)
    component_ids = [
        min((rows[member][0] for member in group), key=rank) for group in groups
    ]
    return [
        (row[0], fingerprint, component_id)
        for row, fingerprint, component_id in zip(rows, hashes, component_ids)
    ]


def test_duplicate_groups_match_pairwise_comparison(docs, expected):
    assert to_multiset(find_near_duplicates(docs, tree_nodes=4)) == to_multiset(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(docs, expected):
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = [
        (row.doc_id, reference_fingerprint(row.text), row.doc_id)
        for row in deduped_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        {row for row in expected if row[0] == row[2]}
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_dedup_shuffles_text_only_when_duplicates_exceed_broadcast_limit(
    scattered, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("quaydesk.llm.frames.MAX_BROADCAST_ROWS", broadcast_rows)
    text_a = generate_text(random.Random(1), 80)
    text_b = generate_text(random.Random(2), 80)
    deduped_df = drop_near_duplicates(
        create_df(
            scattered, make_document_rows([text_a, text_a.upper(), text_b, None, ""])
        )
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3]
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert ("Exchange hashpartitioning" in plan) == (broadcast_rows == 0)


def test_fingerprint_chains_stay_connected_when_trees_exceed_broadcast_limit(
    scattered, monkeypatch
):
    monkeypatch.setattr("quaydesk.llm.frames.MAX_BROADCAST_ROWS", 0)
    rng, hashes = random.Random(3), [0]
    for _ in range(300):
        hashes.append(
            hashes[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4])))
        )
    hashes = sorted({to_signed_int64(fingerprint) for fingerprint in hashes})
    edges = to_multiset(
        link_fingerprints(
            scattered.createDataFrame(zip(hashes), "node long"), radius=3, tree_nodes=3
        )
    )
    actual = components(
        len(hashes),
        lambda a, b: (hashes[a], hashes[b]) in edges or (hashes[b], hashes[a]) in edges,
    )
    reference = components(
        len(hashes), lambda a, b: hamming_distance(hashes[a], hashes[b]) <= 3
    )
    assert list(map(min, actual)) == list(map(min, reference))


def test_oversized_shard_is_split_recursively_and_preserves_components(spark):
    rng = random.Random(6)
    varying_bits = [bit for bit in range(30, 64) if bit % 5 in (1, 2, 3)]
    hashes = sorted(
        {
            to_signed_int64(sum(rng.getrandbits(1) << bit for bit in varying_bits))
            for _ in range(1500)
        }
    )
    nodes_df = spark.createDataFrame(zip(hashes), "node long")
    max_shard_sizes = [
        df.selectExpr("coalesce(max(count), 0)").first()[0]
        for df, _ in shard_members(nodes_df, 3, 4)
    ]
    assert len(max_shard_sizes) > 2
    assert max(max_shard_sizes) <= 32

    edges = to_multiset(link_fingerprints(nodes_df, radius=3, tree_nodes=4))
    actual = components(
        len(hashes),
        lambda a, b: (hashes[a], hashes[b]) in edges or (hashes[b], hashes[a]) in edges,
    )
    reference = components(
        len(hashes), lambda a, b: hamming_distance(hashes[a], hashes[b]) <= 3
    )
    assert 100 < len(set(map(min, reference))) < 1000
    assert list(map(min, actual)) == list(map(min, reference))


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.sets(st.integers(-200, 200), min_size=1), min_size=1, max_size=4),
    st.integers(0, 4),
)
def test_search_forest_returns_exactly_the_nodes_within_radius_in_probed_tree(
    trees, radius
):
    nodes = np.array([node for tree in trees for node in tree])
    offsets = np.cumsum([0, *map(len, trees)])
    probes = np.arange(-20, 20)
    batches = search_forest(
        nodes,
        offsets,
        *build_forest(nodes, offsets),
        probes,
        probes % len(trees),
        radius
    )
    pairs = [
        (probe, node) for probe in probes.tolist() for node in trees[probe % len(trees)]
    ]
    assert to_multiset(np.hstack(list(batches)).T.tolist()) == to_multiset(
        pair for pair in pairs if hamming_distance(*pair) <= radius
    )
