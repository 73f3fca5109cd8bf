from itertools import product

import numpy as np
import pytest

from quaydesk.llm import embedding_dedup
from quaydesk.llm.cap_filters import CapFilters, list_decode
from quaydesk.llm.embedding_dedup import find_similar_vectors
from tests.llm.corpora import to_multiset, components, create_df, rank


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to ``vector``, which must have unit norm."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def units(rng, count, dimensions):
    vectors = rng.standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_edge_case_vectors():
    rng = np.random.default_rng(5)
    centres = units(rng, 40, 32)
    vectors = [
        *centres,
        *(make_vector_at_cosine(rng, centres[0], 0.99) for _ in range(60)),
        *[centres[1]] * 20,
    ]
    vectors += [
        make_vector_at_cosine(rng, centres[2], 0.9801),
        make_vector_at_cosine(rng, centres[3], 0.9799),
        1e-200 * centres[4],
    ]
    vectors += [
        1e200 * centres[4],
        -centres[4],
        np.append(centres[4], 0),
        np.array([1.0, 0]),
        np.array([2, 0.1]),
    ]
    chain_tail = centres[5]
    for _ in range(12):
        vectors.append(chain_tail := make_vector_at_cosine(rng, chain_tail, 0.985))
    labelled = [(vector.tolist(), 1) for vector in vectors]
    labelled += [(centres[6].tolist(), label) for label in (2, None, None)]
    labelled += [
        (vector, 1)
        for vector in (None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf])
    ] * 2
    rows = [
        (int(vec_id), *row)
        for vec_id, row in zip(rng.permutation(len(labelled)), labelled)
    ]
    return [
        *rows,
        rows[7],
        (None, *rows[8][1:]),
        (None, None, None),
        (rows[9][0], *rows[10][1:]),
    ]


def brute_force(rows):
    def normalize(vector):
        vector = np.array(vector or [0], float)
        if np.isfinite(vector).all() and vector.any():
            vector = vector / abs(vector).max()
            return vector / np.linalg.norm(vector)
        return np.zeros(1)

    normalized = [normalize(row[1]) for row in rows]

    def is_similar(a, b):
        comparable = (
            rows[a][2] is not None
            and rows[a][2] == rows[b][2]
            and len(normalized[a]) == len(normalized[b])
        )
        return a != b and comparable and normalized[a] @ normalized[b] >= 0.98

    for i, component in enumerate(components(len(rows), is_similar)):
        min_id = min((rows[member][0] for member in component), key=rank)
        yield rows[i][0], sum(is_similar(i, j) for j in component), min_id, rows[i][
            0
        ] == min_id


def test_similar_pairs_are_counted_once_across_groups_and_tiles(spark):
    rows = generate_edge_case_vectors()
    vectors = create_df(spark, rows, "vec_id long, embedding array<double>, label int")
    assert to_multiset(find_similar_vectors(vectors, tile_vectors=16)) == to_multiset(
        brute_force(rows)
    )


def test_dense_core_pairs_are_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(8)
    [centre] = units(rng, 1, 32)
    cosines = [0.998] * 300 + [0.9951, 0.9949, 0.99, 0.982, 0.978] * 3
    scales = rng.choice([1e-200, 1, 7, 1e200], len(cosines))
    rows = [
        (n, (scales[n] * make_vector_at_cosine(rng, centre, cosine)).tolist(), 1)
        for n, cosine in enumerate(cosines)
    ]
    captured_pairs = []
    original_tile_pairs = embedding_dedup._tile_pairs

    def spy_tile_pairs(tiles):
        captured_pairs.append(original_tile_pairs(tiles))
        return captured_pairs[0]

    monkeypatch.setattr(embedding_dedup, "_tile_pairs", spy_tile_pairs)
    vectors = create_df(
        spark, [*rows, rows[0]], "vec_id long, embedding array<double>, label int"
    )
    assert to_multiset(find_similar_vectors(vectors, tile_vectors=16)) == to_multiset(
        brute_force([*rows, rows[0]])
    )
    pair_counts = captured_pairs[0].selectExpr(
        "circle", "size(members) * size(coalesce(others, members)) AS pairs"
    )
    assert max(
        pairs for _, pairs in pair_counts.groupBy("circle").sum("pairs").collect()
    ) < 30 * len(rows)


def test_list_decode_returns_filters_meeting_threshold_or_falls_back_to_nearest():
    scores = np.random.default_rng(1).standard_normal((30, 3, 6))
    expected = []
    for row, blocks in enumerate(scores):
        sums = np.array([sum(combination) for combination in product(*blocks)])
        expected += [
            (row, filter_id)
            for filter_id in np.flatnonzero(sums >= min(3.5, sums.max()))
        ]
    assert to_multiset(zip(*list_decode(scores, 3.5))) == to_multiset(expected)


@pytest.mark.parametrize("dimensions", [8, 64, 384])
def test_filters_have_high_recall_at_threshold_and_few_false_positives(dimensions):
    rng = np.random.default_rng(2)
    filters = CapFilters()
    vectors = units(rng, 1000, dimensions)
    neighbours = np.array(
        [make_vector_at_cosine(rng, vector, 0.98) for vector in vectors]
    )
    codebooks = filters.codebooks(dimensions)
    base, near, far = (
        set(zip(*filters.decode(batch, codebooks)))
        for batch in (vectors, neighbours, vectors[::-1])
    )
    assert len({row for row, _ in base & near}) >= 995
    assert len({row for row, _ in base & far}) <= 30
