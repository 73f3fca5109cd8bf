from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaydesk.llm.packing import assemble_sequences, pack_documents
from quaydesk.llm.patterns import (
    enumerate_patterns,
    fit_repeats,
    plan_packing,
    round_repeats,
)
from quaydesk.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import to_multiset

CAPACITY = 512


def test_packs_every_token_exactly_once_without_gaps(docs, rows):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            chunk = ids[start : start + CAPACITY]
            expected.append((doc_id, piece, start, len(chunk), chunk.tobytes()))
    packed_df = pack_documents(docs, path, CAPACITY)
    pieces = packed_df.orderBy("offset").collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(expected)

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        assert piece.offset + piece.length <= CAPACITY
        sequences[piece.sequence_id] += piece.ids
    assert len(sequences) <= 1.01 * sum(piece.length for piece in pieces) / CAPACITY + 1
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_packing_plan_matches_length_histogram(counts):
    packed_counts = Counter()
    for pattern, n_sequences in plan_packing(np.array([0, *counts])):
        assert n_sequences > 0
        assert (
            0
            < sum(length * n_pieces for length, n_pieces in pattern.items())
            <= len(counts)
        )
        packed_counts.update(
            {length: n_pieces * n_sequences for length, n_pieces in pattern.items()}
        )
    assert packed_counts == Counter(dict(enumerate(counts, 1)))


def test_fit_repeats_recovers_pattern_counts_from_histogram():
    patterns = np.array([[5, 3, 2], [5, 5, 0], [7, 3, 0], [10, 0, 0]])
    histogram = np.bincount(np.repeat(patterns, [40, 10, 25, 3], axis=0).ravel())
    histogram[0] = 0
    assert fit_repeats(patterns, histogram) == pytest.approx([40, 10, 25, 3], abs=0.1)


@pytest.mark.parametrize("pieces", [2_000, 2_000_000])
def test_lognormal_lengths_pack_efficiently_using_mostly_fitted_patterns(pieces):
    lengths = np.clip(
        np.random.default_rng(0).lognormal(6.5, 1, pieces).astype(int), 1, 4096
    )
    histogram = np.bincount(lengths, minlength=4097)
    assert (
        sum(n_sequences for _, n_sequences in plan_packing(histogram))
        <= 1.002 * lengths.sum() / 4096 + 1
    )
    patterns = enumerate_patterns(histogram, 5)
    _, residual = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    assert residual @ np.arange(4097) < 0.5 * lengths.sum()
