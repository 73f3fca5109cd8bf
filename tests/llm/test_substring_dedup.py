from collections import defaultdict
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaydesk.llm.anchors import find_anchor_segments
from quaydesk.llm.arrays import byte_view
from quaydesk.llm.bwt import NO_OWNER, find_min_owners, merge_transforms, sort_rotations
from quaydesk.llm.substring_dedup import dedup_substrings
from tests.llm.corpora import to_multiset, create_df, make_document_rows, rank

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 9, b"banana"]), max_size=25
).map(b"".join)


def brute_force(rows, width=50):
    first_doc_by_window = {}
    for doc_id, text, *_ in sorted(rows, key=lambda row: rank(row[0])):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + width], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + width] = True
        spans = [
            list(span)
            for is_duplicate, span in groupby(range(len(data)), duplicate_mask.item)
            if is_duplicate
        ]
        retained = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), retained


def collect_results(df):
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"block_bytes": 30_000, "home_bytes": 9_000}],
    ids=["whole", "split homes"],
)
def test_removed_spans_match_brute_force(docs, rows, sizes):
    assert collect_results(dedup_substrings(docs, **sizes)) == to_multiset(
        brute_force(rows)
    )


def test_match_requires_full_window_in_single_earlier_document(spark):
    chars = "".join(map(chr, range(33, 127)))
    too_short = chars[40:89]
    rows = make_document_rows(
        [
            chars[:40],
            chars[40:],
            chars[:80],
            f"é{too_short}",
            f"©{too_short}",
            chars[44:],
        ]
    )
    actual = collect_results(dedup_substrings(create_df(spark, rows)))
    assert actual == to_multiset(brute_force(rows))
    assert {doc_id: retained for doc_id, _, spans, retained in actual if spans} == {
        4: b"\xc2",
        5: b"",
    }


@settings(deadline=None)
@given(
    st.lists(repetitive_bytes.filter(len), min_size=1, max_size=4), st.integers(1, 20)
)
def test_bwt_merge_matches_order_and_lcp_of_sorted_rotations(shards, depth):
    transforms, prefixes = [], []
    for shard in shards:
        order = sort_rotations(np.frombuffer(shard, np.uint8), depth)
        transforms.append(np.frombuffer(shard, np.uint8)[order - 1])
        prefixes += [(shard * (depth + 1))[start : start + depth] for start in order]
    interleave, lcp = merge_transforms(transforms, depth)
    merged = [prefixes[row] for row in interleave]
    assert merged == sorted(prefixes)
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


@settings(deadline=None)
@given(repetitive_bytes.filter(lambda text: len(text) >= 8))
def test_matches_windows_across_shard_boundaries(text):
    n_windows = len(text) - 7
    owners = np.where(np.arange(len(text)) < n_windows, np.arange(len(text)), NO_OWNER)
    min_owners = find_min_owners(
        np.frombuffer(text, np.uint8), owners, 8, shard_bytes=20
    )
    assert min_owners[:n_windows].tolist() == [
        text.index(text[start : start + 8]) for start in range(n_windows)
    ]


@settings(deadline=None)
@given(st.lists(repetitive_bytes, max_size=5), st.sampled_from([16, 17, 50]))
def test_each_window_has_one_anchor_shared_by_identical_windows(texts, width):
    data, offsets = byte_view(pa.array(texts, pa.binary()))
    anchors_by_window, covered = defaultdict(set), []
    for row, segment_start, n_windows, anchor in zip(
        *find_anchor_segments(data, offsets, width)
    ):
        for start in range(segment_start, segment_start + n_windows):
            anchors_by_window[data[start : start + width].tobytes()].add(anchor)
            covered.append((row, start - offsets[row]))
    assert covered == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - width + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())
