from collections import defaultdict
from hashlib import sha256

import pytest

from quaydesk.llm import exact_dedup
from quaydesk.llm.exact_dedup import (
    IndexLayout,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)
from tests.llm.corpora import to_multiset, rank


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), rank(row[0]))):
        groups[b"".join((row[1] or "").encode().split())].append(row)
    return groups


def brute_force(rows):
    for normalized_text, group in group_duplicates(rows).items():
        for i, row in enumerate(group):
            yield row[0], group[0][0], len(group), i == 0, sha256(
                normalized_text
            ).hexdigest()


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(docs, rows):
    assert to_multiset(find_exact_duplicates(docs)) == to_multiset(brute_force(rows))


@pytest.mark.parametrize("key_bits", [4, 63])
def test_handles_hash_collisions_bucket_splits_and_hot_keys(
    spark, docs, rows, tmp_path, monkeypatch, key_bits
):
    monkeypatch.setattr(exact_dedup, "MIN_ROWS_PER_OWNER", 8)
    result = find_exact_duplicates(
        docs, IndexLayout(bucket_keys=6, key_bits=key_bits), f"{tmp_path}/index"
    )
    assert to_multiset(result) == to_multiset(brute_force(rows))
    entries = spark.read.parquet(f"{tmp_path}/index/buckets").toPandas()
    assert entries.groupby("bucket").key.nunique().max() <= 6
    assert entries.salt.max() > 1
    assert (entries.chain.max() > 1) == (key_bits == 4)


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    keys = spark.createDataFrame(
        [(0b0000,), (0b0001,), (0b0010,), (0b1111,)], "key long"
    )
    directory, global_depth = grow_directory(
        keys, 4, IndexLayout(bucket_keys=2, key_bits=4)
    )
    assert global_depth == 3
    by_slot = [
        (row.bucket, row.local_depth) for row in directory.orderBy("slot").collect()
    ]
    assert by_slot == [(0, 3), (1, 3), (2, 2), (2, 2), (4, 1), (4, 1), (4, 1), (4, 1)]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(docs, rows):
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(
        deduplicated.select("doc_id", "text", "lang", "source")
    ) == to_multiset(group[0] for group in group_duplicates(rows).values())
