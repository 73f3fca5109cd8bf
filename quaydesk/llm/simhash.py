"""Near-duplicate detection using SimHash fingerprints and BK-trees.

If fingerprints are split into ``radius + 2`` blocks, any two within the Hamming radius match in at least two blocks.
Each pair of blocks therefore defines a shard key, and searching only a fingerprint's own shards is still exact.
Fingerprints are deduplicated before the search. Large shards have several trees, and oversized shards are split again
on their varying bits, so each fingerprint searches a bounded number of trees however many near-duplicates it has.
Edges are pruned to a spanning forest within each task, so a cluster is never expanded into all of its pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaydesk.llm.arrays import list_view, find_spanning_edges
from quaydesk.llm.bk_trees import build_forest, search_forest
from quaydesk.llm.frames import (
    broadcast_if_small,
    min_per_component,
    rank_to_id,
    row_key_columns,
    text_or_empty,
)
from quaydesk.operators.keyed import first_per_key, salted_join
from quaydesk.session import stored

SHINGLE_SEED = 42
TREE_NODES = 2048

_ROW_KEY = ["rank", "variant"]
_SHINGLE_BATCH_SIZE = 2**15
_EDGE_PRUNING_THRESHOLD = 2**18


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed long: the bits set in over half of its word shingles' XXH64 hashes.

    Only A-Z are lowercased. A text with fewer than ``shingle_words`` words is one shingle; one with no words gives 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(bits, "<i8"))

    return simhash(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum ID in its connected component.

    Fingerprints are connected if they differ in at most ``radius`` bits. Null and blank texts have fingerprint 0 and
    are matched like any other. Duplicate rows get the same result. ``component_id`` is null only if no row in the
    component has an ID.
    """
    clustered = _cluster_documents(docs, shingle_words, radius, tree_nodes)
    return clustered.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        rank_to_id("first.rank").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    tree_nodes: int = TREE_NODES,
) -> DataFrame:
    """Keep exactly one minimum-ID row per component of ``find_near_duplicates``, preserving all columns.

    Texts are shuffled only if the input has duplicate rows or the dropped row keys are too many to broadcast.
    """
    duplicates = stored(
        _cluster_documents(docs, shingle_words, radius, tree_nodes)
        .groupBy(*_ROW_KEY, F.expr("struct(rank, variant) != first AS dropped"))
        .count()
        .filter("dropped OR count > 1"),
        "near-copies",
    )
    num_dropped, has_duplicate_rows = duplicates.selectExpr(
        "count_if(dropped)", "any(count > 1)"
    ).first()
    rows = docs.select(F.struct("*").alias("row"), *row_key_columns())
    if has_duplicate_rows:
        rows = first_per_key(rows, _ROW_KEY, ["rank"])
    dropped_keys = broadcast_if_small(
        duplicates.filter("dropped").select(*_ROW_KEY), num_dropped
    )
    return rows.join(dropped_keys, _ROW_KEY, "left_anti").select("row.*")


def link_fingerprints(
    nodes: DataFrame, radius: int, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Return edges ``a``-``b`` between the distinct fingerprints in ``node``.

    The edges give the same connected components as all pairs within ``radius``. Singleton shards are skipped. The
    trees are broadcast if their total node count is small enough. Otherwise each is sent only to the tasks that
    search it.
    """
    levels, node_counts = zip(*shard_members(nodes, radius, tree_nodes))
    trees = stored(
        reduce(DataFrame.unionByName, levels)
        .withColumn("trees", F.ceil(F.col("count") / tree_nodes))
        .groupBy("shard", F.pmod(F.xxhash64("node"), "trees").alias("tree"))
        .agg(F.sort_array(F.collect_set("node")).alias("nodes"))
        .mapInArrow(
            _build_bk_trees,
            "shard long, tree long, nodes array<long>, parents array<int>, distances array<byte>",
        ),
        "bk-trees",
    )
    # Edges are undirected, so a tree's nodes only need to search that tree and earlier trees in the same shard.
    probes = trees.selectExpr(
        "shard", "explode(sequence(0L, tree)) AS tree", "nodes AS probes"
    )
    searches = probes.join(
        broadcast_if_small(trees, sum(node_counts)), ["shard", "tree"]
    )
    return stored(
        searches.mapInArrow(
            partial(_search_bk_trees, radius=radius), "a long, b long"
        ).distinct(),
        "links",
    )


def shard_members(
    nodes: DataFrame, radius: int, tree_nodes: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each split level's members (``node``, ``shard`` and shard size ``count``) and their row count.

    If a shard's varying bits are split into ``radius + 1`` blocks, members within the radius match in at least one.
    A split replicates each member once per block, so it is applied only where it saves more searches than it adds.
    """
    num_blocks = radius + 1
    shard_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in _build_shard_masks(radius)
    ]
    members = nodes.select("node", F.explode(F.array(*shard_keys)).alias("shard"))
    should_split = (F.col("count") > 2 * num_blocks * tree_nodes) & (
        F.bit_count("varying") >= num_blocks * num_blocks.bit_length()
    )
    while True:
        shard_sizes = stored(
            members.groupBy("shard")
            .agg(
                F.count("*").alias("count"),
                F.expr("bit_or(node) ^ bit_and(node) AS varying"),
            )
            .filter("count > 1")
            .select(
                "shard",
                "count",
                F.when(
                    should_split, _round_robin_masks(F.col("varying"), num_blocks)
                ).alias("masks"),
            ),
            "shard-sizes",
        )
        num_assigned, num_splits = shard_sizes.selectExpr(
            "coalesce(sum(if(masks IS NULL, count, 0)), 0)", "count(masks)"
        ).first()
        members_with_sizes = salted_join(
            members, shard_sizes, ["shard"], ["node"], "inner"
        )
        yield members_with_sizes.filter("masks IS NULL").select(
            "node", "shard", "count"
        ), num_assigned
        if not num_splits:
            return
        subshard_expr = "explode(transform(masks, mask -> xxhash64(shard, mask, node & mask))) AS shard"
        members = stored(
            members_with_sizes.filter("masks IS NOT NULL").selectExpr(
                "node", subshard_expr
            ),
            "shard-members",
        )


def _round_robin_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_blocks`` masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bits, pos) == 1
    )
    bit_masks = F.transform(
        positions, lambda pos: F.call_function("shiftleft", F.lit(1).cast("long"), pos)
    )

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(bit_masks, lambda _, i: i % num_blocks == block)
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_blocks - 1)), build_mask)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, radius: int, tree_nodes: int
) -> DataFrame:
    """Return each row's key, its fingerprint as ``node``, and its component's minimum row key as ``first``."""
    node = fingerprint(text_or_empty(), shingle_words).alias("node")
    fingerprints = stored(docs.select("doc_id", *row_key_columns(), node), "prints")
    nodes = stored(
        fingerprints.groupBy("node").agg(
            F.min(F.struct("rank", "variant")).alias("first")
        ),
        "distinct-prints",
    )
    component_mins = min_per_component(
        nodes, link_fingerprints(nodes, radius, tree_nodes)
    )
    representatives = (
        nodes.unionByName(component_mins)
        .groupBy("node")
        .agg(F.min("first").alias("first"))
    )
    return salted_join(fingerprints, representatives, ["node"], ["rank"])


def _build_shard_masks(radius: int) -> list[int]:
    """Return the bitmask of each pair of blocks as a signed long."""
    if not 0 <= radius <= 62:
        raise ValueError("radius must be between 0 and 62.")
    block_masks = [
        sum(1 << bit for bit in range(block, 64, radius + 2))
        for block in range(radius + 2)
    ]
    return (
        np.array([a | b for a, b in combinations(block_masks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(width)
            )
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, offsets = list_view(batch["nodes"])
        for name, values in zip(("parents", "distances"), build_forest(nodes, offsets)):
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets.astype(np.int32), values)
            )
        yield batch


def _search_bk_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, offsets = list_view(batch["nodes"])
        probes, probe_offsets = list_view(batch["probes"])
        parents, distances = (
            batch[name].flatten().to_numpy() for name in ("parents", "distances")
        )
        tree_indices = np.repeat(np.arange(len(batch)), np.diff(probe_offsets))
        edges, num_unpruned = [], 0
        for matches in search_forest(
            nodes, offsets, parents, distances, probes, tree_indices, radius
        ):
            edges.append(matches)
            num_unpruned += len(matches[0])
            if num_unpruned > _EDGE_PRUNING_THRESHOLD:
                edges = [find_spanning_edges(*np.hstack(edges))]
                num_unpruned = 0
        yield pa.record_batch(
            list(find_spanning_edges(*np.hstack(edges))), names=["a", "b"]
        )
