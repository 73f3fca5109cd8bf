"""Near-duplicate detection for embeddings: generate candidates with spherical-cap filters, then verify them.

Similar vectors share dozens of filters, so filters with the same first member are merged into one candidate bucket
(``circle``), and each vector is shuffled once per bucket. Large buckets are split into tiles that are verified in
parallel. Each task emits only link counts and a spanning forest, never the pairs. Members of a bucket's dense core
are verified against its centroid and compared pairwise only with vectors outside the core.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaydesk.llm.arrays import list_view, concat_ranges
from quaydesk.llm.cap_filters import CapFilters
from quaydesk.llm.dense_cores import find_cores, build_core_edges
from quaydesk.llm.frames import min_per_component, rank_to_id, id_to_rank
from quaydesk.operators.components import find_component_roots
from quaydesk.operators.keyed import salted_join
from quaydesk.session import stored

TILE_VECTORS = 512

_CIRCLE = ["circle", "label", "dimensions"]
_DECODED_AT_ONCE = 1024


def find_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    filters: CapFilters = CapFilters(),
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link rows that have the same ``label`` and an ``embedding`` cosine similarity of at least ``min_cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in the connected component) and ``kept`` for
    every row. Each link is verified in double precision, and a similar pair is missed only if it shares no filter.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. Duplicate rows link to each other and get the same result.
    Null IDs sort last.
    """
    is_valid = F.expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    digest = F.when(is_valid, F.sha2(F.to_json(F.struct("label", "vector")), 256))
    rows = stored(
        vectors.select(
            "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector")
        ).select("*", id_to_rank("vec_id").alias("rank"), digest.alias("digest")),
        "vectors",
    )
    nodes = stored(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest", "label")
        .agg(
            F.first("vector").alias("vector"),
            F.min("rank").alias("first"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    verify = partial(_verify_batches, min_cosine=min_cosine)
    buckets = _build_candidate_buckets(nodes, filters)
    cores = find_cores(nodes, buckets, min_cosine, min_crowd=tile_vectors)
    tile_pairs = _tile_pairs(_build_tiles(nodes, buckets, cores, tile_vectors))
    tile_matches = tile_pairs.mapInArrow(
        verify, "node long, root long, neighbours long"
    )
    matches = stored(tile_matches.unionByName(build_core_edges(cores)), "verified")
    edges = (
        matches.filter("node != root").selectExpr("node AS a", "root AS b").distinct()
    )
    results = (
        nodes.select("digest", "node", "copies", F.col("first").alias("own_first"))
        .join(
            matches.groupBy("node").agg(F.sum("neighbours").alias("neighbours")),
            "node",
            "left",
        )
        .join(min_per_component(nodes, edges), "node", "left")
    )
    return (
        salted_join(
            rows.select("vec_id", "rank", "digest"), results, ["digest"], ["rank"]
        )
        .withColumn("first", F.coalesce("first", "own_first", "rank"))
        .select(
            "vec_id",
            F.expr("coalesce(copies - 1, 0) + coalesce(neighbours, 0) AS n_links"),
            rank_to_id("first").alias("component_id"),
            F.expr("first = rank AS kept"),
        )
    )


def _build_candidate_buckets(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Group nodes that share a filter into candidate buckets. Returns distinct (``circle``, ``node``) pairs."""
    # Bucket IDs are content hashes, so the candidate pairs do not depend on how the rows are partitioned.
    hashed = nodes.selectExpr(
        "node",
        "xxhash64(digest) AS name",
        "xxhash64(label, size(vector)) AS space",
        "vector",
    )
    matches = hashed.mapInArrow(
        partial(_decode_batches, filters=filters),
        "node long, name long, space long, filter long",
    )
    matches = stored(
        matches.selectExpr("node", "name", "xxhash64(space, filter) AS filter"),
        "filters",
    )
    shared_filters = (
        matches.groupBy("filter")
        .agg(F.min("name").alias("circle"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return stored(
        salted_join(matches, shared_filters, ["filter"], ["node"], "inner")
        .select("circle", "node")
        .distinct(),
        "circles",
    )


def _build_tiles(
    nodes: DataFrame, buckets: DataFrame, cores: DataFrame, tile_vectors: int
) -> DataFrame:
    """Split each bucket into tiles of ``members``, numbering its largest core's tiles after its ``outer_tiles``."""
    cores = cores.select("node", "core")
    tile_counts = (
        buckets.join(cores, "node", "left")
        .groupBy("circle", "core")
        .count()
        .groupBy("circle")
        .agg(
            F.sum("count").alias("size"),
            F.expr("max(struct(nvl2(core, count, 0) AS size, core)) AS largest"),
        )
        .selectExpr(
            "circle",
            "largest.core AS largest_core",
            f"ceil((size - largest.size) / {tile_vectors:d}) AS outer_tiles",
            f"ceil(largest.size / {tile_vectors:d}) AS core_tiles",
        )
    )
    members = (
        nodes.join(
            buckets.groupBy("node").agg(F.collect_list("circle").alias("circles")),
            "node",
        )
        .join(cores, "node", "left")
        .withColumns({"dimensions": F.size("vector"), "circle": F.explode("circles")})
    )
    tile_expr = "if(core = largest_core, outer_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), outer_tiles))"
    # Node IDs are non-negative, so -1 - node gives each node without a core a unique core ID.
    member = F.struct(
        "node",
        "copies",
        "vector",
        "circles",
        F.expr("coalesce(core, -1 - node) AS core"),
    )
    assignments = salted_join(
        members, tile_counts, ["circle"], ["node"], profile=buckets
    ).withColumn("tile", F.expr(tile_expr))
    tiles = assignments.groupBy(*_CIRCLE, "tile", "outer_tiles", "core_tiles").agg(
        F.collect_list(member).alias("members")
    )
    return stored(tiles, "tiles")


def _tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pair each tile (``members``) with every earlier non-core tile (``others``) in its bucket.

    Each non-core tile is also emitted with null ``others``, to be compared with itself.
    """
    outer_tiles = tiles.filter("tile < outer_tiles")
    later_tiles = tiles.filter("least(tile, outer_tiles) > 0").selectExpr(
        *_CIRCLE,
        "tile AS own_tile",
        "explode(sequence(0L, least(tile, outer_tiles) - 1)) AS tile",
        "members",
    )
    earlier_tiles = outer_tiles.filter(
        "tile < outer_tiles + core_tiles - 1"
    ).selectExpr(*_CIRCLE, "tile", "members AS others")
    cross_pairs = salted_join(
        later_tiles, earlier_tiles, [*_CIRCLE, "tile"], ["own_tile"], "inner"
    ).select("circle", "members", "others")
    return outer_tiles.select("circle", "members").unionByName(
        cross_pairs, allowMissingColumns=True
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale first so that squaring very large or very small elements does not overflow or underflow.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    get_codebooks = lru_cache(maxsize=2)(filters.codebooks)
    for batch in batches:
        values, offsets = list_view(batch["vector"])
        lengths = np.diff(offsets)
        for length in np.unique(lengths).tolist():
            same_length_rows = np.flatnonzero(lengths == length)
            for chunk in np.array_split(
                same_length_rows, -(-len(same_length_rows) // _DECODED_AT_ONCE)
            ):
                unit_vectors = _l2_normalize(
                    values[concat_ranges(offsets[chunk], lengths[chunk])].reshape(
                        -1, length
                    )
                )
                rows, filter_ids = filters.decode(unit_vectors, get_codebooks(length))
                yield batch.drop_columns("vector").take(chunk[rows]).append_column(
                    "filter", pa.array(filter_ids)
                )


class _Tile:
    """The members of one tile as NumPy arrays."""

    def __init__(self, members: pa.StructArray, circle: int):
        self.nodes, self.copies, self.cores = (
            members.field(name).to_numpy() for name in ("node", "copies", "core")
        )
        self.units = _l2_normalize(
            members.field("vector").flatten().to_numpy().reshape(len(members), -1)
        )
        bucket_ids, offsets = list_view(members.field("circles"))
        is_earlier = bucket_ids < circle
        self.earlier_circles = bucket_ids[is_earlier]
        self._holders = np.repeat(np.arange(len(members)), np.diff(offsets))[is_earlier]

    def membership(self, bucket_ids: np.ndarray) -> np.ndarray:
        """Return a member-by-bucket indicator matrix for the given earlier ``bucket_ids``, which must be sorted."""
        matrix = np.zeros((len(self.nodes), len(bucket_ids)), np.float32)
        is_requested = np.isin(self.earlier_circles, bucket_ids)
        matrix[
            self._holders[is_requested],
            np.searchsorted(bucket_ids, self.earlier_circles[is_requested]),
        ] = 1
        return matrix


def _verify_batches(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = [np.empty((3, 0), np.int64)]
        for bucket_id, members, others in zip(
            batch["circle"].to_pylist(), batch["members"], batch["others"]
        ):
            left = _Tile(members.values, bucket_id)
            matches.append(
                _verify_tiles(
                    left,
                    _Tile(others.values, bucket_id) if others.is_valid else left,
                    min_cosine,
                )
            )
        yield pa.record_batch(
            list(np.ascontiguousarray(np.hstack(matches))),
            names=["node", "root", "neighbours"],
        )


def _verify_tiles(left: _Tile, right: _Tile, min_cosine: float) -> np.ndarray:
    """Return a 3 x N array of the linked nodes, their local component roots and their linked row counts."""
    adjacency = (left.units @ right.units.T >= min_cosine) & (
        left.cores[:, None] != right.cores
    )
    if left is right:
        adjacency = np.triu(adjacency, 1)
    # Count a pair that shares several buckets only in the one with the lowest ID.
    if adjacency.any() and len(
        earlier_buckets := np.intersect1d(left.earlier_circles, right.earlier_circles)
    ):
        adjacency &= (
            left.membership(earlier_buckets) @ right.membership(earlier_buckets).T == 0
        )
    src, dst = np.nonzero(adjacency)
    nodes, row_counts = left.nodes, left.copies
    if left is not right:
        dst = dst + len(nodes)
        nodes = np.append(nodes, right.nodes)
        row_counts = np.append(row_counts, right.copies)
    link_counts = (
        np.bincount(src, row_counts[dst], len(nodes))
        + np.bincount(dst, row_counts[src], len(nodes))
    ).astype(np.int64)
    return np.stack(
        [nodes, nodes[find_component_roots(src, dst, len(nodes))], link_counts]
    )[:, link_counts > 0]
