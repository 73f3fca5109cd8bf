"""Distributed connected components using recursive graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaydesk.operators.keyed import repartition_with_salt, salted_join
from quaydesk.session import checkpointed, register_module_for_executors

# Approximate maximum number of edges a task holds in memory, regardless of partition size.
EDGES_PER_PIECE = 1_000_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Label each ``node`` in the edge list ``a``-``b`` with ``component``, its component's representative node.

    Each task computes local components from its own edges. Nodes seen by several tasks link those components
    into a smaller graph, which is solved recursively. Nodes are re-ranked by hash at each depth and edges are
    partitioned by their higher-ranked endpoint, so the graph shrinks by a constant factor per level and even a
    long chain needs only logarithmic depth. The result is correct for any partitioning of the edges, so
    high-degree nodes can be salted across many tasks.
    """
    register_module_for_executors(__name__)
    node_type = edges.schema["a"].dataType.simpleString()
    ranked_edges = edges.selectExpr(
        "a", "b", f"xxhash64(a, {depth}) AS a_rank", f"xxhash64(b, {depth}) AS b_rank"
    )
    keyed_edges = ranked_edges.withColumn("home", F.greatest("a_rank", "b_rank"))
    # Sort to keep edges with the same partition key together and make chunking deterministic across task retries.
    partitioned_edges = repartition_with_salt(
        keyed_edges, ["home"], ["a", "b"]
    ).sortWithinPartitions("home", "a", "b")
    # A node has at most one row per chunk here, so the window is small even for high-degree nodes.
    local_components = checkpointed(
        partitioned_edges.mapInArrow(
            _merge_edge_batches, f"node {node_type}, root {node_type}"
        ).withColumn("component", F.min("root").over(Window.partitionBy("node")))
    )
    labels = local_components.select("node", "component").distinct()
    contracted_edges = local_components.filter("root != component").selectExpr(
        "root AS a", "component AS b"
    )
    if contracted_edges.isEmpty():
        return labels
    merged = connected_components(contracted_edges.distinct(), depth + 1).selectExpr(
        "node AS component", "component AS merged"
    )
    relabelled = salted_join(
        labels, merged, ["component"], ["node"], profile=local_components
    )
    return checkpointed(
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
    )


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges ``a``-``b`` over zero-indexed nodes."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _merge_edge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= EDGES_PER_PIECE:
            yield _merge_edge_chunk(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _merge_edge_chunk(pa.Table.from_batches(chunk))


def _merge_edge_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in this chunk of edges to the lowest-ranked node in its local component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    roots = find_component_roots(a, b, len(ranks))
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
