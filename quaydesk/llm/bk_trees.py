"""BK-trees over 64-bit fingerprints, built and searched in vectorized batches within a task.

A tree is stored as three parallel arrays: its ``nodes`` (root first), each node's parent, and the Hamming distance
to that parent, which is unique among siblings.
"""

from collections.abc import Iterator

import numpy as np

from quaydesk.llm.arrays import concat_ranges

_NUM_DISTANCES = 65
_VISIT_BATCH_SIZE = 2**16


def build_forest(
    nodes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per segment of distinct fingerprints delimited by ``offsets``. Returns parents and distances.

    Parent indices are relative to their tree, and a root is its own parent at distance 0.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = roots.copy()
    distances = np.zeros(len(nodes), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(nodes)))
    while len(pending):
        distances[pending] = _hamming_distance(nodes[pending], nodes[parents[pending]])
        edge_keys = parents[pending] * _NUM_DISTANCES + distances[pending]
        _, first_idx, edge_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        child = pending[first_idx][edge_idx]
        is_occupied = child != pending
        pending = pending[is_occupied]
        parents[pending] = child[is_occupied]
    return (parents - roots).astype(np.int32), distances


def search_forest(
    nodes: np.ndarray,
    offsets: np.ndarray,
    parents: np.ndarray,
    distances: np.ndarray,
    probes: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree and yield batches of probe-node pairs within Hamming distance ``radius``.

    By the triangle inequality, only subtrees whose edge distance is within ``radius`` of the probe's distance to
    the current node can contain a match.
    """
    edge_keys = (
        parents + np.repeat(offsets[:-1], np.diff(offsets))
    ) * _NUM_DISTANCES + distances
    children = np.argsort(edge_keys)
    edge_keys = edge_keys[children]
    stack = [(probes, offsets[tree_ids])]
    while stack:
        probe, node = stack.pop()
        if len(probe) > _VISIT_BATCH_SIZE:
            stack.append((probe[_VISIT_BATCH_SIZE:], node[_VISIT_BATCH_SIZE:]))
            probe = probe[:_VISIT_BATCH_SIZE]
            node = node[:_VISIT_BATCH_SIZE]
        distance = _hamming_distance(probe, nodes[node]).astype(np.int64)
        is_match = distance <= radius
        yield probe[is_match], nodes[node[is_match]]
        start = np.searchsorted(
            edge_keys, node * _NUM_DISTANCES + np.maximum(distance - radius, 1)
        )
        count = (
            np.searchsorted(
                edge_keys,
                node * _NUM_DISTANCES + np.minimum(distance + radius, 64),
                "right",
            )
            - start
        )
        if count.any():
            stack.append(
                (np.repeat(probe, count), children[concat_ranges(start, count)])
            )


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
