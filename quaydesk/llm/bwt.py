"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement (Holt and McMillan, 2014).

Rotations are only sorted within each small shard. The global order and the longest common prefix (LCP) of adjacent
rows are derived from the BWTs alone. Both are only needed up to a given ``depth``, which bounds the refinement.
"""

from collections.abc import Sequence

import numpy as np

from quaydesk.llm.arrays import sizes_to_offsets

# Sized so that three ranks and a position within a shard fit in one 64-bit sort key.
SHARD_BYTES = 2**16
NO_OWNER = np.iinfo(np.int64).max


def sort_rotations(shard: np.ndarray, depth: int) -> np.ndarray:
    """Return a shard's rotation start positions, sorted by at least the first ``depth`` bytes via prefix tripling."""
    starts = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64) << 8 | np.roll(shard, -1)
    prefix_len = 2
    while True:
        keys = (
            ranks << 48
            | np.roll(ranks, -prefix_len) << 32
            | np.roll(ranks, -2 * prefix_len) << 16
            | starts
        )
        keys.sort()
        order = (keys & 0xFFFF).view(np.int64)
        prefix_len *= 3
        if prefix_len >= depth:
            return order
        keys >>= 16
        ranks[order] = sizes_to_offsets(keys[1:] != keys[:-1]).view(np.uint64)


def merge_transforms(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the BWTs by ordering their rows on the first ``depth`` bytes.

    Returns the interleave (row indices into the concatenated BWTs) and the LCP array, capped at ``depth``. Each pass
    stably sorts the interleave by each row's preceding byte and applies the LF mapping, extending the sorted prefix
    by one byte. Adjacent rows stay in the same block if they came from the same block and share that byte.
    """
    symbols = np.concatenate(transforms)
    lf_mapping = np.empty(len(symbols), np.int64)
    for offset, transform in zip(
        sizes_to_offsets([len(transform) for transform in transforms]), transforms
    ):
        lf_mapping[offset + np.argsort(transform, kind="stable")] = np.arange(
            offset, offset + len(transform)
        )
    symbol_starts = np.unique(sizes_to_offsets(np.bincount(symbols)))[:-1]

    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    is_block_start = np.ones(len(symbols), bool)
    lcp = np.full(len(symbols), depth, np.min_scalar_type(depth))
    for _ in range(depth):
        order = np.argsort(symbols.take(interleave), kind="stable")
        interleave = lf_mapping.take(interleave).take(order)
        prev_block_ids = block_ids.take(order)
        np.not_equal(prev_block_ids[1:], prev_block_ids[:-1], out=is_block_start[1:])
        is_block_start[symbol_starts] = True
        lcp -= is_block_start
        np.cumsum(is_block_start, dtype=np.int32, out=block_ids)
    return interleave, lcp


def find_min_owners(
    text: np.ndarray, owners: np.ndarray, width: int, shard_bytes: int = SHARD_BYTES
) -> np.ndarray:
    """For each position in ``text``, return the minimum owner across all occurrences of its ``width``-byte window.

    Positions that do not start a full window must be ``NO_OWNER`` in ``owners``, and their result is undefined.
    """
    stride = shard_bytes - width + 1
    sentinel_pos = len(text)
    transforms, positions = [], []
    for start in range(0, len(text), stride):
        shard = text[start : start + shard_bytes]
        order = sort_rotations(shard, width)
        transforms.append(shard[order - 1])
        # Mask the last rotations, which wrap around. The next shard overlaps them and covers their actual windows.
        positions.append(np.where(order < stride, start + order, sentinel_pos))
    interleave, lcp = merge_transforms(transforms, width)
    merged_positions = np.concatenate(positions)[interleave]
    interval_starts = np.flatnonzero(lcp < width)
    interval_mins = np.minimum.reduceat(
        np.append(owners, NO_OWNER)[merged_positions], interval_starts
    )
    min_owners = np.empty(len(text) + 1, np.int64)
    min_owners[merged_positions] = np.repeat(
        interval_mins, np.diff(interval_starts, append=len(interleave))
    )
    return min_owners[:-1]
