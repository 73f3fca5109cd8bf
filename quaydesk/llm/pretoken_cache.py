"""Per-worker cache of encoded pre-tokens, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaydesk.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    byte_view,
    concat_ranges,
)

# Each slot uses 69 bytes: the key, space for the token IDs, and the token count.
CACHE_SLOTS = 2**20
CACHED_BYTES = 23
CACHED_IDS = 11

# Encodes a column of pre-tokens, returning the concatenated token IDs and the token count of each pre-token.
EncodeFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class PretokenCache:
    """A fixed-size, direct-mapped cache: each pre-token maps to one slot and evicts any entry already there."""

    def __init__(self, n_slots: int = CACHE_SLOTS):
        self._keys = np.zeros((n_slots, (CACHED_BYTES + 1) // 8), np.uint64)
        self._ids = np.zeros((n_slots, CACHED_IDS), np.uint32)
        self._counts = np.zeros(n_slots, np.uint8)

    def encode(
        self, pretokens: pa.Array, encode_misses: EncodeFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and their offsets. Pre-tokens too large for a slot are never cached."""
        keys, slots = compute_keys_and_slots(pretokens, CACHED_BYTES, len(self._counts))
        misses = np.flatnonzero((self._keys.take(slots, axis=0) != keys).any(axis=1))
        starts = np.arange(len(slots)) * CACHED_IDS
        counts = self._counts[slots].astype(np.int64)
        miss_ids, counts[misses] = encode_misses(pretokens.take(misses))
        starts[misses] = len(slots) * CACHED_IDS + sizes_to_offsets(counts[misses])[:-1]
        ids = np.concatenate(
            [
                self._ids.take(slots, axis=0).ravel(),
                miss_ids,
                np.zeros(CACHED_IDS, np.uint32),
            ]
        )

        is_cacheable = (pc.binary_length(pretokens).to_numpy() <= CACHED_BYTES) & (
            counts <= CACHED_IDS
        )
        to_insert = misses[is_cacheable[misses]]
        target_slots, first_indices = np.unique(slots[to_insert], return_index=True)
        to_insert = to_insert[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_insert],
            counts[to_insert],
        )
        self._ids[target_slots] = ids[starts[to_insert, None] + np.arange(CACHED_IDS)]
        return ids[concat_ranges(starts, counts)], sizes_to_offsets(counts)


def compute_keys_and_slots(
    pretokens: pa.Array, key_bytes: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's key, as a row of 64-bit words, and its slot index. ``n_slots`` must be a power of two.

    A key is the first ``key_bytes`` bytes followed by a length byte, so ``key_bytes + 1`` must be a multiple of 8.
    Keys are collision-free for pre-tokens of at most ``key_bytes`` bytes.
    """
    data, offsets = byte_view(pretokens)
    width = key_bytes + 1
    sizes = np.minimum(np.diff(offsets), width).astype(np.uint8)
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    byte_matrix = np.lib.stride_tricks.sliding_window_view(padded, width)[offsets[:-1]]
    byte_matrix *= np.arange(width, dtype=np.uint8) < sizes[:, None]
    byte_matrix[:, -1] = sizes
    keys = byte_matrix.view(np.uint64)
    hashes = np.zeros(len(byte_matrix), np.uint64)
    for word in keys.T:
        hashes = (hashes ^ hashes >> 32 ^ word) * HASH_MULTIPLIER
    return keys, (hashes >> 65 - n_slots.bit_length()).view(np.int64)
