"""Content-defined anchors: one substring per sliding window, selected using only that window's bytes.

Identical windows have identical anchors, and adjacent windows usually share one. Selection uses the mod-minimizer
of Groot Koerkamp and Pibiri (2024), which yields about one anchor per 16 bytes for 50-byte windows.
"""

from typing import NamedTuple

import numpy as np

from quaydesk.llm.arrays import HASH_MULTIPLIER

MIN_WIDTH, MAX_WIDTH = 16, 2**14

# Sized so that a position within a batch plus the window width fits in 16 bits.
_WINDOW_BATCH_SIZE = 2**15


class AnchorSegments(NamedTuple):
    """Runs of consecutive windows in a text that share an anchor. ``starts`` index into the concatenated texts."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def find_anchor_segments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> AnchorSegments:
    """Group all ``width``-byte windows of the texts delimited by ``offsets`` into segments and hash their anchors."""
    num_candidates = (width - 4) // 2
    anchor_bytes = width - num_candidates + 1
    padded = np.concatenate([data, np.zeros(width + 8, np.uint8)])
    words = np.ndarray(len(data) + width, "<u8", padded, strides=(1,))
    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = is_boundary[
        ::_WINDOW_BATCH_SIZE
    ] = True
    segments = [np.empty((2, 0), np.int64)]
    for batch_start in range(0, len(data), _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, len(data) - batch_start)
        positions = _find_anchor_positions(
            words[batch_start : batch_start + count + 2 * num_candidates - 1],
            anchor_bytes - num_candidates,
            num_candidates,
        )
        run_starts = np.flatnonzero(
            is_boundary[batch_start : batch_start + count]
            | (positions != np.roll(positions, 1))
        )
        hashes = _hash_substrings(
            words[batch_start:], positions[run_starts].astype(np.int64), anchor_bytes
        )
        # In a long run of one character, the anchor's position changes with every window but its hash does not.
        is_new_segment = is_boundary[batch_start + run_starts] | (
            hashes != np.roll(hashes, 1)
        )
        segments.append(
            np.stack(
                [
                    batch_start + run_starts[is_new_segment],
                    hashes[is_new_segment].view(np.int64),
                ]
            )
        )

    starts, anchors = np.hstack(segments)
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_valid = starts < start_limits[rows]
    window_counts = np.diff(starts, append=len(data))
    return AnchorSegments(
        rows[is_valid],
        starts[is_valid],
        window_counts[is_valid],
        anchors[is_valid].view(np.uint64),
    )


def _hash_substrings(words: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = (hashes ^ words[positions + offset]) * HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes * HASH_MULTIPLIER


def _find_anchor_positions(
    words: np.ndarray, seed_bytes: int, num_candidates: int
) -> np.ndarray:
    """Return each window's anchor position: its start plus its minimum-hash seed's offset modulo ``num_candidates``."""
    hashes = ((words << 64 - 8 * seed_bytes) * HASH_MULTIPLIER >> 48).astype(np.uint32)
    min_keys = hashes << 16 | np.arange(len(words), dtype=np.uint32)
    span = 1
    while span < 2 * num_candidates:
        step = min(span, 2 * num_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    min_pos = min_keys.astype(np.uint16)
    return min_pos - (
        min_pos - np.arange(len(min_pos), dtype=np.uint16) >= num_candidates
    ) * np.uint16(num_candidates)
