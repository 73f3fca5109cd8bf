"""Spherical-cap LSH filters from random product codes, following Becker, Ducas, Gama and Laarhoven (2016).

Each code splits a randomly rotated space into blocks and samples unit codewords for each. A filter direction combines
one codeword per block, so ``words ** blocks`` filters cost only ``words * blocks`` inner products per vector.
"""

from dataclasses import dataclass

import numpy as np

from quaydesk.llm.arrays import sizes_to_offsets, concat_ranges

# Shorter vectors are zero-padded, which preserves angles and keeps each block wide enough for distinct codewords.
_MIN_BLOCK_WIDTH = 16


@dataclass(frozen=True)
class CapFilters:
    """A family of independent product codes, sized so that a vector matches ``caps_per_code`` caps on average.

    Increasing ``codes`` improves recall, while increasing ``words`` or ``blocks`` reduces false-positive candidate
    pairs. The defaults suit cosine similarity thresholds of about 0.95 and above.
    """

    codes: int = 12
    blocks: int = 3
    words: int = 512
    caps_per_code: float = 4.0
    seed: int = 7

    def __post_init__(self):
        if self.codes * self.words**self.blocks >= 2**63:
            raise ValueError("The filters cannot be numbered in 63 bits.")

    def codebooks(self, dimensions: int) -> list[np.ndarray]:
        """Build one matrix per code that projects a vector to its partial inner product per block and codeword."""
        rng = np.random.default_rng(self.seed)
        width = self._block_width(dimensions)
        matrices = []
        for _ in range(self.codes):
            rotation, _ = np.linalg.qr(
                rng.standard_normal((self.blocks * width, dimensions))
            )
            codewords = rng.standard_normal((self.blocks, self.words, width))
            codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * np.sqrt(
                self.blocks
            )
            directions = codewords @ rotation.reshape(self.blocks, width, dimensions)
            matrices.append(directions.reshape(-1, dimensions).T.astype(np.float32))
        return matrices

    def cap_height(self, dimensions: int) -> float:
        """Return the inner-product threshold at which a unit vector matches ``caps_per_code`` caps on average."""
        heights = np.linspace(1, 0, 20_001)
        area = np.cumsum(
            (1 - heights**2) ** ((self.blocks * self._block_width(dimensions) - 3) / 2)
        )
        return float(
            np.interp(
                self.caps_per_code / self.words**self.blocks,
                area / (2 * area[-1]),
                heights,
            )
        )

    def decode(
        self, unit_vectors: np.ndarray, codebooks: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID of every filter match in ``unit_vectors``."""
        threshold = self.cap_height(unit_vectors.shape[1])
        matches = []
        for code, codebook in enumerate(codebooks):
            scores = (unit_vectors.astype(np.float32) @ codebook).reshape(
                len(unit_vectors), self.blocks, self.words
            )
            rows, filter_ids = list_decode(scores, threshold)
            matches.append((rows, filter_ids * self.codes + code))
        return tuple(np.hstack(matches))

    def _block_width(self, dimensions: int) -> int:
        return max(_MIN_BLOCK_WIDTH, -(-dimensions // self.blocks))


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose ``scores[row, block, word]`` sum to at least ``threshold``.

    A partial combination is pruned once even the best codewords of the remaining blocks cannot reach the threshold.
    A row that matches no cap falls back to its nearest one. Returns row indices and filter IDs, where each ID
    encodes a combination with one digit per block.
    """
    num_rows, num_blocks, num_words = scores.shape
    max_scores = scores.max(axis=2)
    max_loss = np.maximum(max_scores.sum(axis=1) - threshold, 0)
    rows, filter_ids, slack = (
        np.arange(num_rows),
        np.zeros(num_rows, np.int64),
        max_loss,
    )
    for block in range(num_blocks):
        losses = max_scores[:, block, None] - scores[:, block]
        candidate_rows, candidate_words = np.nonzero(losses <= max_loss[:, None])
        candidate_counts = np.bincount(candidate_rows, minlength=num_rows)
        word_ids = candidate_words[
            concat_ranges(
                sizes_to_offsets(candidate_counts)[rows], candidate_counts[rows]
            )
        ]
        rows, filter_ids, slack = (
            np.repeat(column, candidate_counts[rows])
            for column in (rows, filter_ids, slack)
        )
        slack = slack - losses[rows, word_ids]
        is_feasible = slack >= 0
        rows, filter_ids, slack = (
            rows[is_feasible],
            (filter_ids * num_words + word_ids)[is_feasible],
            slack[is_feasible],
        )
    return rows, filter_ids
