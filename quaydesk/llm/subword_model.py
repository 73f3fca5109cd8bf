"""A fastText-style classifier: averaged hashed subword embeddings and a linear softmax (Joulin et al., 2016)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quaydesk.llm.arrays import HASH_MULTIPLIER, byte_view, concat_ranges, sum_segments

BUCKET_BITS = 18
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 5)

_WORD_BATCH_SIZE = 2**14
# Grid search values for calibration.
_LOGIT_SCALE_GRID = np.geomspace(0.25, 16, 25)
_LENGTH_DAMPING_GRID = (0, 10, 30, 100, 300)


class Example(NamedTuple):
    """A labelled text, represented by its distinct subword buckets and their counts."""

    label: int
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """Converts logits to calibrated probabilities.

    ``sharpness`` scales the logits. ``doubt`` damps short texts: it is the subword count at which the scale is halved.
    """

    sharpness: float = 1.0
    doubt: float = 0.0
    threshold: float = 0.5

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each label for each text."""
        return _softmax(
            logits
            * (
                self.sharpness
                * subword_counts
                / np.maximum(subword_counts + self.doubt, 1)
            )[:, None]
        )


def count_subwords(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct subword buckets and their counts for an array containing a single text."""
    words, indices, _ = _tokenize_words(text)
    word_counts = np.bincount(indices, minlength=len(words))
    hashed = [_hash_subwords(words, size) for size in SUBWORD_BYTES]
    buckets, bucket_indices = np.unique(
        np.concatenate([buckets for buckets, _ in hashed]), return_inverse=True
    )
    weights = np.concatenate(
        [np.repeat(word_counts, np.diff(offsets)) for _, offsets in hashed]
    )
    return buckets, np.bincount(bucket_indices, weights)


def average_embeddings(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean subword embedding and subword count.

    ``table`` has one column per bucket. Each distinct word is hashed only once.
    """
    words, indices, text_offsets = _tokenize_words(texts)
    word_sums = np.zeros((len(table) + 1, len(words)), np.float32)
    for start, size in product(range(0, len(words), _WORD_BATCH_SIZE), SUBWORD_BYTES):
        buckets, offsets = _hash_subwords(words.slice(start, _WORD_BATCH_SIZE), size)
        sums = [sum_segments(row.take(buckets), offsets) for row in table]
        word_sums[:, start : start + _WORD_BATCH_SIZE] += [*sums, np.diff(offsets)]
    text_sums = np.array(
        [sum_segments(row.take(indices), text_offsets) for row in word_sums]
    )
    return (text_sums[:-1] / np.maximum(text_sums[-1], 1)).T, text_sums[-1]


def fit(
    examples: Sequence[Example],
    num_labels: int,
    steps: int,
    learning_rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train embeddings and softmax weights by SGD, with one example per step and linear learning rate decay.

    Embeddings are initialised to zero, so subwords unseen in training do not favour any label.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = (
        rng.standard_normal((DIMENSIONS, num_labels)).astype(np.float32)
        / DIMENSIONS**0.5
    )
    for step, index in enumerate(
        rng.permutation(steps) % len(examples) if examples else []
    ):
        label, buckets, counts = examples[index]
        frequencies = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights)
        error[label] -= 1
        error *= learning_rate * (1 - step / steps)
        # Divide by the squared norm so the update to the mean embedding is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), weights @ error
        )
        weights -= np.outer(mean, error) / (1 + mean @ mean)
    return embeddings, weights


def calibrate(
    examples: Sequence[Example],
    embeddings: np.ndarray,
    weights: np.ndarray,
    error_cost: float,
) -> Calibration:
    """Calibrate the scores on held-out examples and choose the acceptance threshold.

    Accepting an incorrect label costs ``error_cost`` times as much as rejecting a correct one. The threshold is the
    break-even probability, or a higher one if that lowers the cost on these examples.
    """
    break_even = error_cost / (1 + error_cost)
    if not examples:
        return Calibration(threshold=break_even)
    labels = np.array([example.label for example in examples])
    subword_counts = np.array(
        [example.counts.sum() for example in examples], np.float64
    )
    logits = (
        np.array([counts @ embeddings[buckets] for _, buckets, counts in examples])
        @ weights
        / subword_counts[:, None]
    )
    # As in Platt scaling, smooth the targets by one unseen error to avoid overconfidence on an error-free sample.
    targets = (
        np.eye(weights.shape[1])[labels] * len(examples) + 1 / weights.shape[1]
    ) / (len(examples) + 1)
    best = max(
        (
            Calibration(float(scale), damping)
            for scale, damping in product(_LOGIT_SCALE_GRID, _LENGTH_DAMPING_GRID)
        ),
        key=lambda candidate: np.sum(
            targets * np.log(candidate.probabilities(logits, subword_counts) + 1e-300)
        ),
    )
    scores = best.probabilities(logits, subword_counts).max(axis=1)
    is_correct = logits.argmax(axis=1) == labels
    thresholds = (break_even, *np.unique(scores[scores > break_even]).tolist())
    best_threshold = min(
        thresholds,
        key=lambda t: np.where(scores >= t, ~is_correct * error_cost, is_correct).sum(),
    )
    return replace(best, threshold=best_threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode texts into distinct words (lowercased and space-padded), word indices and text offsets."""
    split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy()
    words = pc.binary_join_element_wise(" ", pc.utf8_lower(encoded.dictionary), " ", "")
    words = pc.if_else(pc.equal(encoded.dictionary, ""), "", words)
    return words, encoded.indices.to_numpy().astype(np.intp), offsets - offsets[0]


def _hash_subwords(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every ``size``-byte n-gram within each word, and the per-word offsets."""
    data, offsets = byte_view(words)
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    byte_windows = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    hashes = (byte_windows << 64 - 8 * size | size) * HASH_MULTIPLIER
    hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER >> 64 - BUCKET_BITS
    return hashes.view(np.int64)[concat_ranges(offsets[:-1], counts)], np.append(
        0, np.cumsum(counts)
    )
