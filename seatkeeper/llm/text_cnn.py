"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

A word's embedding is the sum of three rows of one table: two indexed by word hash, so that full collisions are rare,
and one by stem, to generalize to unseen inflections. Filters of several widths are convolved over the whole text,
max-pooled, and fed to a logistic output unit.

Max pooling passes gradients only to each filter's top window, which with random initialization is rarely one of the few
informative words in a long text. So one embedding dimension is set to each row's naive Bayes log-odds (Li et al., 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from seatkeeper.llm.arrays import lengths_to_bounds, mix64, concat_ranges
from seatkeeper.llm.words import hash_words

_STEM_MASK = (1 << 32) - 1
# Smoothing for each row's log-odds: a pseudo-count of documents with the overall label distribution.
_LOG_ODDS_PRIOR = 6


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters. The embedding table uses `4 * table_rows * dimensions` bytes."""

    table_rows: int = 1 << 20
    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 6
    steps: int = 500
    batch_size: int = 32
    learning_rate: float = 0.02
    weight_decay: float = 0.01
    seed: int = 0

    @property
    def reach(self) -> int:
        return max(self.widths)


class EncodedTexts(NamedTuple):
    """Three embedding row indices per word. Each text is padded with row 0 so that no window spans two texts."""

    rows: np.ndarray
    bounds: np.ndarray

    def texts(self) -> list[np.ndarray]:
        return np.split(self.rows, self.bounds[1:-1], axis=1)


def encode(texts: pa.Array, config: TextCnnConfig) -> EncodedTexts:
    """Hash each text's lowercased words to embedding row indices, without truncation."""
    words = hash_words(texts)
    n_words = np.diff(words.bounds)
    bounds = lengths_to_bounds(n_words + config.reach)
    rows = np.zeros((3, bounds[-1]), np.int32)
    positions = concat_ranges(bounds[:-1], n_words)
    stems = mix64(words.heads & _STEM_MASK)
    for target, hashes in zip(
        rows, (words.hashes >> 32, words.hashes & 0xFFFFFFFF, stems >> 32)
    ):
        target[positions] = 1 + (hashes * (config.table_rows - 1) >> 32)
    return EncodedTexts(rows, bounds)


class TextCnn:
    """The model weights. Filters are padded to the maximum width, and the `_used` mask marks their active taps."""

    def __init__(self, config: TextCnnConfig):
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        self.shape = config
        self.table = np.zeros((config.table_rows, config.dimensions), np.float32)
        self._used = (np.arange(config.reach)[:, None] < widths)[:, :, None]
        noise = rng.normal(0, 0.1, (config.reach, len(widths), config.dimensions))
        self.filters = (noise * self._used).astype(np.float32)
        self.filters[0, :, 0] = 1
        self.filter_bias = -rng.uniform(0, 1.5, len(widths))
        self.output = np.zeros(len(widths))
        self.output_bias = np.zeros(1)

    def scores(self, texts: EncodedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text, independent of the other texts in the batch."""
        feature_maps = self._responses(self._embedded(texts), texts)
        return self._probability(
            self._hidden(np.maximum.reduceat(feature_maps, texts.bounds[:-1], axis=1).T)
        )

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray, log_odds: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return mean log loss gradients as (`dense` gradients, embedding row indices, embedding gradients)."""
        embeddings = self._embedded(texts)
        embeddings[:, 0] = log_odds
        feature_maps = self._responses(embeddings, texts)
        max_positions = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(texts.bounds)
            ]
        )
        hidden = self._hidden(feature_maps[np.arange(len(feature_maps)), max_positions])
        error = (self._probability(hidden) - labels) / len(labels)
        pooled_grads = error[:, None] * self.output * (hidden > 0)

        windows = max_positions + np.arange(self.shape.reach)[:, None, None]
        filter_grads = (
            np.einsum("bf,tbfd->tfd", pooled_grads, embeddings[windows]) * self._used
        )
        embedding_grads = np.einsum("bf,tfd->tbfd", pooled_grads, self.filters).reshape(
            -1, self.shape.dimensions
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            error @ hidden,
            error.sum(keepdims=True),
        ]
        return dense_grads, texts.rows[:, windows.ravel()], embedding_grads

    @property
    def dense(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _embedded(self, texts: EncodedTexts) -> np.ndarray:
        first, second, stem = (self.table.take(rows, axis=0) for rows in texts.rows)
        return first + second + stem

    def _responses(self, embeddings: np.ndarray, texts: EncodedTexts) -> np.ndarray:
        feature_maps = self.filters[0] @ embeddings.T
        for tap in range(1, self.shape.reach):
            feature_maps[:, :-tap] += self.filters[tap] @ embeddings[tap:].T
            feature_maps[:, texts.bounds[1:] - tap] = -np.inf
        return feature_maps

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def _probability(self, hidden: np.ndarray) -> np.ndarray:
        return 1 / (
            1 + np.exp(-np.clip(hidden @ self.output + self.output_bias, -30, 30))
        )


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    config: TextCnnConfig,
) -> TextCnn:
    """Train on class-balanced batches of encoded texts, then correct the output bias for the true `positive_rate`.

    If either class has no examples, the model predicts `positive_rate` for every text.
    """
    model = TextCnn(config)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if all(map(len, indices_by_label)):
        _run_gradient_descent(model, texts, labels, indices_by_label)
    model.output_bias += np.log(positive_rate / (1 - positive_rate))
    return model


def _run_gradient_descent(
    model: TextCnn,
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    indices_by_label: list[np.ndarray],
) -> None:
    config = model.shape
    rng = np.random.default_rng(model.shape.seed)
    n_docs = np.zeros((2, config.table_rows), np.float32)
    for rows, label in zip(texts, labels):
        n_docs[label, rows.ravel()] += 1
    n_docs[:, 0] = 0
    model.table[:, 0] = _scaled_log_odds(*n_docs, labels.mean())
    # Train on leave-one-out log-odds to match inference on unseen texts. Otherwise rare words would leak the label.
    leave_one_out = _scaled_log_odds(
        n_docs[0] - 1, n_docs[1], labels.mean()
    ), _scaled_log_odds(n_docs[0], n_docs[1] - 1, labels.mean())
    trainable = n_docs.sum(axis=0) > 2

    optimizer = _Adam(model.dense, config.learning_rate, config.weight_decay)
    for _ in range(config.steps):
        batch_indices = np.concatenate(
            [
                rng.choice(indices, config.batch_size // 2)
                for indices in indices_by_label
            ]
        )
        batch = EncodedTexts(
            np.hstack([texts[i] for i in batch_indices]),
            lengths_to_bounds([texts[i].shape[1] for i in batch_indices]),
        )
        log_odds = np.concatenate(
            [leave_one_out[labels[i]].take(texts[i]).sum(axis=0) for i in batch_indices]
        )
        dense_grads, rows, embedding_grads = model.gradients(
            batch, labels[batch_indices], log_odds
        )
        optimizer.step(dense_grads)
        for row_ids in rows:
            np.subtract.at(
                model.table[:, 1:],
                row_ids[trainable[row_ids]],
                embedding_grads[trainable[row_ids], 1:] * config.learning_rate,
            )


def _scaled_log_odds(
    n_negative: np.ndarray, n_positive: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return the log odds ratio for label 1, divided by 3 because each word embedding sums three rows."""
    positive = np.maximum(n_positive, 0) / positive_rate + _LOG_ODDS_PRIOR
    negative = np.maximum(n_negative, 0) / (1 - positive_rate) + _LOG_ODDS_PRIOR
    return (np.log(positive / negative) / 3).astype(np.float32)


class _Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019), updating arrays in place."""

    def __init__(
        self, weights: list[np.ndarray], learning_rate: float, weight_decay: float
    ):
        self._weights = weights
        self._rate = learning_rate
        self._decay = weight_decay
        self._n_steps = 0
        self._moments = [np.zeros((2, *array.shape)) for array in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._n_steps += 1
        for weights, (first_moment, second_moment), gradient in zip(
            self._weights, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            rms = np.sqrt(second_moment / (1 - 0.999**self._n_steps)) + 1e-8
            weights -= self._rate * (
                first_moment / (1 - 0.9**self._n_steps) / rms + self._decay * weights
            )
