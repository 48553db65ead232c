"""Logistic regression on hashed text features, trained on soft labels."""

from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.shingles import Ragged, concat_ranges, mix64, split_words, hash_words
from cartilha.llm.text_signals import SIGNALS, compute_signals

_WORD_BUCKETS = 2**16
_SIGNAL_BUCKETS = 2**14
_NUM_FEATURES = _WORD_BUCKETS + _SIGNAL_BUCKETS
_SIGNAL_BINS = 10

_TRAINING_STEPS = 600
_BATCH_ROWS = 64
_LEARNING_RATE = 0.3
# Initial AdaGrad accumulator. Limits updates to rare features to avoid overfitting single words.
_DAMPING = 1.0


class Features(NamedTuple):
    """A sparse matrix of feature indices (``places``) and their values, with one row per text."""

    places: Ragged
    values: np.ndarray

    @classmethod
    def from_lists(cls, indices: pa.ChunkedArray, values: pa.ChunkedArray) -> Self:
        """Build the matrix from Arrow list columns; the inverse of ``to_lists``."""
        sizes = pc.list_value_length(indices).to_numpy()
        flat = [pc.list_flatten(column).to_numpy() for column in (indices, values)]
        return cls(Ragged.of_sizes(flat[0], sizes), flat[1])

    def to_lists(self) -> list[pa.Array]:
        """Return the feature indices and values as Arrow list columns."""
        flat = self.places.values, self.values.astype(np.float32)
        return [pa.ListArray.from_arrays(self.places.offsets, array) for array in flat]

    @property
    def has_words(self) -> np.ndarray:
        """A boolean mask of the texts that contain at least one word."""
        return self.places.sizes > len(SIGNALS)

    def take(self, rows: np.ndarray) -> "Features":
        """Select rows by index."""
        starts = self.places.offsets[rows]
        sizes = self.places.offsets[rows + 1] - starts
        positions = concat_ranges(starts, sizes)
        return Features(
            Ragged.of_sizes(self.places.values[positions], sizes),
            self.values[positions],
        )


def extract_hashed_features(texts: pa.Array) -> Features:
    """Return L2-normalized hashed word counts and one-hot signal bins for each text."""
    vocabulary, words = split_words(texts)
    bins = (compute_signals(texts, vocabulary, words).T * _SIGNAL_BINS).astype(
        np.uint64
    )
    bin_ids = bins * np.uint64(len(SIGNALS)) + np.arange(len(SIGNALS), dtype=np.uint64)
    signal_indices = _WORD_BUCKETS + mix64(bin_ids).view(np.int64) % _SIGNAL_BUCKETS
    word_indices = (hash_words(vocabulary).view(np.int64) % _WORD_BUCKETS)[words.values]
    flat_indices = np.concatenate(
        [
            words.owners * _NUM_FEATURES + word_indices,
            (np.arange(len(texts))[:, None] * _NUM_FEATURES + signal_indices).ravel(),
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, feature_indices = np.divmod(flat_indices, _NUM_FEATURES)
    is_word = feature_indices < _WORD_BUCKETS
    norms = np.sqrt(np.bincount(row_indices, is_word * counts**2))
    values = counts / np.where(is_word, norms[row_indices], 1)
    return Features(Ragged.of_sizes(feature_indices, np.bincount(row_indices)), values)


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with one weight per feature. The one-hot signal bins act as the intercept."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_NUM_FEATURES))

    @classmethod
    def fit(cls, features: Features, targets: np.ndarray) -> Self:
        """Minimise cross-entropy against soft labels in [0, 1] with seeded mini-batch AdaGrad."""
        scorer = cls()
        grad_sq_sum = np.full(_NUM_FEATURES, _DAMPING)
        rng = np.random.default_rng(0)
        for _ in range(_TRAINING_STEPS if len(targets) else 0):
            rows = rng.integers(len(targets), size=_BATCH_ROWS)
            batch = features.take(rows)
            errors = (scorer.chances(batch) - targets[rows])[batch.places.owners]
            gradient = np.bincount(
                batch.places.values, batch.values * errors, _NUM_FEATURES
            )
            grad_sq_sum += gradient**2
            scorer.weights[:] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return scorer

    def chances(self, features: Features) -> np.ndarray:
        """Predict the probability of the good class for each text."""
        products = self.weights[features.places.values] * features.values
        return 0.5 + 0.5 * np.tanh(np.bincount(features.places.owners, products) / 2)
