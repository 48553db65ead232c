"""ProbMinHash signatures and the probability Jaccard similarity that they estimate.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions" (2018).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartilha.llm.shingles import (
    GOLDEN_GAMMA,
    Ragged,
    hash_text_words,
    pad_rows,
    mix64,
    shingles,
)

# A text's distinct shingles in ascending order, and their weights.
type Bag = tuple[np.ndarray, np.ndarray]

# The low bits of a random 64-bit value select the slot; the rest set the inter-arrival time.
_SLOT_BITS = 24


class ShingleBags(NamedTuple):
    """The distinct shingles of each text in a batch, weighted by their frequency in that text."""

    shingles: Ragged
    weights: Ragged

    def bag(self, index: int) -> Bag:
        """Return the shingles and weights of the text at ``index``."""
        return self.shingles.row(index), self.weights.row(index)


def count_shingles(texts: pa.Array, width: int) -> ShingleBags:
    """Count each text's shingles. A text with fewer than ``width`` words is a single shingle."""
    hashes = shingles(pad_rows(hash_text_words(texts), width), width)
    for index in range(len(texts)):
        hashes.row(index).sort()
    is_run_start = np.ones(len(hashes.values), bool)
    is_run_start[1:] = hashes.values[1:] != hashes.values[:-1]
    is_run_start[hashes.offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    offsets = run_starts.searchsorted(hashes.offsets)
    counts = np.diff(run_starts, append=len(is_run_start)).astype(np.float64)
    return ShingleBags(
        Ragged(hashes.values[run_starts], offsets), Ragged(counts, offsets)
    )


def compute_signatures(bags: ShingleBags, slots: int) -> np.ndarray:
    """Compute a signature of ``slots`` shingles for each text.

    The probability that two signatures match in a slot equals the similarity of their texts.

    Each shingle is a Poisson process, seeded by its hash, whose rate is its weight. Every arrival
    is assigned to a random slot, and each slot keeps the shingle that arrives first. A process
    stops once it can no longer update any slot of its text, so a long text costs about one arrival
    per shingle instead of one per shingle and slot.
    """
    num_texts = len(bags.shingles.sizes)
    min_times = np.full(num_texts * slots, np.inf)
    signatures = np.zeros(num_texts * slots, np.uint64)
    hashes, rates, rows = (
        bags.shingles.values,
        bags.weights.values,
        bags.shingles.owners,
    )
    elapsed = np.zeros(len(hashes))
    num_draws = 0
    while len(hashes):
        counters = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 3, dtype=np.uint64
        )
        draws = mix64(hashes + counters[:, None] * GOLDEN_GAMMA)
        uniform = ((draws >> np.uint64(_SLOT_BITS)).view(np.int64) + 0.5) / 2 ** (
            64 - _SLOT_BITS
        )
        times = elapsed - np.log(uniform).cumsum(axis=0) / rates
        slot_indices = (
            draws.view(np.int64) & (2**_SLOT_BITS - 1)
        ) * slots >> _SLOT_BITS
        flat_indices = (rows * slots + slot_indices).ravel()

        np.minimum.at(min_times, flat_indices, times.ravel())
        first_arrivals = np.flatnonzero(times.ravel() == min_times[flat_indices])
        signatures[flat_indices[first_arrivals]] = hashes[first_arrivals % len(hashes)]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(num_texts, slots).max(axis=1)[rows]
        )
        hashes, rates, rows, elapsed = (
            array[active] for array in (hashes, rates, rows, times[-1])
        )
        num_draws += len(counters)
    return signatures.reshape(num_texts, slots)


def probability_jaccard(left: Bag, right: Bag) -> float:
    """Return the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    This equals the standard Jaccard similarity when all weights are equal. After sorting by
    ``x / y``, each maximum switches arguments once, so cumulative sums give all the denominators.
    """
    (left_keys, left_weights), (right_keys, right_weights) = left, right
    right_indices = np.minimum(right_keys.searchsorted(left_keys), len(right_keys) - 1)
    is_shared = right_keys[right_indices] == left_keys
    x = left_weights[is_shared]
    y = right_weights[right_indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_above = left_weights.sum() - x.cumsum()
    y_below = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_above / x + y_below / y)).sum())
