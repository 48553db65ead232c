"""Vectorized word hashing and shingling for batches of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array. Row ``n`` starts at ``offsets[n]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``n`` has ``sizes[n]`` values starting at ``starts[n]``."""
    offsets = np.cumsum(sizes) - sizes
    return np.repeat(starts - step * offsets, sizes) + np.arange(
        0, step * sizes.sum(), step
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on whitespace and return the vocabulary and each text's indices into it."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    empty_idx = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    words = Ragged(
        np.delete(indices, empty_idx), offsets - empty_idx.searchsorted(offsets)
    )
    return encoded.dictionary, words


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each lowercased word."""
    lowered = (
        pc.utf8_lower(words).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(xxh3_64_intdigest, lowered), np.uint64, len(lowered))


def hash_text_words(texts: pa.Array) -> Ragged:
    """Split each text into words and hash them with ``hash_words``."""
    vocabulary, words = split_words(texts)
    return Ragged(hash_words(vocabulary)[words.values], words.offsets)


def pad_rows(words: Ragged, width: int) -> Ragged:
    """Right-pad rows with zeros to ``width`` words, so that each has at least one shingle."""
    pad_sizes = np.maximum(width - words.sizes, 0)
    values = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    return Ragged.of_sizes(values, words.sizes + pad_sizes)


def shingles(words: Ragged, width: int) -> Ragged:
    """Return a 64-bit hash of every ``width``-word shingle in each row, in text order."""
    num_windows = max(len(words.values) - width + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += words.values[shift : shift + num_windows]
    sizes = np.maximum(words.sizes - width + 1, 0)
    return Ragged.of_sizes(
        mix64(hashes[concat_ranges(words.offsets[:-1], sizes)]), sizes
    )
