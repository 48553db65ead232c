"""SimHash fingerprints of sliding windows, and exact search within a Hamming radius.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.shingles import concat_ranges

# Each per-bit count of a window must fit in a single byte.
MAX_WINDOW = 255

_BLOCK_BITS = 16
_BLOCKS = 64 // _BLOCK_BITS
_CANDIDATES_PER_BATCH = 2**17


class WindowFingerprints:
    """Computes the 64-bit SimHash of any window of a shingle sequence in constant time.

    Every occurrence of a shingle is counted, so shingles are weighted by frequency.
    """

    def __init__(self, shingles: np.ndarray):
        bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
        self._votes = np.zeros((len(shingles) + 1, 64), np.uint8)
        np.cumsum(bits.view(np.uint64), axis=0, out=self._votes[1:].view(np.uint64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprints of the given windows, each of at most ``MAX_WINDOW`` shingles."""
        # Eight byte counters are packed into each uint64. Their carries cancel out on subtraction.
        prefix_sums = self._votes.view(np.uint64)
        bit_counts = prefix_sums.take(ends, axis=0) - prefix_sums.take(starts, axis=0)
        thresholds = ((ends - starts) // 2).astype(np.uint8)
        return np.packbits(bit_counts.view(np.uint8) > thresholds[:, None]).view(
            np.uint64
        )


class HammingIndex:
    """Finds every indexed fingerprint within Hamming distance ``radius`` of a query.

    Fingerprints are split into blocks whose distance thresholds sum to ``radius + 1``. Any two
    within the radius differ by less than the threshold in at least one block. Each block's table
    indexes a fingerprint under all values that close to its own, so a query takes one lookup
    per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block, block_values in enumerate(_split_blocks(fingerprints)):
            masks = _bit_flip_masks(block, radius)
            keys = (block_values[:, None] ^ masks).ravel()
            sizes = np.bincount(keys, minlength=2**_BLOCK_BITS)
            entries = np.argsort(keys, kind="stable") // max(len(masks), 1)
            self._tables.append(
                (np.cumsum(sizes) - sizes, sizes, entries.astype(np.int32))
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, neighbour indices). Pairs may be duplicated."""
        for keys, (starts, sizes, entries) in zip(
            _split_blocks(queries), self._tables, strict=True
        ):
            counts = sizes.take(keys)
            splits = np.cumsum(counts).searchsorted(
                np.arange(0, counts.sum(), _CANDIDATES_PER_BATCH)
            )
            for start, end in pairwise([*splits, len(queries)]):
                batch = slice(start, end)
                candidates = entries.take(
                    concat_ranges(starts.take(keys[batch]), counts[batch])
                )
                diff_bits = self._fingerprints.take(candidates) ^ queries[batch].repeat(
                    counts[batch]
                )
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                if len(matches):
                    query_idx = np.cumsum(counts[batch]).searchsorted(
                        matches, side="right"
                    )
                    yield start + query_idx, candidates[matches]


def hamming_join(
    queries: DataFrame, entries: DataFrame, join_key: str, radius: int
) -> DataFrame:
    """Join rows with equal ``join_key`` whose ``fingerprint`` differs in at most ``radius`` bits.

    Implements the ``HammingIndex`` search as an equi-join on key, block and block value, so pairs
    may be duplicated. The result keeps the columns of both sides except ``fingerprint``.
    """

    def explode_blocks(df: DataFrame, alias: str) -> DataFrame:
        blocks = F.posexplode(_block_values("fingerprint")).alias("block", "value")
        return df.select("*", blocks).withColumnRenamed("fingerprint", alias)

    mask_literals = [
        ", ".join(map(str, _bit_flip_masks(block, radius))) for block in range(_BLOCKS)
    ]
    masks = F.array(
        *[F.expr(f"array({sql})").cast("array<int>") for sql in mask_literals]
    )
    expanded_entries = (
        explode_blocks(entries, "entry")
        .withColumn("flip", F.explode(masks[F.col("block")]))
        .withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explodes, so it would
    # otherwise broadcast one side.
    return (
        explode_blocks(queries, "query")
        .join(expanded_entries.hint("merge"), [join_key, "block", "value"])
        .filter(F.bit_count(F.col("query").bitwiseXOR(F.col("entry"))) <= radius)
        .drop("query", "entry", "block", "value", "flip")
    )


def _bit_flip_masks(block: int, radius: int) -> np.ndarray:
    """Return all masks with fewer set bits than the block's share of ``radius + 1``."""
    masks = np.arange(2**_BLOCK_BITS, dtype=np.uint16)
    return masks[np.bitwise_count(masks) < (radius + _BLOCKS - block) // _BLOCKS]


def _block_values(column: str) -> Column:
    shifted = (
        F.shiftrightunsigned(column, block * _BLOCK_BITS) for block in range(_BLOCKS)
    )
    return F.array(
        *[value.bitwiseAND(2**_BLOCK_BITS - 1).cast("int") for value in shifted]
    )


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
