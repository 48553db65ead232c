"""Detect benchmark contamination using sliding-window SimHash followed by exact verification."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.shingles import (
    SHINGLE_WORDS,
    Ragged,
    hash_text_words,
    concat_ranges,
    shingles,
)
from cartilha.llm.simhash import (
    MAX_WINDOW,
    HammingIndex,
    WindowFingerprints,
    hamming_join,
)
from cartilha.llm.tasks import (
    Columns,
    with_computed_columns,
    estimate_file_count,
    map_batches,
    iter_chunks,
    materialize,
    clean_text,
    unique_column_name,
)

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, first_word: int, end_word: int, similarity: double>>"
)
_TOLERANCE = 1e-9
_SHINGLES_PER_BATCH = 2**14
# Approximate amount of text a task searches per index before moving to the next benchmark shard.
_TEXT_PER_INDEX = 2**25
# Each item fingerprint expands to over a thousand join keys, so limit the fingerprints per task.
_ENTRIES_PER_TASK = 2**12

# A shard of benchmark items, as (id, text) pairs.
type _Items = tuple[tuple[int | None, str], ...]


class Leak(NamedTuple):
    """A matched benchmark item and the word span of the most similar document window."""

    item_id: int | None
    first_word: int
    end_word: int
    similarity: float


@dataclass(frozen=True)
class Decontaminator:
    """Finds documents with an item-sized window at least ``threshold`` similar to a benchmark item.

    Similarity is the weighted Jaccard similarity of shingle counts, ignoring case, punctuation and
    whitespace. A window is a candidate if its SimHash is within Hamming distance ``radius`` of an
    item's. Exact copies always qualify; recall for edited copies falls as the edits increase.

    A benchmark of up to ``broadcast_chars`` characters is broadcast, and each task indexes
    ``index_chars`` of it at a time. A larger benchmark stays distributed, and its fingerprints are
    joined to the document window fingerprints. Both strategies return the same leaks.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    radius: int = 13
    index_chars: int = 2**17
    broadcast_chars: int = 2**25

    def find(
        self, docs: DataFrame, benchmark: DataFrame, column: str = "leaks"
    ) -> DataFrame:
        """Add an array with one ``Leak`` per item found in ``text``, sorted by ``item_id``.

        ``benchmark`` must have an integer ``item_id`` and a ``text`` column. The full document is
        searched, and ties resolve to the first window. Items shorter than ``shingle_words`` words
        and null or empty texts never match. Items are deduplicated; duplicate documents and other
        columns are preserved. If ``column`` already exists, it is overwritten.
        """
        item_id = F.col("item_id").cast("bigint")
        text = clean_text("text").alias("text")
        items = benchmark.select(item_id, text).distinct()
        (total_chars,) = items.agg(F.sum(F.length("text") + 1)).first()
        if not total_chars:
            return docs.withColumn(column, _empty_leaks())
        if total_chars > self.broadcast_chars:
            return self._find_by_join(docs, items, column)
        shards = list(_chunk_items(items.collect(), self.index_chars))
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)

        def find_leaks(texts: pa.Array) -> Columns:
            return self._leaks(broadcast_shards.value, texts)

        leaks_col = unique_column_name(docs, column)
        result = with_computed_columns(
            docs, "text", find_leaks, f"{leaks_col} {_LEAKS_SCHEMA}", _TEXT_PER_INDEX
        )
        return result.withColumn(column, F.array_sort(leaks_col)).drop(leaks_col)

    def drop(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop the rows in which ``find`` detects a leak, preserving all columns."""
        leaks_col = unique_column_name(docs)
        return (
            self.find(docs, benchmark, leaks_col)
            .filter(F.size(leaks_col) == 0)
            .drop(leaks_col)
        )

    def _leaks(self, shards: list[_Items], texts: pa.Array) -> Columns:
        width = self.shingle_words
        chunks = {
            chunk.start: _normalized_shingles(texts[chunk], width)
            for chunk in iter_chunks(texts)
        }
        leaks = [[] for _ in range(len(texts))]
        for items in shards:
            index = _get_cached_index(items, self)
            for offset, documents in chunks.items():
                for doc_idx, leak in index.leaks(documents):
                    leaks[offset + doc_idx].append(leak)
        return [leaks]

    def _find_by_join(
        self, docs: DataFrame, items: DataFrame, column: str
    ) -> DataFrame:
        """Find leaks with a distributed join, searching each distinct text once."""
        texts = _with_row_id(
            docs.select(clean_text("text").alias("text")).distinct(), "document"
        )
        items = _with_row_id(items, "item")
        window_schema = "size int, fingerprint bigint"
        entries = materialize(
            map_batches(
                items, self._item_rows, f"item bigint, shift int, {window_schema}"
            )
        )
        sizes = [size for (size,) in entries.select("size").distinct().collect()]
        text_rows = partial(self._text_rows, sizes)
        windows = map_batches(
            texts, text_rows, f"document bigint, start int, {window_schema}"
        )
        num_partitions = estimate_file_count(
            docs.sparkSession, entries.count(), _ENTRIES_PER_TASK
        )
        candidates = (
            hamming_join(
                windows, entries.repartition(num_partitions), "size", self.radius
            )
            .groupBy("document", "item")
            .agg(F.collect_set(F.col("start") - F.col("shift")).alias("starts"))
            .join(items, "item")
            .groupBy("document")
            .agg(
                F.collect_list(F.struct("item_id", "text", "starts")).alias(
                    "candidates"
                )
            )
            .join(texts, "document")
            .select(F.sha2("text", 256).alias("digest"), "text", "candidates")
        )
        digest_col, leaks_col = (
            unique_column_name(docs, column) + suffix for suffix in ("digest", "leaks")
        )
        matches = materialize(
            map_batches(
                candidates,
                self._verify,
                f"{digest_col} string, {leaks_col} {_LEAKS_SCHEMA}",
            )
        )
        return (
            docs.join(
                matches, F.sha2(clean_text("text"), 256) == F.col(digest_col), "left"
            )
            .withColumn(column, F.coalesce(F.array_sort(leaks_col), _empty_leaks()))
            .drop(digest_col, leaks_col)
        )

    def _text_rows(self, sizes: list[int], batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch["text"]):
            row_ids = batch["document"][chunk].to_numpy()
            documents = _normalized_shingles(batch["text"][chunk], self.shingle_words)
            for size, starts, hashes in _text_fingerprints(documents, sizes):
                doc_idx = documents.offsets.searchsorted(starts, side="right") - 1
                offsets = starts - documents.offsets[doc_idx]
                yield row_ids[doc_idx], offsets, np.full(
                    len(doc_idx), size
                ), hashes.view(np.int64)

    def _item_rows(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch["text"]):
            row_ids = batch["item"][chunk].to_numpy()
            item_shingles = _normalized_shingles(
                batch["text"][chunk], self.shingle_words
            )
            for size, item_idx, shifts, hashes in _item_fingerprints(item_shingles):
                yield row_ids[item_idx], shifts, np.full(
                    len(item_idx), size
                ), hashes.view(np.int64)

    def _verify(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch["text"]):
            documents = _normalized_shingles(batch["text"][chunk], self.shingle_words)
            doc_indices = pc.list_parent_indices(batch["candidates"][chunk]).to_numpy()
            candidates = batch["candidates"][chunk].flatten()
            leaks = defaultdict(list)
            for subchunk in iter_chunks(candidates.field("text")):
                items = _normalized_shingles(
                    candidates.field("text")[subchunk], self.shingle_words
                )
                pairs = zip(
                    doc_indices[subchunk].tolist(),
                    candidates[subchunk].to_pylist(),
                    strict=True,
                )
                for item_idx, (doc_idx, item) in enumerate(pairs):
                    doc_shingles = documents.row(doc_idx)
                    item_shingles = items.row(item_idx)
                    if leak := _verify_leak(
                        doc_shingles,
                        item["item_id"],
                        item_shingles,
                        set(item["starts"]),
                        self,
                    ):
                        leaks[batch["digest"][chunk.start + doc_idx].as_py()].append(
                            leak
                        )
            yield list(leaks), list(leaks.values())


class _SizeClass(NamedTuple):
    """An index of windows from similar-length items, with each window's item and offset."""

    index: HammingIndex
    items: np.ndarray
    shifts: np.ndarray


class _ItemIndex:
    """SimHash index for finding a shard of benchmark items in shingled documents.

    Items of similar length share a window size, and documents are fingerprinted with a stride of
    about a tenth of that size. Items are indexed at every window offset, so at least one window
    of an exact copy matches an indexed fingerprint exactly.
    """

    def __init__(self, items: _Items, settings: Decontaminator):
        self._ids, texts = zip(*items, strict=True)
        self._items = _normalized_shingles(
            pa.array(texts, pa.string()), settings.shingle_words
        )
        self._settings = settings
        self._classes = {
            size: _SizeClass(
                HammingIndex(fingerprints, settings.radius), item_idx, shifts
            )
            for size, item_idx, shifts, fingerprints in _item_fingerprints(self._items)
        }

    def leaks(self, documents: Ragged) -> Iterator[tuple[int, Leak]]:
        """Yield ``(document index, leak)`` for each verified leak."""
        for (doc_idx, item_idx), starts in self._candidates(documents).items():
            document = documents.row(doc_idx)
            item = self._items.row(item_idx)
            if leak := _verify_leak(
                document, self._ids[item_idx], item, starts, self._settings
            ):
                yield doc_idx, leak

    def _candidates(self, documents: Ragged) -> dict[tuple[int, int], set[int]]:
        """Map each (document, item) pair with similar fingerprints to candidate start offsets."""
        candidates = defaultdict(set)
        for size, starts, queries in _text_fingerprints(documents, list(self._classes)):
            size_class = self._classes[size]
            for window, entry in size_class.index.search(queries):
                doc_idx = (
                    documents.offsets.searchsorted(starts[window], side="right") - 1
                )
                offsets = (
                    starts[window]
                    - documents.offsets[doc_idx]
                    - size_class.shifts[entry]
                )
                for *key, start in np.column_stack(
                    [doc_idx, size_class.items[entry], offsets]
                ).tolist():
                    candidates[tuple(key)].add(start)
        return candidates


_get_cached_index = lru_cache(maxsize=1)(_ItemIndex)


def _empty_leaks() -> Column:
    return F.array().cast(_LEAKS_SCHEMA)


def _with_row_id(df: DataFrame, column: str) -> DataFrame:
    return materialize(df.withColumn(column, F.monotonically_increasing_id()))


def _item_fingerprints(
    items: Ragged,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each window size in use with its windows' item indices, offsets and fingerprints."""
    lengths = items.sizes
    fingerprints = WindowFingerprints(items.values)
    sizes = list(_window_sizes())
    class_ids = np.searchsorted(
        [size + _stride(size) - 1 for size in sizes], lengths, "right"
    )
    for class_id in np.unique(class_ids[class_ids > 0]):
        size, item_idx = sizes[class_id - 1], np.flatnonzero(class_ids == class_id)
        counts = lengths[item_idx] - size + 1
        item_idx = item_idx.repeat(counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        starts = items.offsets[item_idx] + shifts
        yield size, item_idx, shifts, fingerprints.between(starts, starts + size)


def _text_fingerprints(
    documents: Ragged, sizes: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the size, start offsets and fingerprints of document windows, in batches."""
    windows = [_window_bounds(documents, size) for size in sizes]
    for batch_start in range(0, len(documents.values), _SHINGLES_PER_BATCH):
        batch_end = batch_start + _SHINGLES_PER_BATCH
        fingerprints = WindowFingerprints(
            documents.values[batch_start : batch_end + MAX_WINDOW]
        )
        for size, bounds in zip(sizes, windows, strict=True):
            starts, ends = bounds[
                :, slice(*bounds[0].searchsorted([batch_start, batch_end]))
            ]
            yield size, starts, fingerprints.between(
                starts - batch_start, ends - batch_start
            )


def _verify_leak(
    document: np.ndarray,
    item_id: int | None,
    item: np.ndarray,
    starts: set[int],
    settings: Decontaminator,
) -> Leak | None:
    similarity, start = _find_best_window(document, item, starts)
    if similarity < settings.threshold - _TOLERANCE:
        return None
    end = min(start + len(item), len(document)) + settings.shingle_words - 1
    return Leak(item_id, start, end, similarity)


def _chunk_items(
    items: Iterable[tuple[int | None, str]], max_chars: int
) -> Iterator[_Items]:
    shard, shard_chars = [], 0
    for item_id, text in items:
        if shard and shard_chars + len(text) > max_chars:
            yield tuple(shard)
            shard, shard_chars = [], 0
        shard.append((item_id, text))
        shard_chars += len(text) + 1
    if shard:
        yield tuple(shard)


def _normalized_shingles(texts: pa.Array, width: int) -> Ragged:
    normalized = pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N} ]+", " ")
    return shingles(hash_text_words(normalized), width)


def _window_sizes() -> Iterator[int]:
    """Yield window sizes that grow by about 20%. Sizes are odd to avoid tied SimHash bit votes."""
    size = 1
    while size <= MAX_WINDOW:
        yield size
        size += 2 * max(1, round(size / 10))


def _stride(size: int) -> int:
    return 1 + size // 10


def _window_bounds(documents: Ragged, size: int) -> np.ndarray:
    """Return start and end offsets of strided windows, clipped to the end of each document."""
    stride = _stride(size)
    counts = np.maximum(1 - (size - documents.sizes) // stride, 1) * (
        documents.sizes > 0
    )
    starts = concat_ranges(documents.offsets[:-1], counts, stride)
    return np.array(
        [starts, np.minimum(starts + size, documents.offsets[1:].repeat(counts))]
    )


def _find_best_window(
    document: np.ndarray, item: np.ndarray, starts: set[int]
) -> tuple[float, int]:
    """Return the exact similarity and start of the best item-sized window near ``starts``."""
    size = min(len(item), len(document))
    vocabulary, counts = np.unique(item, return_counts=True)
    item_counts = dict(zip(vocabulary.tolist(), counts.tolist(), strict=True))
    best_overlap, best_start, next_start = 0, 0, 0
    for start in sorted(starts):
        first = max(start - size, next_start)
        last = min(start + size, len(document) - size)
        next_start = max(next_start, last + 1)
        segment = document[first : max(last + size, first)].tolist()
        missing_counts, overlap = dict(item_counts), 0
        for position, incoming in enumerate(segment):
            if incoming in missing_counts:
                missing_counts[incoming] -= 1
                overlap += missing_counts[incoming] >= 0
            if (
                position >= size
                and (outgoing := segment[position - size]) in missing_counts
            ):
                missing_counts[outgoing] += 1
                overlap -= missing_counts[outgoing] > 0
            if position >= size - 1 and overlap > best_overlap:
                best_overlap = overlap
                best_start = first + position - size + 1
    return best_overlap / (len(item) + size - best_overlap), best_start
