"""Cluster exact and near duplicates using ProbMinHash, LSH banding and exact verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.hot_keys import join_skewed_lookup
from cartilha.llm.probminhash import (
    ShingleBags,
    probability_jaccard,
    compute_signatures,
    count_shingles,
)
from cartilha.llm.shingles import SHINGLE_WORDS, concat_ranges, mix64
from cartilha.llm.tasks import (
    Columns,
    with_computed_columns,
    map_groups,
    materialize,
    clean_text,
    unique_column_name,
)
from cartilha.llm.tiles import (
    TILE_KEY,
    find_connected_components,
    merge_components,
    replicate_to_tiles,
)
from cartilha.operators.joins import broadcast_if_small, prepare_for_skew_join

_TOLERANCE = 1e-9
# Per-row overhead added to each text's size, which bounds the number of rows in a block.
_ROW_BYTES = 1024


@dataclass(frozen=True)
class MinHashDeduplicator:
    """Find documents whose weighted word shingles have a similarity of at least ``threshold``.

    Texts are candidates if their signatures match in any of ``bands`` bands of ``band_slots``
    slots. With the defaults, the false negative rate is 1 in 17,000 at a similarity of exactly 0.8
    and 1 in four million at 0.85. Every candidate pair is verified exactly unless it is already
    connected. A duplicate class is a connected component of the verified pairs. Each task verifies
    at most two blocks of about ``block_bytes``.

    Words are compared in lowercase. A text with fewer than ``shingle_words`` words matches only
    texts with the same words, so null, empty and blank texts form one class.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 32
    band_slots: int = 6
    block_bytes: int = 2**22

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row of ``docs``.

        The document with the smallest id in each class is kept and provides the ``class_id``. Null
        ids sort last, and ties between different texts with the same id are broken by digest.
        Duplicate input rows produce duplicate output rows. Only ``doc_id`` and ``text`` are read.
        """
        doc_key = F.struct("doc_id", F.col("shared.digest").alias("digest"))
        canonical_key = F.coalesce("shared.keeper", doc_key)
        return self._with_classes(docs.select("doc_id", "text"), "shared").select(
            "doc_id",
            canonical_key["doc_id"].alias("class_id"),
            F.coalesce("shared.class_size", F.lit(1)).alias("class_size"),
            canonical_key.eqNullSafe(doc_key).alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to exactly one canonical row per class, preserving all columns."""
        class_col = unique_column_name(docs)
        annotated = self._with_classes(docs, class_col)
        doc_key = F.struct("doc_id", F.col(class_col)["digest"].alias("digest"))
        canonical = annotated.filter(
            F.isnotnull(class_col) & F.col(class_col)["keeper"].eqNullSafe(doc_key)
        )
        return (
            annotated.filter(F.isnull(class_col))
            .union(canonical.dropDuplicates([class_col]))
            .drop(class_col)
        )

    def _with_classes(self, docs: DataFrame, column: str) -> DataFrame:
        """Add a struct of ``digest``, ``keeper`` and ``class_size``, null for singleton classes."""
        texts = self._distinct_texts(docs)
        duplicates = (
            texts.join(self._components(docs, texts), "node", "left")
            .filter(F.isnotnull("component") | (F.col("copies") > 1))
            .select(
                "doc_id",
                "digest",
                "copies",
                F.coalesce("component", "node").alias("class"),
            )
        )
        canonical = F.min(
            F.struct(F.isnull("doc_id"), F.struct("doc_id", "digest").alias("keeper"))
        )
        classes = duplicates.groupBy("class").agg(
            canonical["keeper"].alias("keeper"), F.sum("copies").alias("class_size")
        )
        members = duplicates.join(prepare_for_skew_join(classes), "class")
        value = F.struct("digest", "keeper", "class_size").alias("value")
        lookup = materialize(
            members.select(F.col("digest").alias("key"), value, "copies")
        )
        return join_skewed_lookup(
            docs, _digest(), lookup, column, spread_by="doc_id", narrow=True
        )

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        """Return a ``node`` id and LSH buckets for each distinct text, without the text itself."""
        hashed_docs = docs.select("doc_id", "text", _digest().alias("digest"))
        return materialize(
            with_computed_columns(
                hashed_docs, "text", self._buckets, "buckets array<bigint>"
            )
            .groupBy("digest", "buckets")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.max(F.octet_length(clean_text("text")) + _ROW_BYTES).alias("bytes"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _buckets(self, texts: pa.Array) -> Columns:
        slots = self.bands * self.band_slots
        signatures = compute_signatures(
            count_shingles(texts, self.shingle_words), slots
        )
        slot_hashes = mix64(signatures + np.arange(slots, dtype=np.uint64))
        bucket_keys = (
            slot_hashes.reshape(-1, self.band_slots).sum(axis=1).view(np.int64)
        )
        return [pa.FixedSizeListArray.from_arrays(bucket_keys, self.bands)]

    def _components(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for each text with a verified edge.

        The first pass verifies each block of a bucket together with the bucket's leader. This
        fully resolves small buckets and connects most of a large duplicate group in linear time.
        """
        members = self._bucket_members(texts)
        candidates = _materialize_lookup(
            texts.join(members, "node", "semi").select("node", "doc_id", "digest")
        )
        node_texts = _fetch_node_texts(docs, candidates)
        assigned_block = F.array(_assign_block(F.col("blocks")))
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        block = F.explode(
            F.when(F.col("leads"), all_blocks).otherwise(assigned_block)
        ).alias("block")
        block_members = members.select(
            "bucket", "node", F.col("node").alias("component"), block
        )
        edges = self._verify(block_members.join(node_texts, "node"), "bucket", "block")
        components = find_connected_components(edges)

        large_bucket_members = members.filter(F.col("blocks") > 1)
        if large_bucket_members.isEmpty():
            return components
        tiles = self._unsettled_tiles(large_bucket_members, components).join(
            node_texts, "node"
        )
        return merge_components(components, self._verify(tiles, "bucket", *TILE_KEY))

    def _bucket_members(self, texts: DataFrame) -> DataFrame:
        """Return the members of non-singleton buckets, deduplicating buckets by membership."""
        entries = texts.select(F.explode("buckets").alias("bucket"), "node", "bytes")
        buckets = (
            entries.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.min("node").alias("leader"),
                F.bit_xor(F.xxhash64("node")).alias("membership"),
                self._blocks_for(F.sum("bytes")).alias("blocks"),
            )
            .filter(F.col("size") > 1)
            .groupBy("size", "leader", "membership", "blocks")
            .agg(F.min("bucket").alias("bucket"))
        )
        is_leader = (F.col("node") == F.col("leader")).alias("leads")
        members = entries.join(
            _materialize_lookup(buckets.select("bucket", "leader", "blocks")), "bucket"
        )
        return materialize(
            members.select("bucket", "node", "bytes", "blocks", is_leader)
        )

    def _unsettled_tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Build tiles pairing each member outside its bucket's largest component with all others."""
        member_components = members.join(components, "node", "left").select(
            "bucket",
            "node",
            "bytes",
            F.coalesce("component", "node").alias("component"),
        )
        component_sizes = member_components.groupBy("bucket", "component").agg(
            F.sum("bytes").alias("share")
        )
        buckets = component_sizes.groupBy("bucket").agg(
            F.max(F.struct("share", "component"))["component"].alias("main"),
            self._blocks_for(F.max("share")).alias("main_blocks"),
            self._blocks_for(F.sum("share") - F.max("share")).alias("stray_blocks"),
        )
        other_blocks = F.col("stray_blocks")
        main_blocks = F.col("main_blocks")
        is_main = F.col("component") == F.col("main")
        return replicate_to_tiles(
            member_components.join(
                prepare_for_skew_join(buckets.filter(other_blocks > 0)), "bucket"
            ),
            F.when(is_main, other_blocks + _assign_block(main_blocks)).otherwise(
                _assign_block(other_blocks)
            ),
            F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks),
        )

    def _blocks_for(self, size_bytes: Column) -> Column:
        return F.ceil(size_bytes / self.block_bytes)

    def _verify(self, candidates: DataFrame, *tile_keys: str) -> DataFrame:
        grouped = candidates.select(*tile_keys, "component", "text").groupBy(*tile_keys)
        return map_groups(grouped, self._verified_links, "node bigint, other bigint")

    def _verified_links(self, tile: pa.Table) -> Columns:
        """Return edges that merge the components in a tile that contain similar texts."""
        component_ids, labels = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        bags = count_shingles(tile["text"].combine_chunks(), self.shingle_words)
        similarity = _SimilarityBounds(bags)
        roots = np.arange(len(component_ids))
        for row in range(len(labels) - 1):
            candidates = (
                row + 1 + np.flatnonzero(roots[labels[row + 1 :]] != roots[labels[row]])
            )
            for other_row in candidates[
                similarity.bounds(row, candidates) >= self.threshold - _TOLERANCE
            ]:
                min_root, max_root = sorted(roots[labels[[row, other_row]]])
                if min_root != max_root and self._are_similar(bags, row, other_row):
                    roots[roots == max_root] = min_root
        merged = np.flatnonzero(roots != np.arange(len(component_ids)))
        return component_ids[merged], component_ids[roots[merged]]

    def _are_similar(self, bags: ShingleBags, row: int, other_row: int) -> bool:
        return (
            probability_jaccard(bags.bag(row), bags.bag(other_row))
            >= self.threshold - _TOLERANCE
        )


class _SimilarityBounds:
    """Upper bounds on one-to-many text similarity, based on the weight of shared shingles."""

    def __init__(self, bags: ShingleBags):
        vocabulary, self._shingles = np.unique(
            bags.shingles.values, return_inverse=True
        )
        self._offsets = bags.weights.offsets
        self._sizes = bags.weights.sizes
        totals = np.add.reduceat(bags.weights.values, self._offsets[:-1])
        self._shares = bags.weights.values / np.repeat(totals, self._sizes)
        self._marks = np.zeros(len(vocabulary))

    def bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the upper bound ``1 / (1/a + 1/b - 1)`` for each candidate.

        ``a`` and ``b`` are the fractions of each text's total weight on shared shingles.
        """
        row_slice = slice(self._offsets[row], self._offsets[row + 1])
        sizes = self._sizes[candidates]
        candidate_positions = concat_ranges(self._offsets[candidates], sizes)
        self._marks[self._shingles[row_slice]] = self._shares[row_slice]
        shared_weights = self._marks[self._shingles[candidate_positions]]
        self._marks[self._shingles[row_slice]] = 0
        starts = np.cumsum(sizes) - sizes
        a = np.add.reduceat(shared_weights, starts)
        b = np.add.reduceat(
            self._shares[candidate_positions] * (shared_weights > 0), starts
        )
        return a * b / np.maximum(a + b - a * b, _TOLERANCE)


def _digest() -> Column:
    return F.substring(F.unhex(F.sha2(clean_text("text"), 256)), 1, 16)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a table of fixed-width rows and broadcast it if its row count is small enough."""
    lookup = materialize(df)
    return broadcast_if_small(lookup, lookup.count())


def _fetch_node_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``node`` and ``text`` per candidate. Only one copy of each text matches the join."""
    join_key = F.struct("doc_id", _digest().alias("digest")).alias("source")
    nodes = candidates.select("node", F.struct("doc_id", "digest").alias("source"))
    matched = docs.select(join_key, clean_text("text").alias("text")).join(
        nodes, "source"
    )
    return materialize(matched.select("node", "text").distinct())
