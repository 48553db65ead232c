"""Exact near-duplicate detection for embeddings, using tiled comparisons along principal axes."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.hot_keys import join_skewed_lookup
from cartilha.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_partitions,
    materialize,
)
from cartilha.llm.tiles import (
    TILE_KEY,
    find_connected_components,
    replicate_to_tiles,
    union_roots,
)
from cartilha.operators.joins import prepare_for_skew_join

# Keeps floating-point error from pruning a pair whose cosine similarity meets the threshold.
_BOUND_TOLERANCE = 1e-9
_CHUNK_ROWS = 128
# Switch from dense to per-pair products once at most this fraction of a chunk's pairs remains.
_SPARSE_THRESHOLD = 0.02
_AXIS_STEPS = 4


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors with the same label and dimension and cosine similarity >= ``threshold``.

    The search is exact. Identical vectors are compared once, and each task holds two blocks of
    about ``block_rows`` vectors. The cost is quadratic in the distinct vectors per label, so at
    large scale the labels should be clusters of bounded size.
    """

    threshold: float = 0.93
    block_rows: int = 2048

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

        Only ``vec_id``, ``embedding`` and ``label`` are read. Each connected component is
        identified by its minimum id, which is marked as kept. A row has no links if its label is
        null, or if its vector is null, empty, zero or has a null or non-finite element. Duplicate
        rows link to each other. A row with a null id is kept unless its component has a non-null id.
        """
        vector = F.col("embedding").cast("array<double>")
        df = embeddings.select("vec_id", "label", vector.alias("vector"))
        is_valid = F.coalesce(
            F.isnotnull("label") & _is_finite_nonzero("vector"), F.lit(False)
        )
        nodes = materialize(
            df.filter(is_valid)
            .groupBy("label", "vector")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        lookup_df = self._linked_nodes(nodes)
        linked = join_skewed_lookup(
            df.filter(is_valid), _node_key(), lookup_df, "found", "vec_id"
        )
        component_id = F.coalesce("found.component_id", "vec_id")
        return linked.unionByName(
            df.filter(~is_valid), allowMissingColumns=True
        ).select(
            "vec_id",
            F.coalesce("found.n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def _linked_nodes(self, nodes: DataFrame) -> DataFrame:
        """Map each linked (label, vector) key to its ``n_links`` and ``component_id``."""
        tiles = self._tiles(nodes).groupBy("group", *TILE_KEY)
        matches = materialize(
            map_groups(tiles, self._compare, "node bigint, root bigint, links bigint")
        )
        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        edges = matches.filter(F.col("node") != F.col("root")).select("node", "root")
        linked = (
            nodes.join(
                degrees.join(find_connected_components(edges), "node"), "node", "left"
            )
            .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
            .withColumn("component", F.coalesce("component", "node"))
            .filter(F.col("n_links") > 0)
        )
        component_ids = linked.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        joined = linked.join(prepare_for_skew_join(component_ids), "component")
        value = F.struct("n_links", "component_id").alias("value")
        return materialize(joined.select(_node_key().alias("key"), value, "copies"))

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        """Rotate unit vectors onto principal axes and replicate each per block of its group."""
        with_dims = nodes.withColumn("dimensions", F.size("vector"))
        groups = with_dims.groupBy("label", "dimensions").agg(
            F.min("node").alias("group"),
            F.ceil(F.count("*") / self.block_rows).alias("blocks"),
        )
        meta_cols = ("group", "blocks", "node", "copies")
        grouped = with_dims.join(materialize(groups), ["label", "dimensions"]).select(
            *meta_cols, "vector"
        )
        axes = compute_principal_axes(nodes)

        def rotate(batch: pa.RecordBatch) -> Iterator[Columns]:
            for rows, unit_vectors in _normalize_vectors(batch):
                dim = unit_vectors.shape[1]
                rotated = pa.FixedSizeListArray.from_arrays(
                    (unit_vectors @ axes[dim]).ravel(), dim
                )
                yield *rows.select(meta_cols).columns, rotated

        schema = ", ".join(
            [*(f"{name} bigint" for name in meta_cols), "vector array<double>"]
        )
        block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        return replicate_to_tiles(
            map_batches(grouped, rotate, schema), block, F.col("blocks")
        )

    def _compare(self, tile: pa.Table) -> Columns:
        """Return the node id, union-find root and degree of each linked vector in a tile."""
        vectors = (
            tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        node, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        low, high = (tile[key][0].as_py() for key in TILE_KEY)
        rows = np.flatnonzero(block == low)
        columns = np.flatnonzero(block == high)
        right_vectors = vectors[columns]
        roots = np.arange(len(tile))
        degrees = np.zeros(len(tile), np.int64)
        for start in range(0, len(rows), _CHUNK_ROWS):
            chunk = rows[start : start + _CHUNK_ROWS]
            left, right = find_similar_pairs(
                vectors[chunk], right_vectors, self.threshold
            )
            left, right = chunk[left], columns[right]
            if low == high:
                left, right = left[left < right], right[left < right]
            np.add.at(degrees, left, copies[right])
            np.add.at(degrees, right, copies[left])
            roots = union_roots(roots, left, right)
        linked = np.flatnonzero(degrees)
        return node[linked], node[roots[linked]], degrees[linked]


def compute_principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Return a rotation matrix per ``vector`` dimension, with axes in descending eigenvalue order.

    The vectors are not centred, since that would change their cosine similarities. Each partition
    emits one second-moment matrix per distinct dimension.
    """

    def compute_second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(float)
        for batch in batches:
            for _, unit_vectors in _normalize_vectors(batch):
                sums[unit_vectors.shape[1]] += unit_vectors.T @ unit_vectors
        for dim, matrix in sums.items():
            yield np.full(matrix.size, dim), np.arange(matrix.size), matrix.ravel()

    schema = "size bigint, cell bigint, moment double"
    partial_sums = map_partitions(
        vectors.select("vector"), compute_second_moments, schema
    )
    cells = (
        partial_sums.groupBy("size", "cell")
        .agg(F.sum("moment"))
        .toArrow()
        .sort_by("cell")
    )
    dims, _, moments = (column.to_numpy() for column in cells.columns)
    return {
        dim: np.linalg.eigh(moments[dims == dim].reshape(dim, dim))[1][:, ::-1].copy()
        for dim in np.unique(dims).tolist()
    }


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of all unit vector pairs with a dot product >= ``threshold``.

    Dot products are accumulated a few axes at a time. The remaining axes add at most the product
    of the residual norms (Cauchy-Schwarz), so a pair is pruned once it cannot reach the threshold.
    """
    steps = np.array_split(np.arange(left.shape[1]), min(_AXIS_STEPS, left.shape[1]))
    sums = np.zeros((len(left), len(right)))
    rows = None
    columns = None
    for step in steps:
        axes, tail = slice(step[0], step[-1] + 1), slice(step[-1] + 1, None)
        left_norms, right_norms = (
            np.linalg.norm(side[:, tail], axis=1) for side in (left, right)
        )
        if rows is None:
            sums += left[:, axes] @ right[:, axes].T
            mask = (
                sums + np.outer(left_norms, right_norms) >= threshold - _BOUND_TOLERANCE
            )
            if (
                step is steps[-1]
                or np.count_nonzero(mask) <= _SPARSE_THRESHOLD * mask.size
            ):
                rows, columns = np.nonzero(mask)
                sums = sums[rows, columns]
        else:
            sums += np.einsum("ij,ij->i", left[rows, axes], right[columns, axes])
            mask = (
                sums + left_norms[rows] * right_norms[columns]
                >= threshold - _BOUND_TOLERANCE
            )
            sums = sums[mask]
            rows = rows[mask]
            columns = columns[mask]
        if not sums.size:
            break
    return rows[sums >= threshold], columns[sums >= threshold]


def _node_key() -> Column:
    return F.struct("label", "vector")


def _is_finite_nonzero(column: str) -> Column:
    is_finite = F.forall(column, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(column, lambda x: x != 0)


def _normalize_vectors(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group rows by vector dimension and yield each group with its L2-normalized vectors."""
    dims = batch["vector"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        vectors = rows["vector"].flatten().to_numpy().reshape(-1, dim)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
