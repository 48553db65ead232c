"""Tiled pairwise comparison within groups of any size, and connected components of the matches.

A group is split into bounded blocks, and a tile is a pair of blocks. A task loads one tile at a
time. It encodes connectivity as one edge per row instead of emitting every matching pair.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tasks import materialize
from cartilha.operators.components import connected_components

TILE_KEY = ("low_block", "high_block")


def replicate_to_tiles(df: DataFrame, block: Column, num_partners: Column) -> DataFrame:
    """Replicate each row per block in ``[0, num_partners)``, adding ``block`` and ``TILE_KEY``."""
    partner = F.explode(F.sequence(F.lit(0), num_partners.cast("int") - 1)).alias(
        "partner"
    )
    replicated = df.select("*", block.cast("int").alias("block"), partner)
    key_columns = F.least("block", "partner"), F.greatest("block", "partner")
    return replicated.withColumns(dict(zip(TILE_KEY, key_columns, strict=True))).drop(
        "partner"
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left[n]`` with ``right[n]`` and return the smallest index in each row's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the materialized ``node`` and ``component`` of both endpoints of every edge.

    Edges are deduplicated first, because many tiles of a large group emit the same edge.
    """
    return materialize(connected_components(edges.distinct()))


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update ``components`` with new edges whose endpoints are components or unassigned nodes."""
    merged = find_connected_components(edges)
    relabelled = components.join(
        merged.toDF("component", "merged"), "component", "left"
    ).select("node", F.coalesce("merged", "component").alias("component"))
    return materialize(relabelled.union(merged.join(components, "node", "anti")))
