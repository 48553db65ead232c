"""Exact low-dimensional DBSCAN for several radii at once, without enumerating all close pairs.

Core points are identified from the nearest-neighbour graph and assigned to a grid whose cell
diagonal equals the radius, so all core points in a cell are connected. Two cells are connected if
any pair of their core points is within the radius (Gunawan, 2013).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.components import connected_components
from cartilha.operators.joins import prepare_for_skew_join
from cartilha.operators.neighbours import distance_to
from cartilha.session import materialize

# Shrink cells and extend the search radius by this fraction to absorb floating-point error.
_MARGIN = 1e-9


def run_dbscan(
    points: DataFrame,
    knn_graph: DataFrame,
    axes: Sequence[str],
    min_neighbours: int,
    radii: Sequence[float],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return non-noise points with ``is_core``, ``group`` and ``size`` per positive ``radius``.

    ``knn_graph`` is the output of ``find_nearest_neighbours`` for the points, key column first. A
    core point has at least ``min_neighbours`` other points within the radius. Border points join
    the cluster of their nearest core point. A cluster's ID is its smallest core point key.
    """
    key = knn_graph.columns[0]
    pairs_in_radius = knn_graph.withColumn(
        "radius", F.explode(F.lit(list(radii)))
    ).filter("distance <= radius")
    core_keys = pairs_in_radius.filter(F.col("position") == min_neighbours).select(
        "radius", key
    )
    cell_size = F.col("radius") / math.sqrt(len(axes)) * (1 - _MARGIN)
    cell_id = F.xxhash64(
        "radius", *within, *[F.floor(F.col(axis) / cell_size) for axis in axes]
    )
    cell_assignments = points.join(core_keys, key).withColumns(
        {"side": cell_size, "cell": cell_id}
    )
    core_points = materialize(
        cell_assignments.select(key, "radius", "side", "cell", *within, *axes)
    )

    components = connected_components(
        _build_cell_edges(core_points, axes, within)
    ).toDF("cell", "component")
    core_labels = core_points.join(components, "cell").select(
        "radius", key, "component"
    )
    core_labels = materialize(core_labels.withColumn("core", F.col(key)))
    border_labels = (
        pairs_in_radius.join(core_keys, ["radius", key], "anti")
        .withColumnRenamed("neighbour", "core")
        .join(core_labels.drop(key), ["radius", "core"])
        .groupBy("radius", key)
        .agg(F.min_by("component", "position").alias("component"))
    )
    members = core_labels.unionByName(border_labels, allowMissingColumns=True)
    clusters = members.groupBy("component").agg(
        F.min("core").alias("group"), F.count("*").alias("size")
    )
    clustered_points = members.join(prepare_for_skew_join(clusters), "component")
    return clustered_points.select(
        "radius", key, F.isnotnull("core").alias("is_core"), "group", "size"
    )


def _build_cell_edges(
    core_points: DataFrame, axes: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Build edges between cells with core points within the radius, plus a self-loop per cell."""
    distinct_points = core_points.select(
        "radius", "side", "cell", *within, *axes
    ).distinct()
    cell_size = F.col("side")
    search_radius = F.col("radius") * (1 + _MARGIN)
    probes = distinct_points
    axis_distances = []
    index_cols = [f"_index{n}" for n in range(len(axes))]
    for index_col, axis in zip(index_cols, map(F.col, axes), strict=True):
        cell_range = F.sequence(
            F.floor((axis - search_radius) / cell_size),
            F.floor((axis + search_radius) / cell_size),
        )
        probes = probes.withColumn(index_col, F.explode(cell_range))
        axis_distances.append(
            F.greatest(
                F.abs((F.col(index_col) + 0.5) * cell_size - axis) - cell_size / 2,
                F.lit(0),
            )
        )
    candidates = (
        probes.filter(
            sum(dist * dist for dist in axis_distances) <= search_radius * search_radius
        )
        .withColumn("other", F.xxhash64("radius", *within, *index_cols))
        .filter(F.col("cell") < F.col("other"))
    )
    # A semi-join short-circuits on the other cell's first core point within the radius.
    targets = distinct_points.select(
        F.col("cell").alias("target"), F.struct(*axes).alias("spot")
    )
    is_within_radius = distance_to(axes, F.col("spot")) <= F.col("radius")
    edges = candidates.join(
        targets, (F.col("other") == F.col("target")) & is_within_radius, "semi"
    )
    return (
        edges.select("cell", "other")
        .union(distinct_points.select("cell", "cell"))
        .distinct()
    )
