"""Exact low-dimensional k-nearest-neighbour search, without comparing all pairs.

1. Points with identical coordinates share one search. Only the ``k + 1`` of them with the smallest
   keys are neighbour candidates, since distance ties are broken by the smallest key.
2. Each point's neighbours along a Z-order curve give a search radius that is guaranteed to contain
   ``k`` other points.
3. Each point searches that radius on a grid whose cell size is close to the radius. Dense regions
   thus use fine grids and outliers coarse ones, and the search is a single equi-join on cell ID.
4. A coarse cell can contain most of the points and skew the join. On such grids the indexed points
   are salted, and the few probes are replicated for each salt.
"""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.operators.joins import join_null_safe
from cartilha.operators.rows import ascending, top_k_per_key
from cartilha.session import materialize

# Bits per axis used to quantise the points' extent for the Z-order curve and the finest grid.
_RESOLUTION_BITS = 40
_POINTS_PER_SALT = 256


def find_nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours as ``position``, ``neighbour`` and ``distance``.

    Keys must be unique, and coordinates finite and roughly centred on zero. Neighbours must match
    on the ``within`` columns. ``points`` is read several times, so materialize it first.
    """
    location_cols = [*within, *axes]
    points = points.select(key, *location_cols)
    extent = points.agg(F.max(sum(map(F.abs, axes)))).first()[0] or 1.0
    candidates = top_k_per_key(points, location_cols, ascending(key), k + 1, "_copy")
    candidates = materialize(_with_radius(candidates, axes, k, within, extent))
    levels = candidates.agg(F.collect_set("_level")).first()[0] or [0]

    probes = _explode_probe_cells(candidates.filter(F.col("_copy") == 1), axes, within)
    pairs_in_radius = (
        _join_on_cells(probes, _build_grid_index(candidates, key, axes, within, levels))
        .withColumn("distance", distance_to(axes, F.col("_other")))
        .filter(F.col("distance") <= F.col("_radius"))
        .select(*location_cols, "distance", "neighbour")
    )
    nearest_by_location = (
        top_k_per_key(
            pairs_in_radius,
            location_cols,
            ascending("distance", "neighbour"),
            k + 1,
            "_position",
        )
        .groupBy(*location_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "_nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("_nearest", lambda x: x["neighbour"] != F.col(key)), 1, k
    )
    exploded = join_null_safe(
        points, nearest_by_location, location_cols, "inner"
    ).select(key, F.posexplode(neighbours))
    return exploded.select(
        key, (F.col("pos") + 1).alias("position"), "col.neighbour", "col.distance"
    )


def distance_to(axes: Sequence[str], other: Column) -> Column:
    """Return the Euclidean distance from a row's coordinates to a struct with the same axes."""
    differences = [F.col(axis) - other[axis] for axis in axes]
    return F.sqrt(sum(difference * difference for difference in differences))


def _with_z_order(
    points: DataFrame, axes: Sequence[str], extent: float
) -> tuple[DataFrame, list[str]]:
    """Return the points with their Z-order code, and the columns that sort them in Z-order.

    The code interleaves the coordinate bits, most significant first, over as many words as needed.
    """
    quantised_cols = {
        f"_step{n}": F.floor((F.col(axis) / extent + 1) / 2 * (2**_RESOLUTION_BITS - 1))
        for n, axis in enumerate(axes)
    }
    bit_exprs = [
        f"({column} >> {bit} & 1)"
        for bit in reversed(range(_RESOLUTION_BITS))
        for column in quantised_cols
    ]
    z_order_cols = {
        f"_z{n}": F.expr(
            " | ".join(f"({bit} << {shift})" for shift, bit in enumerate(word[::-1]))
        )
        for n, word in enumerate(batched(bit_exprs, 60))
    }
    return points.withColumns(quantised_cols).withColumns(z_order_cols).drop(
        *quantised_cols
    ), [*z_order_cols, *axes]


def _with_radius(
    points: DataFrame, axes: Sequence[str], k: int, within: Sequence[str], extent: float
) -> DataFrame:
    """Add a search ``_radius`` containing ``k`` other points, and the matching grid ``_level``."""
    encoded, sort_cols = _with_z_order(points, axes, extent)
    partitioned = encoded.repartitionByRange(*within, *sort_cols)
    neighbour_window = (
        Window.partitionBy(*within, "_stretch")
        .orderBy(*sort_cols)
        .rowsBetween(-3 * k, 3 * k)
    )
    distances = F.sort_array(
        F.transform("_around", lambda other: distance_to(axes, other))
    )
    # Index 0 is the point itself. If the window has too few points, search the full extent.
    radius = F.coalesce(F.get(distances, k), F.lit(4 * extent))
    min_cell_size = F.lit(extent / 2**_RESOLUTION_BITS)
    level = F.ceil(F.log2(F.greatest("_radius", min_cell_size))).cast("int")
    return (
        partitioned.withColumn("_stretch", F.spark_partition_id())
        .withColumn("_around", F.collect_list(F.struct(*axes)).over(neighbour_window))
        .select(*points.columns, radius.alias("_radius"))
        .withColumn("_level", level)
    )


def _cell_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(2.0, "_level"))


def _explode_probe_cells(
    query_points: DataFrame, axes: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Return one row per query point and grid cell in its search range, up to about 3 per axis."""
    search_radius = F.col("_radius") * (1 + 1e-9)
    index_cols = [f"_index{n}" for n in range(len(axes))]
    for index_col, axis in zip(index_cols, axes, strict=True):
        cell_range = F.sequence(
            _cell_index(F.col(axis) - search_radius),
            _cell_index(F.col(axis) + search_radius),
        )
        query_points = query_points.withColumn(index_col, F.explode(cell_range))
    cell_id = F.xxhash64(*within, "_level", *index_cols).alias("_cell")
    return query_points.select(cell_id, "_level", *within, *axes, "_radius")


def _build_grid_index(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    within: Sequence[str],
    levels: list[int],
) -> DataFrame:
    """Return one row per point and grid level, with the ID of the cell containing the point."""
    cell_id = F.xxhash64(
        *within, "_level", *[_cell_index(F.col(axis)) for axis in axes]
    )
    return points.withColumn("_level", F.explode(F.lit(levels))).select(
        cell_id.alias("_cell"),
        "_level",
        F.col(key).alias("neighbour"),
        F.struct(*axes).alias("_other"),
    )


def _join_on_cells(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Join probes to points by cell. Each grid level's largest probed cell sets its salt count."""
    shuffle_partitions = int(
        probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skewed_cells = (
        entries.groupBy("_level", "_cell")
        .count()
        .filter(F.col("count") > _POINTS_PER_SALT)
    )
    probed_cells = skewed_cells.join(probes.select("_cell").distinct(), "_cell")
    num_salts = F.lit(1)
    for level, max_points in probed_cells.groupBy("_level").max("count").collect():
        level_salts = min(math.ceil(max_points / _POINTS_PER_SALT), shuffle_partitions)
        num_salts = F.when(F.col("_level") == level, level_salts).otherwise(num_salts)
    salted_entries = entries.withColumn(
        "_salt", F.pmod(F.hash("neighbour"), num_salts)
    ).drop("_level")
    replicated_probes = probes.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return replicated_probes.join(salted_entries.hint("merge"), ["_cell", "_salt"])
