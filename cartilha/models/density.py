"""Find vulnerability clusters of arbitrary shape and outlier municipalities with DBSCAN."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.models.features import municipality_features
from cartilha.models.profiles import (
    SCALED_COLUMNS,
    PROFILE_COLUMNS,
    build_profile_points,
)
from cartilha.operators.dbscan import run_dbscan
from cartilha.operators.neighbours import find_nearest_neighbours
from cartilha.session import materialize

# Candidate radii are chosen so that roughly these fractions of municipalities are core points.
CORE_QUANTILES = (0.3, 0.45, 0.6, 0.7, 0.8, 0.9, 0.95)
# Minimum candidate radius, in standard deviations. Closer profiles are never distinguished.
MIN_RADIUS = 0.01
# Minimum fraction of municipalities a cluster needs to count as major when selecting the radius.
MAJOR_CLUSTER_SHARE = 0.05


def cluster_profiles_dbscan(
    features: DataFrame,
    min_neighbours: int = 5,
    radius: float | None = None,
    by_region: bool = False,
) -> DataFrame:
    """Return each municipality's DBSCAN cluster, if any, and its point type (``papel``).

    - ``nucleo``: a core point, with at least ``min_neighbours`` others within the radius. It shares
      a cluster with all core points within the radius. The cluster ID is the smallest municipality
      code among its core points.
    - ``borda``: a border point, which is not a core point but is within the radius of one. It is
      assigned to the nearest core point's cluster.
    - ``ruido``: a noise point, i.e. an outlier municipality.

    The radius (``raio``) is in standard deviations. By default, several radii are evaluated and the
    largest one that produces the most common number of major clusters is used. With ``by_region``,
    municipalities are only compared within their own region.
    """
    points, scaler = build_profile_points(features)
    partition_columns = ["nome_regiao"] if by_region else []
    knn_graph = materialize(
        find_nearest_neighbours(
            points, "id_municipio", SCALED_COLUMNS, min_neighbours, partition_columns
        )
    )
    radii = (
        [radius]
        if radius
        else _get_candidate_radii(knn_graph.filter(F.col("position") == min_neighbours))
    )
    assignments = materialize(
        run_dbscan(
            points, knn_graph, SCALED_COLUMNS, min_neighbours, radii, partition_columns
        )
    )
    radius = _select_most_stable_radius(
        assignments, radii, MAJOR_CLUSTER_SHARE * scaler.rows
    )
    is_core = F.col("is_core")
    return points.join(
        assignments.filter(F.col("radius") == radius), "id_municipio", "left"
    ).select(
        "id_municipio",
        *PROFILE_COLUMNS,
        "nome_regiao",
        F.col("group").alias("grupo"),
        F.col("size").alias("tamanho_grupo"),
        F.when(is_core, "nucleo")
        .when(~is_core, "borda")
        .otherwise("ruido")
        .alias("papel"),
        F.isnull("group").alias("ruido"),
        F.lit(radius).alias("raio"),
    )


def _get_candidate_radii(kth_neighbours: DataFrame) -> list[float]:
    """Return radii that approximate the ``CORE_QUANTILES`` of the k-th neighbour distances.

    Distances are binned in 2% steps, so the exact percentiles need little memory and, unlike a
    quantile sketch, do not depend on how the rows are partitioned.
    """
    distance_bin = F.ceil(F.log(1.02, F.greatest("distance", F.lit(MIN_RADIUS))))
    exponents = kth_neighbours.agg(F.percentile(distance_bin, CORE_QUANTILES)).first()[
        0
    ] or [0]
    return sorted({1.02**exponent for exponent in exponents})


def _select_most_stable_radius(
    assignments: DataFrame, radii: list[float], min_cluster_size: float
) -> float:
    """Return the largest radius that produces the most common number of major clusters.

    Ties go to the higher cluster count. Falls back to the last radius if none has a major cluster.
    """
    major_by_radius = assignments.filter(F.col("size") >= min_cluster_size).groupBy(
        "radius"
    )
    cluster_counts = dict(major_by_radius.agg(F.count_distinct("group")).collect())
    frequencies = Counter(cluster_counts.values())
    return max(
        cluster_counts,
        key=lambda r: (frequencies[cluster_counts[r]], cluster_counts[r], r),
        default=radii[-1],
    )


def vulnerability_density_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster municipalities into density-based vulnerability profiles and flag outliers."""
    return cluster_profiles_dbscan(municipality_features(spark, location))
