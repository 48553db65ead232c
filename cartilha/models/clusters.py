"""Cluster municipalities into a fixed number of vulnerability profiles with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.models.features import RATE, municipality_features
from cartilha.models.profiles import (
    SCALED_COLUMNS,
    PROFILE_COLUMNS,
    build_profile_points,
)
from cartilha.operators.joins import broadcast_if_small
from cartilha.operators.reshape import create_literal_df
from cartilha.session import run_concurrently, materialize

SEEDS = (1, 2, 3)

_ROWS_PER_PARTITION = 500_000
_MIN_PARTITIONS = 4

# Distances to a centroid at or below this value are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-9


def cluster_profiles_kmeans(features: DataFrame, k: int = 4) -> DataFrame:
    """Cluster on profile and region features, keeping the lowest-cost of several k-means runs.

    Cluster 1 has the lowest mean rate.
    """
    points, scaler = build_profile_points(features)
    feature_columns = [*SCALED_COLUMNS, *scaler.region_flags()]
    # Initial centroids are sampled per partition, so fix partitioning and order for repeatability.
    num_partitions = max(_MIN_PARTITIONS, math.ceil(scaler.rows / _ROWS_PER_PARTITION))
    partitioned = materialize(
        points.withColumn("point", F.array(*feature_columns))
        .repartition(num_partitions, "id_municipio")
        .sortWithinPartitions("id_municipio")
    )
    assignments = (
        _assign_clusters(partitioned, k)
        if scaler.rows
        else partitioned.withColumn("cluster", F.lit(0))
    )

    # If k-means returns too few clusters, seed a new one with the point furthest from its centroid.
    clustered, num_clusters = _add_cluster_ids_and_distances(
        assignments, len(feature_columns)
    )
    while num_clusters < k and (furthest_point := _find_furthest_point(clustered)):
        cluster = F.when(
            F.col("point") == F.lit(furthest_point), k + num_clusters
        ).otherwise(F.col("cluster"))
        assignments = assignments.withColumn("cluster", cluster)
        clustered, num_clusters = _add_cluster_ids_and_distances(
            assignments, len(feature_columns)
        )
    return clustered.select(
        "id_municipio", *PROFILE_COLUMNS, "nome_regiao", "grupo", "distancia"
    )


def _assign_clusters(points: DataFrame, k: int) -> DataFrame:
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    estimators = [
        KMeans(k=k, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster")
        for seed in SEEDS
    ]
    models = run_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(vectors)


def _add_cluster_ids_and_distances(
    assignments: DataFrame, num_features: int
) -> tuple[DataFrame, int]:
    """Return the points with their cluster ID and centroid distance, and the number of clusters."""
    coordinates = [F.col("point")[axis] for axis in range(num_features)]
    cluster_means = assignments.groupBy("cluster").agg(
        F.avg(RATE).alias("rate"), F.array(*map(F.avg, coordinates)).alias("centre")
    )
    sorted_means = sorted(
        cluster_means.collect(), key=lambda row: (row.rate, row.centre)
    )
    centroids = create_literal_df(
        assignments.sparkSession,
        [
            (row.cluster, cluster_id, row.centre)
            for cluster_id, row in enumerate(sorted_means, start=1)
        ],
        "cluster int, grupo int, centre array<double>",
    )
    squared_diffs = [
        (value - F.col("centre")[axis]) ** 2 for axis, value in enumerate(coordinates)
    ]
    clustered = assignments.join(
        broadcast_if_small(centroids, len(sorted_means)), "cluster"
    )
    return clustered.withColumn("distancia", F.sqrt(sum(squared_diffs))), len(
        sorted_means
    )


def _find_furthest_point(clustered: DataFrame) -> list[float] | None:
    candidates = clustered.filter(F.col("distancia") > _DISTANCE_TOLERANCE)
    furthest = (
        candidates.orderBy(F.desc("distancia"), "id_municipio").select("point").first()
    )
    return furthest.point if furthest else None


def vulnerability_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster municipalities into four vulnerability profiles with different support needs."""
    return cluster_profiles_kmeans(municipality_features(spark, location))
