"""Municipality profiles (rate, target gap and proficiency) and nearest-peer search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.models.features import (
    RATE,
    FeatureScaler,
    get_latest_year,
    build_numeric_features,
)
from cartilha.operators.neighbours import find_nearest_neighbours
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import open_tables
from cartilha.session import materialize

PROFILE_COLUMNS = (RATE, "gap", "proficiencia_media")
SCALED_COLUMNS = [f"standard_{column}" for column in PROFILE_COLUMNS]


def build_profile_points(features: DataFrame) -> tuple[DataFrame, FeatureScaler]:
    """Return the latest year's complete profiles with ``SCALED_COLUMNS``, and the fitted scaler."""
    feature_cols = [
        name for name in features.columns if name in ("nome_regiao", *PROFILE_COLUMNS)
    ]
    latest_df = features.filter(F.col("ano") == get_latest_year(features))
    points = materialize(
        drop_null_rows(latest_df, *PROFILE_COLUMNS).select(
            "id_municipio", *feature_cols
        )
    )
    scaler = FeatureScaler.measure(points, PROFILE_COLUMNS)
    scaled_cols = {
        name: scaler.standard(column)
        for name, column in zip(SCALED_COLUMNS, PROFILE_COLUMNS, strict=True)
    }
    return points.withColumns(scaled_cols), scaler


def find_nearest_peers(features: DataFrame, k: int = 5) -> DataFrame:
    """Find each municipality's ``k`` nearest neighbours by profile, nationwide."""
    points, _ = build_profile_points(features)
    neighbours = find_nearest_neighbours(points, "id_municipio", SCALED_COLUMNS, k)
    return neighbours.toDF("id_municipio", "posicao", "id_vizinho", "distancia")


def similar_municipalities(spark: SparkSession, location: str) -> DataFrame:
    """Return five peers per municipality, using an exact nearest-neighbour search."""
    return find_nearest_peers(build_numeric_features(open_tables(spark, location)))
