"""Score quantiles and distinct counts: exact for publication, approximate for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analysis.pupils import (
    PUPILS_AND_MUNICIPALITIES,
    weighted_pupils,
    with_territory,
)
from cartilha.operators.joins import join_lookup
from cartilha.operators.ordered import OrderedGroups, group_sum, sum_before
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.plans.silver import get_unique_territories
from cartilha.session import materialize

QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Floating-point tolerance for comparing a cumulative weight share with a quantile level.
_SHARE_TOLERANCE = 1e-9

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Distinct counts are exact up to 2**14 values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def compute_weighted_quantiles(pupils: DataFrame) -> DataFrame:
    """Compute weighted score quantiles by year and municipality, using the inverted CDF method."""
    keys = ["ano", "id_municipio"]
    scores = materialize(
        weighted_pupils(pupils)
        .groupBy(*keys, "proficiencia")
        .agg(F.count("*").alias("pupils"), F.sum("peso_aluno").alias("weight"))
    )
    cumulative_weights = OrderedGroups(scores, keys, "proficiencia").scan(
        scores, below=sum_before("weight"), whole=group_sum("weight")
    )
    # Quantile q is the highest score whose share of weight strictly below it is less than q.
    share_below = F.col("below") / F.col("whole")
    return cumulative_weights.groupBy(*keys).agg(
        F.sum("pupils").alias("alunos"),
        F.max("whole").alias("peso_total"),
        *[
            F.max(
                F.when(share_below < q - _SHARE_TOLERANCE, F.col("proficiencia"))
            ).alias(name)
            for name, q in QUANTILES.items()
        ],
    )


def compute_approx_quantiles(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Estimate unweighted score quantiles by year, state and network using mergeable sketches."""
    quantiles = F.percentile_approx(
        "proficiencia", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    scores = drop_null_rows(pupils, "proficiencia").select(
        "ano", "id_municipio", "rede", "proficiencia"
    )
    state_lookup = get_unique_territories(municipalities).select(
        "id_municipio", "sigla_uf"
    )
    return (
        join_lookup(scores, state_lookup, ["id_municipio"], "left")
        .groupBy("ano", "sigla_uf", "rede")
        .agg(
            F.count("*").alias("alunos"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_coverage(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Estimate distinct pupils, schools and municipalities per year, by state and nationally.

    Theta sketches are built per municipality, and only the sketches are joined and merged, so a
    pupil recorded in two municipalities is counted once. Sketches do not depend on input order.
    """
    id_columns = {
        "alunos": "id_aluno",
        "escolas": "id_escola",
        "municipios": "id_municipio",
    }
    # Hash the IDs because theta sketches ignore empty strings.
    hashes = {
        name: F.when(F.isnotnull(column), F.xxhash64(column))
        for name, column in id_columns.items()
    }
    municipal_sketches = (
        drop_null_rows(pupils, "ano", "id_aluno")
        .groupBy("ano", "id_municipio")
        .agg(
            F.count("*").alias("linhas"),
            *[
                F.theta_sketch_agg(hashes[name], _SKETCH_BITS).alias(name)
                for name in id_columns
            ],
        )
    )
    return (
        with_territory(municipal_sketches, municipalities)
        .withColumn("nivel", F.explode(F.lit(["uf", "brasil"])))
        .withColumn("sigla_uf", F.when(F.col("nivel") == "uf", F.col("sigla_uf")))
        .groupBy("nivel", "ano", "sigla_uf")
        .agg(
            F.sum("linhas").alias("linhas"),
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in id_columns
            ],
        )
    )


def weighted_score_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return exact weighted quantiles describing each municipality's score distribution."""
    return compute_weighted_quantiles(*read_tables(spark, location, "bronze.alunos"))


def approx_score_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return score quantiles by state and network, with a rank error of at most 0.1%."""
    input_tables = ("silver.alunos", "silver.dim_municipio")
    return compute_approx_quantiles(*read_tables(spark, location, *input_tables))


def approx_coverage_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate counts of the pupils, schools and municipalities covered by the test."""
    return estimate_coverage(*read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES))
