"""Literacy rates and attendance estimated from the raw pupil records.

This is by far the largest table. Each analysis aggregates by municipality before joining the
territory lookup, which avoids shuffling pupil rows for the join and skew from large municipalities.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import (
    COUNTRY_KEY,
    LITERACY_CUTOFF,
    PRIVATE_NETWORK,
    SCHOOL_NETWORKS,
)
from cartilha.functions.measures import literate_weight, weighted_literacy_rate
from cartilha.functions.numbers import percent
from cartilha.operators.counts import total
from cartilha.operators.joins import enrich, prepare_for_skew_join
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.plans.silver import RESULT_KEY, get_unique_territories

PUPILS_AND_MUNICIPALITIES = ("bronze.alunos", "silver.dim_municipio")

CUTOFF_STEP = 10
TRIAL_CUTOFFS = range(LITERACY_CUTOFF - 40, LITERACY_CUTOFF + 41, CUTOFF_STEP)

# 20 percentage points, plus a floating-point margin so a difference of exactly 20 still matches.
PUBLISHED_RATE_TOLERANCE = 20.000001


def weighted_pupils(pupils: DataFrame) -> DataFrame:
    """Keep records with a year, pupil ID, score and positive weight, for weighted estimates."""
    return drop_null_rows(pupils, "ano", "id_aluno", "proficiencia").filter(
        F.col("peso_aluno") > 0
    )


def with_territory(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add one state and one region to each row; both are null for an unknown municipality."""
    lookup = prepare_for_skew_join(get_unique_territories(municipalities))
    return enrich(df, lookup, "id_municipio", ["sigla_uf", "nome_regiao"])


def aggregate_weights(pupils: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate weighted pupils into additive totals by year, municipality and ``keys``."""
    return (
        weighted_pupils(pupils)
        .groupBy("ano", "id_municipio", *keys)
        .agg(
            F.count("*").alias("pupils"),
            F.sum("peso_aluno").alias("weight"),
            literate_weight().alias("literate_weight"),
            F.sum(F.col("peso_aluno") * F.col("proficiencia")).alias("weighted_scores"),
        )
    )


def compute_territory_estimates(
    pupils: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute the yearly weighted mean score and literacy rate by state, region and country."""
    levels = {
        "uf": F.col("sigla_uf"),
        "regiao": F.col("nome_regiao"),
        "brasil": F.lit(COUNTRY_KEY),
    }
    totals = aggregate_weights(pupils)
    return (
        with_territory(totals, municipalities)
        .withColumns(levels)
        .unpivot(totals.columns, list(levels), "nivel", "chave")
        .groupBy("nivel", "chave", "ano")
        .agg(
            F.sum("pupils").alias("alunos"),
            F.sum("weight").alias("peso_total"),
            (F.sum("weighted_scores") / F.sum("weight")).alias(
                "proficiencia_ponderada"
            ),
            percent(F.sum("literate_weight"), F.sum("weight")).alias(
                "pct_acima_corte_743"
            ),
        )
    )


def compute_network_gap(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compare public and private school literacy rates by year and region."""
    totals = aggregate_weights(
        pupils.filter(F.col("rede").isin(*SCHOOL_NETWORKS)),
        (F.col("rede") == PRIVATE_NETWORK).alias("private"),
    )
    sectors = {"publica": ~F.col("private"), "privada": F.col("private")}

    def sum_for_sector(sector: str, column: str) -> Column:
        return total(F.when(sectors[sector], F.col(column)))

    sector_rates = (
        with_territory(totals, municipalities)
        .groupBy("ano", "nome_regiao")
        .agg(
            *[
                sum_for_sector(sector, "pupils").alias(f"alunos_{sector}")
                for sector in sectors
            ],
            *[
                percent(
                    sum_for_sector(sector, "literate_weight"),
                    sum_for_sector(sector, "weight"),
                ).alias(f"pct_{sector}")
                for sector in sectors
            ],
        )
    )
    difference = F.round(F.col("pct_privada") - F.col("pct_publica"), 6)
    return sector_rates.withColumn("diferenca_pontos", difference)


def compute_rates_by_cutoff(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the rate and pupils reaching or just below each trial cutoff, by year and state."""
    # Bin each score by the highest threshold it reaches, so one aggregation covers every cutoff.
    band = F.lit(None)
    for threshold in (TRIAL_CUTOFFS[0] - CUTOFF_STEP, *TRIAL_CUTOFFS):
        band = F.when(F.col("proficiencia") >= threshold, threshold).otherwise(band)
    band_totals = with_territory(
        aggregate_weights(pupils, band.alias("band")), municipalities
    )
    meets_cutoff = F.col("band") >= F.col("corte")
    is_just_below = F.col("band") == F.col("corte") - CUTOFF_STEP
    return (
        band_totals.withColumn("corte", F.explode(F.lit(list(TRIAL_CUTOFFS))))
        .groupBy("ano", "sigla_uf", "corte")
        .agg(
            total(F.when(meets_cutoff, F.col("pupils"))).alias("alunos_acima"),
            total(F.when(is_just_below, F.col("pupils"))).alias("alunos_quase"),
            percent(
                total(F.when(meets_cutoff, F.col("weight"))), F.sum("weight")
            ).alias("pct_acima"),
        )
    )


def compute_participation(pupils: DataFrame) -> DataFrame:
    """Compute distinct pupil counts, participation and rate bounds by year and municipality.

    The lower bound assumes no unscored pupils are literate; the upper bound assumes all are.
    """
    conditions = {
        "presentes": F.col("presenca") == "1",
        "avaliados": F.isnotnull("proficiencia"),
        "acima_do_corte": F.col("proficiencia") >= LITERACY_CUTOFF,
    }
    counts = (
        drop_null_rows(pupils, "ano", "id_municipio", "id_aluno")
        .groupBy("ano", "id_municipio", "id_aluno")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .groupBy("ano", "id_municipio")
        .agg(
            F.count("*").alias("inscritos"),
            *[F.count_if(name).alias(name) for name in conditions],
        )
    )
    max_literate = F.col("acima_do_corte") + F.col("inscritos") - F.col("avaliados")
    return counts.withColumns(
        {
            "pct_participacao": percent("avaliados", "inscritos"),
            "taxa_minima": percent("acima_do_corte", "inscritos"),
            "taxa_maxima": percent(max_literate, "inscritos"),
        }
    )


def reconcile_published(pupils: DataFrame, raw_results: DataFrame) -> DataFrame:
    """Reconcile rates from pupil records with published rates by result key, using raw codes."""

    def filter_valid_keys(df: DataFrame) -> DataFrame:
        return drop_null_rows(df, *RESULT_KEY).filter(
            F.col("rede").isin(*SCHOOL_NETWORKS)
        )

    recomputed = (
        filter_valid_keys(weighted_pupils(pupils))
        .groupBy(*RESULT_KEY)
        .agg(
            F.count("*").alias("alunos"),
            weighted_literacy_rate().alias("taxa_microdados"),
        )
    )
    published = (
        filter_valid_keys(drop_null_rows(raw_results, "taxa_alfabetizacao"))
        .groupBy(*RESULT_KEY)
        .agg(F.max("taxa_alfabetizacao").alias("taxa_publicada"))
    )
    difference = F.abs(F.col("taxa_microdados") - F.col("taxa_publicada"))
    status = (
        F.when(F.col("alunos") == 0, "so_publicada")
        .when(F.isnull("taxa_publicada"), "so_microdados")
        .when(difference > PUBLISHED_RATE_TOLERANCE, "diverge")
        .otherwise("confere")
    )
    joined = recomputed.join(published, list(RESULT_KEY), "full").fillna({"alunos": 0})
    return joined.withColumn("situacao", status)


def proficiency_by_territory(spark: SparkSession, location: str) -> DataFrame:
    """Return weighted proficiency and literacy rates for states, regions and the country."""
    return compute_territory_estimates(
        *read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES)
    )


def network_inequality_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return the literacy rate gap between private and public schools in each region."""
    return compute_network_gap(
        *read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES)
    )


def cutoff_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's literacy rate across a range of cutoffs."""
    return compute_rates_by_cutoff(
        *read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES)
    )


def participation_by_municipality(spark: SparkSession, location: str) -> DataFrame:
    """Return test attendance per municipality, with rate bounds that account for absences."""
    return compute_participation(*read_tables(spark, location, "bronze.alunos"))


def microdata_vs_published(spark: SparkSession, location: str) -> DataFrame:
    """Validate each published municipal rate against the pupil records."""
    input_tables = ("bronze.alunos", "bronze.indicador_municipio")
    return reconcile_published(*read_tables(spark, location, *input_tables))
