"""School-level analyses: rankings, variance decomposition and sampling error."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.analysis.pupils import (
    PUPILS_AND_MUNICIPALITIES,
    aggregate_weights,
    with_territory,
)
from cartilha.domain import LITERACY_CUTOFF
from cartilha.functions.numbers import percent
from cartilha.operators.ordered import OrderedGroups, group_sum, rank
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.session import materialize

RESAMPLES = 200
MIN_SCHOOLS_FOR_ERROR = 30

_SCHOOL_KEY = ("ano", "id_municipio", "id_escola")


def aggregate_school_scores(pupils: DataFrame) -> DataFrame:
    """Compute unweighted score statistics by year and school."""
    return (
        drop_null_rows(pupils, *_SCHOOL_KEY, "id_aluno", "proficiencia")
        .groupBy(*_SCHOOL_KEY)
        .agg(
            F.count("*").alias("alunos_avaliados"),
            F.count_if(F.col("proficiencia") < LITERACY_CUTOFF).alias(
                "abaixo_do_corte"
            ),
            F.avg("proficiencia").alias("proficiencia_media"),
            F.var_pop("proficiencia").alias("variance"),
        )
    )


def rank_schools(pupils: DataFrame) -> DataFrame:
    """Rank schools by mean score within each municipality and year, with their score statistics."""
    pupil_count = F.col("alunos_avaliados")
    mean = F.col("proficiencia_media")
    schools = materialize(
        aggregate_school_scores(pupils).drop("variance").withColumn("best_first", -mean)
    )
    ranked = OrderedGroups(schools, ["id_municipio", "ano"], "best_first").scan(
        schools,
        all_scores=group_sum(pupil_count * mean),
        all_pupils=group_sum(pupil_count),
        escolas=group_sum(F.lit(1)),
        posicao=rank(),
    )
    municipal_mean = (F.col("all_scores") / F.col("all_pupils")).alias(
        "media_municipio"
    )
    return ranked.select(
        *_SCHOOL_KEY,
        pupil_count,
        "abaixo_do_corte",
        mean,
        municipal_mean,
        "escolas",
        "posicao",
    )


def decompose_variance(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Decompose score variance by year and state into municipality, school and within-school parts.

    Sums of squares are rolled up one level at a time, so the pupil records are scanned once.
    """
    size, mean = F.col("size"), F.col("mean")
    pooled_mean = F.sum(size * mean) / F.sum(size)
    between_sum_squares = F.greatest(
        F.sum(size * mean * mean) - F.sum(size * mean) * pooled_mean, F.lit(0.0)
    )

    # Centre scores on the cutoff to keep squares small and limit floating-point cancellation.
    school_stats = aggregate_school_scores(pupils).withColumns(
        {
            "size": F.col("alunos_avaliados"),
            "mean": F.col("proficiencia_media") - LITERACY_CUTOFF,
        }
    )
    municipal_stats = school_stats.groupBy("ano", "id_municipio").agg(
        F.sum(size).alias("size"),
        pooled_mean.alias("mean"),
        between_sum_squares.alias("between_schools"),
        F.sum(size * F.col("variance")).alias("within_schools"),
    )
    components = {
        "entre_municipios": between_sum_squares,
        "entre_escolas": F.sum("between_schools"),
        "dentro_escolas": F.sum("within_schools"),
    }
    sums_of_squares = {"variancia_total": sum(components.values()), **components}
    return (
        with_territory(municipal_stats, municipalities)
        .groupBy("ano", "sigla_uf")
        .agg(
            F.sum(size).alias("alunos"),
            *[
                F.round(value / F.sum(size), 6).alias(name)
                for name, value in sums_of_squares.items()
            ],
        )
    )


def _poisson_draw(random_long: Column) -> Column:
    """Convert a uniform 64-bit integer to a Poisson sample with mean 1."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    thresholds = [int((probability - 0.5) * 2**64) for probability in cdf]
    draw = F.when(random_long < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        draw = draw.when(random_long < threshold, count)
    return draw.otherwise(len(thresholds))


def estimate_standard_errors(
    pupils: DataFrame,
    municipalities: DataFrame,
    num_resamples: int = RESAMPLES,
    by_size: bool = False,
) -> DataFrame:
    """Estimate the literacy rate and its school-level bootstrap standard error by year and state.

    By default, the error is the unweighted standard deviation of the resampled rates. With
    ``by_size``, each deviation is scaled by its resample's relative weight, so small resamples that
    omit a dominant school do not inflate the error.
    """
    is_original = F.col("resample") == 0
    original_rate, original_size = (
        F.max(F.when(is_original, F.col(column))) for column in ("rate", "size")
    )
    statistic = F.col("rate")
    if by_size:
        state_window = Window.partitionBy("ano", "sigla_uf")
        statistic = (
            (statistic - original_rate.over(state_window))
            * F.col("size")
            / original_size.over(state_window)
        )
    has_enough_schools = F.max("schools") >= MIN_SCHOOLS_FOR_ERROR
    return (
        bootstrap_rates(pupils, municipalities, num_resamples)
        .withColumn("value", F.when(~is_original, statistic))
        .groupBy("ano", "sigla_uf")
        .agg(
            F.max("schools").alias("escolas"),
            original_rate.alias("taxa"),
            F.when(has_enough_schools, F.stddev_samp("value")).alias("erro_padrao"),
        )
    )


def bootstrap_rates(
    pupils: DataFrame, municipalities: DataFrame, num_resamples: int
) -> DataFrame:
    """Compute the rate by year, state and school-level resample. Resample 0 is the original data.

    Uses the Poisson bootstrap, drawing each school's count from a hash of its key and the resample
    number. Schools are therefore sampled independently, and task retries are deterministic.
    """
    schools = with_territory(
        aggregate_weights(pupils, "id_escola"), municipalities
    ).withColumn(
        "seed", F.xxhash64("ano", "id_municipio", F.isnull("id_municipio"), "id_escola")
    )
    draw_count = F.when(F.col("resample") == 0, 1).otherwise(
        _poisson_draw(F.col("random"))
    )
    total_literate_weight = F.sum(F.col("times") * F.col("literate_weight"))
    total_weight = F.sum(F.col("times") * F.col("weight"))
    return (
        schools.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("random", F.xxhash64("seed", "resample"))
        .withColumn("times", draw_count)
        .groupBy("ano", "sigla_uf", "resample")
        .agg(
            F.count("*").alias("schools"),
            percent(total_literate_weight, total_weight).alias("rate"),
            total_weight.alias("size"),
        )
    )


def school_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Return each school's score statistics and rank within its municipality."""
    return rank_schools(*read_tables(spark, location, "bronze.alunos"))


def score_variance_split(spark: SparkSession, location: str) -> DataFrame:
    """Return state score variance between municipalities, between schools and within schools."""
    return decompose_variance(*read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES))


def bootstrap_rate_error(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's pupil-based rate and standard error, to distinguish change from noise."""
    return estimate_standard_errors(
        *read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES)
    )
