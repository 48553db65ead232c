"""Year-over-year changes and inequality metrics for municipal literacy rates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.analysis.panel import (
    SERIES_KEY,
    deduplicate_results,
    join_municipality_directory,
)
from cartilha.functions.measures import is_valid_rate, percentage_point_diff
from cartilha.operators.ordered import OrderedGroups, group_sum, rank, sum_before
from cartilha.plans.catalog import read_tables
from cartilha.plans.silver import RESULT_KEY
from cartilha.session import materialize

_RATE = "taxa_alfabetizacao"


def compute_yearly_changes(results: DataFrame) -> DataFrame:
    """Rank deduplicated results nationally and compare with the previous year's rate and rank."""
    rates = materialize(
        results.select(*RESULT_KEY, _RATE, (-F.col(_RATE)).alias("best_first"))
    )
    ranking_groups = OrderedGroups(rates, ["ano", "serie", "rede"], "best_first")
    ranked = ranking_groups.scan(rates, posicao=rank())

    # Results are deduplicated, so each window partition has one row per year.
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    is_consecutive_year = F.lag("ano").over(year_window) + 1 == F.col("ano")
    with_previous = ranked.withColumns(
        {
            "taxa_anterior": F.when(
                is_consecutive_year, F.lag(_RATE).over(year_window)
            ),
            "posicao_anterior": F.when(
                is_consecutive_year, F.lag("posicao").over(year_window)
            ),
        }
    )
    rate_change = percentage_point_diff(_RATE, "taxa_anterior").alias("variacao_pontos")
    return with_previous.select(
        *RESULT_KEY, _RATE, "taxa_anterior", rate_change, "posicao", "posicao_anterior"
    )


def compute_rate_inequality(results: DataFrame) -> DataFrame:
    """Compute the rate mean, exact quantiles and Gini index by year, region, grade and network.

    Uses cumulative counts of the distinct rates to avoid pairwise comparisons.
    """
    keys = ["ano", "nome_regiao", "serie", "rede"]
    frequencies = materialize(
        results.filter(is_valid_rate(_RATE)).groupBy(*keys, _RATE).count()
    )
    cumulative_counts = OrderedGroups(frequencies, keys, _RATE).scan(
        frequencies, below=sum_before("count"), size=group_sum("count")
    )
    rate, count, count_below, group_size = map(F.col, (_RATE, "count", "below", "size"))

    def quantile(probability: float) -> Column:
        index = probability * (group_size - 1)
        lower, upper = (
            F.max(F.when(count_below <= fn(index), rate)) for fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * F.max(index - F.floor(index))

    # In the sum of pairwise differences, each rate is added once per lower rate and subtracted
    # once per higher rate.
    diff_sum = F.sum(rate * count * (count_below - (group_size - count_below - count)))
    rate_sum = F.sum(rate * count)
    return cumulative_counts.groupBy(*keys).agg(
        F.sum(count).alias("municipios"),
        (rate_sum / F.sum(count)).alias("media"),
        quantile(0.1).alias("p10"),
        quantile(0.5).alias("mediana"),
        quantile(0.9).alias("p90"),
        F.coalesce(F.try_divide(diff_sum, F.sum(count) * rate_sum), F.lit(0.0)).alias(
            "gini"
        ),
    )


def year_over_year_change(spark: SparkSession, location: str) -> DataFrame:
    """Report the year-over-year change in rate and national rank for each municipal result."""
    results = deduplicate_results(
        *read_tables(spark, location, "silver.indicador_municipio")
    )
    return compute_yearly_changes(results)


def municipal_rate_inequality(spark: SparkSession, location: str) -> DataFrame:
    """Report the inequality of municipal rates within each region and network."""
    table_names = ("silver.indicador_municipio", "silver.dim_municipio")
    results, municipalities = read_tables(spark, location, *table_names)
    return compute_rate_inequality(
        join_municipality_directory(deduplicate_results(results), municipalities)
    )
