"""Literacy target analysis: attainment, projections to 2030 and target revisions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.analysis.panel import SERIES_KEY, deduplicate_results, municipal_panel
from cartilha.domain import FINAL_TARGET_YEAR, MAX_RATE, MIN_RATE, PUBLIC_NETWORK_ALIAS
from cartilha.functions.measures import is_valid_rate, percentage_point_diff
from cartilha.functions.numbers import clamp, percent
from cartilha.operators.joins import attach_targets
from cartilha.operators.reshape import with_gap
from cartilha.operators.rows import ascending, drop_null_rows, top_k_per_key
from cartilha.plans.catalog import read_tables
from cartilha.plans.silver import get_latest_targets


def compute_state_gaps(
    results: DataFrame,
    targets: DataFrame,
    network_aliases: Mapping[str, str] = PUBLIC_NETWORK_ALIAS,
) -> DataFrame:
    """Compute each state result's gap to its latest target, dropping results with no target."""
    latest_targets = get_latest_targets(targets, ["sigla_uf", "rede"])
    joined = attach_targets(
        results, latest_targets, "sigla_uf", "inner", network_aliases
    ).select(
        "ano",
        "sigla_uf",
        "serie",
        "rede",
        "ano_base",
        F.col("taxa_alfabetizacao").alias("resultado"),
        F.col("meta_taxa").alias("meta"),
    )
    return with_gap(joined, "resultado", "meta")


def get_top_shortfalls(panel: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` panel rows furthest below target for each year and state."""
    shortfalls = drop_null_rows(panel, "sigla_uf").filter(F.col("gap_pontos") < 0)
    order_by = ascending("gap_pontos", *SERIES_KEY)
    return top_k_per_key(
        shortfalls, ["ano", "sigla_uf"], order_by, k, "posicao"
    ).select(
        "ano",
        "sigla_uf",
        "posicao",
        "id_municipio",
        "nome_municipio",
        "serie",
        "rede",
        "taxa_alfabetizacao",
        "meta",
        "gap_pontos",
    )


def compute_attainment(panel: DataFrame) -> DataFrame:
    """Aggregate municipal target attainment by year, state, grade and network."""
    shortfall = F.when(
        ~F.col("atingiu_meta"), F.col("meta") - F.col("taxa_alfabetizacao")
    )
    return (
        drop_null_rows(panel, "meta")
        .groupBy("ano", "sigla_uf", "serie", "rede")
        .agg(
            F.count("*").alias("municipios"),
            F.count_if("atingiu_meta").alias("atingiram"),
            percent(F.count_if("atingiu_meta"), F.count("*")).alias("pct_atingiram"),
            F.avg(shortfall).alias("deficit_medio"),
            F.min("gap_pontos").alias("pior_gap"),
        )
    )


def compute_target_pace(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each series' annual gain in points with the gain needed to meet its 2030 target.

    ``results`` must already be deduplicated.
    """
    rate_col = "taxa_alfabetizacao"
    trends = (
        results.filter((F.col("ano") < FINAL_TARGET_YEAR) & is_valid_rate(rate_col))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("anos"),
            F.max("ano").alias("ultimo_ano"),
            F.max_by(rate_col, "ano").alias("ultima_taxa"),
            F.regr_slope(rate_col, F.col("ano") - FINAL_TARGET_YEAR).alias("slope"),
        )
    )
    final_targets = targets.filter(F.col("ano_meta") == FINAL_TARGET_YEAR)
    trends_with_targets = attach_targets(
        trends.withColumn("ano", F.lit(FINAL_TARGET_YEAR)),
        get_latest_targets(final_targets, ["id_municipio", "rede"]),
        "id_municipio",
        "inner",
    )
    target = F.col("meta_taxa")
    last_rate = F.col("ultima_taxa")
    slope = F.col("slope")
    years_left = FINAL_TARGET_YEAR - F.col("ultimo_ano")
    projected_rate = F.round(
        clamp(last_rate + slope * years_left, MIN_RATE, MAX_RATE), 4
    )
    return trends_with_targets.select(
        *SERIES_KEY,
        "anos",
        "ultimo_ano",
        "ultima_taxa",
        target.alias("meta_2030"),
        F.round(slope, 4).alias("ritmo_observado"),
        F.round((target - last_rate) / years_left, 4).alias("ritmo_necessario"),
        projected_rate.alias("projecao_2030"),
        (projected_rate >= target).alias("no_ritmo"),
    )


def find_target_revisions(targets: DataFrame) -> DataFrame:
    """Return the municipal targets whose value changed from the previous base year."""
    target_key = ["id_municipio", "rede", "ano_meta"]
    target_versions = (
        drop_null_rows(targets, "ano_base", "rede")
        .withColumn("rede", F.lower("rede"))
        .groupBy(*target_key, "ano_base")
        .agg(F.max("meta_taxa").alias("meta"))
    )
    # After the aggregation, each window partition has one row per base year.
    version_window = Window.partitionBy(*target_key).orderBy("ano_base")
    with_previous = target_versions.select(
        *target_key,
        "ano_base",
        F.lag("ano_base").over(version_window).alias("ano_base_anterior"),
        "meta",
        F.lag("meta").over(version_window).alias("meta_anterior"),
    )
    revisions = with_previous.filter(F.col("meta") != F.col("meta_anterior"))
    return revisions.withColumn(
        "revisao_pontos", percentage_point_diff("meta", "meta_anterior")
    )


def state_target_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Compare state results with their latest targets, resolving public network name aliases."""
    return compute_state_gaps(
        *read_tables(spark, location, "silver.indicador_uf", "silver.metas_uf")
    )


def largest_gaps_per_state(spark: SparkSession, location: str) -> DataFrame:
    """Each state's ten municipal results furthest below target, year by year."""
    return get_top_shortfalls(municipal_panel(spark, location))


def target_attainment_by_state(spark: SparkSession, location: str) -> DataFrame:
    """Report each state's share of municipalities on target and the shortfall of the rest."""
    return compute_attainment(municipal_panel(spark, location))


def pace_to_2030(spark: SparkSession, location: str) -> DataFrame:
    """Project whether each municipality will meet its 2030 target on its observed trend."""
    table_names = ("silver.indicador_municipio", "silver.metas_municipio")
    results, targets = read_tables(spark, location, *table_names)
    return compute_target_pace(deduplicate_results(results), targets)


def target_revisions(spark: SparkSession, location: str) -> DataFrame:
    """List changes to municipal targets between base years, in percentage points."""
    return find_target_revisions(
        *read_tables(spark, location, "silver.metas_municipio")
    )
