"""Gold layer transformations: the dashboard tables and the two standard reports built on them.

State and national figures are published separately; they are not aggregated from municipal figures.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import COUNTRY_KEY, COUNTRY_NAME, LITERACY_CUTOFF
from cartilha.functions.measures import weighted_literacy_rate
from cartilha.operators.joins import attach_targets, enrich
from cartilha.operators.reshape import union_with_tag, with_gap
from cartilha.operators.rows import ascending, first_per_key, drop_null_rows, top_k
from cartilha.plans.silver import TERRITORY_COLUMNS

_COMPARISON_COLUMNS = ("ano", "chave", "nome", "sigla_uf", "rede", "resultado", "meta")
_SERIES_COLUMNS = (
    "chave",
    "nome",
    "sigla_uf",
    "ano",
    "serie",
    "rede",
    "taxa_alfabetizacao",
)


def current_indicator(integrated: DataFrame) -> DataFrame:
    """Return the latest result per municipality, grade and network, with its year's latest event."""
    tiebreakers = ascending(*TERRITORY_COLUMNS, "taxa_alfabetizacao", "media_portugues")
    return first_per_key(
        integrated.drop("meta_taxa_ano"),
        keys=["id_municipio", "serie", "rede"],
        order_by=[F.desc_nulls_last("ano"), *tiebreakers],
    )


def _to_municipal_level(integrated: DataFrame) -> DataFrame:
    return integrated.withColumnsRenamed(
        {
            "id_municipio": "chave",
            "nome_municipio": "nome",
            "meta_taxa_ano": "meta_taxa",
        }
    )


def _to_state_level(results: DataFrame, states: DataFrame) -> DataFrame:
    enriched_df = enrich(
        results, states.withColumnRenamed("nome_uf", "nome"), "sigla_uf", ["nome"]
    )
    return enriched_df.withColumn("chave", F.col("sigla_uf"))


def _to_national_level(targets: DataFrame) -> DataFrame:
    # The observed national rate is published only as the baseline of each target vintage.
    null_string = F.lit(None).cast("string")
    return targets.withColumnsRenamed(
        {"ano_base": "ano", "taxa_alfabetizacao_base": "taxa_alfabetizacao"}
    ).withColumns(
        {
            "chave": F.lit(COUNTRY_KEY),
            "nome": F.lit(COUNTRY_NAME),
            "sigla_uf": null_string,
            "serie": null_string,
        }
    )


def _compare(level_df: DataFrame) -> DataFrame:
    renamed_df = level_df.withColumnsRenamed(
        {"taxa_alfabetizacao": "resultado", "meta_taxa": "meta"}
    )
    return with_gap(
        drop_null_rows(renamed_df, "meta").select(*_COMPARISON_COLUMNS),
        "resultado",
        "meta",
    )


def build_municipal_comparison(integrated: DataFrame) -> DataFrame:
    """Build the municipal level of ``target_vs_result``."""
    return _compare(_to_municipal_level(integrated))


def target_vs_result(
    integrated: DataFrame,
    state_results: DataFrame,
    state_targets: DataFrame,
    states: DataFrame,
    national_targets: DataFrame,
    network_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the gap for every municipal, state and national result that has a target.

    Municipal and state results join to every vintage of their target; a national result joins only
    to its own vintage. State networks match by name unless remapped in ``network_aliases``.
    """
    state_joined_df = attach_targets(
        state_results, state_targets, "sigla_uf", "inner", network_aliases
    )
    base_year_targets_df = national_targets.filter(
        F.col("ano_meta") == F.col("ano_base")
    )
    return union_with_tag(
        {
            "municipio": build_municipal_comparison(integrated),
            "uf": _compare(_to_state_level(state_joined_df, states)),
            "brasil": _compare(_to_national_level(base_year_targets_df)),
        }
    )


def build_national_series(national_targets: DataFrame) -> DataFrame:
    """Build the national level of ``time_series``."""
    return _to_national_level(national_targets).select(*_SERIES_COLUMNS).distinct()


def time_series(
    integrated: DataFrame,
    state_results: DataFrame,
    states: DataFrame,
    national_targets: DataFrame,
) -> DataFrame:
    """Union the yearly municipal, state and national rates into one table."""
    return union_with_tag(
        {
            "municipio": _to_municipal_level(integrated).select(*_SERIES_COLUMNS),
            "uf": _to_state_level(state_results, states).select(*_SERIES_COLUMNS),
            "brasil": build_national_series(national_targets),
        }
    )


def proficiency_summary(
    pupils: DataFrame, municipalities: DataFrame, cutoff: int = LITERACY_CUTOFF
) -> DataFrame:
    """Compute pupil count, mean score and weighted literacy rate by year, municipality and network.

    Only pupils with a score are included. They are aggregated before the dimension join, so it sees
    one row per group. If the dimension has duplicate rows for a municipality's name and state, the
    pupil count is multiplied by the number of those rows.
    """
    rate_col = f"pct_acima_corte_{cutoff}"
    summary_df = (
        drop_null_rows(pupils, "proficiencia")
        .groupBy("ano", "id_municipio", "rede")
        .agg(
            F.count("*").alias("pupils"),
            F.round(F.avg("proficiencia"), 1).alias("proficiencia_media"),
            F.round(weighted_literacy_rate(cutoff=cutoff), 2).alias(rate_col),
        )
    )
    dim_counts_df = municipalities.groupBy(
        "id_municipio", "nome_municipio", "sigla_uf"
    ).count()
    return summary_df.join(dim_counts_df, "id_municipio", "left").select(
        "ano",
        "id_municipio",
        "nome_municipio",
        "sigla_uf",
        "rede",
        (F.col("pupils") * F.coalesce("count", F.lit(1))).alias("alunos_avaliados"),
        "proficiencia_media",
        rate_col,
    )


def filter_level(df: DataFrame, level: str) -> DataFrame:
    """Filter a multi-level gold table to one territorial level."""
    return df.filter(F.col("nivel") == level).drop("nivel")


def get_largest_gaps(comparison_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` results furthest below target, from one level of ``target_vs_result``."""
    detail_columns = ("nome", "sigla_uf", "rede", "ano", "resultado", "meta")
    gaps_df = drop_null_rows(comparison_df, "gap_pontos").select(
        *detail_columns, "gap_pontos"
    )
    return top_k(gaps_df, ascending("gap_pontos", *detail_columns), k, distinct=True)


def get_trend(series_df: DataFrame) -> DataFrame:
    """Return the rates from one territory's ``time_series``, sorted by year and network."""
    columns = ("ano", "rede", "taxa_alfabetizacao")
    return series_df.select(*columns).orderBy(*columns)
