"""The silver layer: typed, decoded and joined tables.

Silver cleans values but does not filter out data quality issues. Duplicate keys, unknown codes and
out-of-range rates are retained so that the quality rules can count them.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.numbers import as_double, as_long
from cartilha.functions.text import as_text, state_code, strip
from cartilha.operators.joins import (
    attach_targets,
    decode,
    enrich,
    merge_update,
    prepare_for_skew_join,
)
from cartilha.operators.reshape import project_columns, unpivot_years
from cartilha.operators.rows import latest_per_key, drop_null_rows
from cartilha.plans.events import EVENT_KEY
from cartilha.sources.schemas import TARGET_COLUMNS

RESULT_KEY = ("ano", "id_municipio", "serie", "rede")
PUPIL_KEY = ("ano", "id_aluno")
TERRITORY_COLUMNS = ("nome_municipio", "sigla_uf", "nome_regiao")
INTEGRATED_ORDER = ("sigla_uf", "id_municipio")

# Maps each source table to its dictionary scope and its coded columns.
CODED_COLUMNS = {
    "alunos": ("alunos", ("serie", "rede", "presenca", "alfabetizado")),
    "indicador_municipio": ("municipio", ("serie", "rede")),
    "indicador_uf": ("uf", ("serie", "rede")),
}

# Maps integrated table columns to their source event columns, in order of precedence.
_EVENT_COLUMNS = {
    "timestamp_evento_recente": "timestamp_evento",
    "taxa_evento_recente": "taxa_alfabetizacao_evento",
}


def municipality_dim(directory: DataFrame) -> DataFrame:
    """Clean and deduplicate the municipality directory. A code may still have multiple rows."""
    return project_columns(
        drop_null_rows(directory, "id_municipio"),
        id_municipio=as_text("id_municipio"),
        nome_municipio=strip("nome"),
        sigla_uf=state_code("sigla_uf"),
        nome_regiao=strip("nome_regiao"),
    ).distinct()


def state_dim(directory: DataFrame) -> DataFrame:
    """Clean and deduplicate the state directory."""
    return project_columns(
        drop_null_rows(directory, "sigla"),
        sigla_uf=state_code("sigla"),
        nome_uf=strip("nome"),
        nome_regiao=strip("regiao"),
    ).distinct()


def get_unique_territories(municipalities: DataFrame) -> DataFrame:
    """Return one state and one region per municipality, to avoid join fan-out.

    Conflicting values in the dimension are resolved by taking the minimum.
    """
    return municipalities.groupBy("id_municipio").agg(
        F.min("sigla_uf").alias("sigla_uf"), F.min("nome_regiao").alias("nome_regiao")
    )


def _clean_results(raw: DataFrame, **territory_columns: Column) -> DataFrame:
    return project_columns(
        drop_null_rows(raw, *territory_columns, "taxa_alfabetizacao"),
        ano=as_long("ano"),
        **territory_columns,
        serie="serie",
        rede="rede",
        taxa_alfabetizacao=as_double("taxa_alfabetizacao"),
        media_portugues=as_double("media_portugues"),
    )


def municipality_indicator(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Clean municipal results, drop rows with a null code or rate, and decode grade and network."""
    results = _clean_results(raw, id_municipio=as_text("id_municipio"))
    return decode(results, dictionary, *CODED_COLUMNS["indicador_municipio"])


def state_indicator(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Clean state results, drop rows with a null code or rate, and decode grade and network."""
    results = _clean_results(raw, sigla_uf=state_code("sigla_uf"))
    return decode(results, dictionary, *CODED_COLUMNS["indicador_uf"])


def _unpivot_targets(raw: DataFrame, **territory_columns: Column) -> DataFrame:
    id_cols = {
        "ano_base": as_long("ano"),
        **territory_columns,
        "rede": as_text("rede"),
        "taxa_alfabetizacao_base": as_double("taxa_alfabetizacao"),
    }
    return unpivot_years(
        raw.withColumns(id_cols), list(id_cols), TARGET_COLUMNS, "ano_meta", "meta_taxa"
    )


def municipality_targets(raw: DataFrame) -> DataFrame:
    """Unpivot municipal targets by vintage (``ano_base``) and target year (``ano_meta``)."""
    return _unpivot_targets(
        drop_null_rows(raw, "id_municipio"), id_municipio=as_text("id_municipio")
    )


def state_targets(raw: DataFrame) -> DataFrame:
    """Unpivot state targets to one row per vintage and target year."""
    return _unpivot_targets(
        drop_null_rows(raw, "sigla_uf"), sigla_uf=state_code("sigla_uf")
    )


def national_targets(raw: DataFrame) -> DataFrame:
    """Unpivot national targets to one row per vintage and target year."""
    return _unpivot_targets(raw)


def filter_due_targets(
    targets: DataFrame, results: DataFrame, years_ahead: int = 0
) -> DataFrame:
    """Keep targets for years up to the latest result year plus ``years_ahead``.

    Most targets are for later years and cannot match, so they are filtered out before any shuffle.
    """
    return targets.filter(
        F.col("ano_meta") - years_ahead <= results.select(F.max("ano")).scalar()
    )


def get_latest_targets(targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest vintage per key and target year, breaking ties by highest target value.

    If ``rede`` is among the keys it is returned in lower case, since its casing varies.
    """
    normalized = targets.withColumn("rede", F.lower("rede"))
    return latest_per_key(normalized, [*keys, "ano_meta"], ["ano_base", "meta_taxa"])


def pupils(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Clean and decode test records with a non-null pupil ID, including those of absent pupils."""
    scope, coded_columns = CODED_COLUMNS["alunos"]
    records = project_columns(
        drop_null_rows(raw, "id_aluno"),
        ano=as_long("ano"),
        id_municipio=as_text("id_municipio"),
        id_escola=as_text("id_escola"),
        id_aluno=as_text("id_aluno"),
        **{column: column for column in coded_columns},
        proficiencia=as_double("proficiencia"),
        peso_aluno=as_double("peso_aluno"),
    )
    return decode(records, dictionary, scope, coded_columns)


def integrate_results(
    results: DataFrame,
    municipalities: DataFrame,
    targets: DataFrame,
    vintage: Literal["all", "latest"] = "all",
) -> DataFrame:
    """Join municipal results to their territory and that year's target, leaving event columns null.

    Targets are republished every year. By default a result appears once per vintage, which keeps
    revisions visible; with ``vintage="latest"`` it is joined to the latest target only.
    """
    targets = filter_due_targets(targets, results)
    if vintage == "latest":
        targets = get_latest_targets(targets, ["id_municipio", "rede"])
    elif vintage != "all":
        raise ValueError(f"vintage must be 'all' or 'latest', not {vintage!r}.")
    enriched = enrich(results, municipalities, "id_municipio", TERRITORY_COLUMNS)
    return attach_targets(enriched, targets, "id_municipio", "left").select(
        "ano",
        "id_municipio",
        *TERRITORY_COLUMNS,
        "serie",
        "rede",
        "taxa_alfabetizacao",
        "media_portugues",
        F.col("meta_taxa").alias("meta_taxa_ano"),
        F.lit(None).cast("double").alias("taxa_evento_recente"),
        F.lit(None).cast("timestamp").alias("timestamp_evento_recente"),
    )


def apply_events(
    integrated: DataFrame, events: DataFrame, only_newer: bool = False
) -> DataFrame:
    """Merge each latest event into all rows for its municipality and year, keeping published rates.

    Use ``only_newer`` when ``events`` is an incremental batch: an existing event is then kept if
    it takes precedence over the incoming one.
    """
    return merge_update(
        integrated, events, EVENT_KEY, _EVENT_COLUMNS, only_if_greater=only_newer
    )


def integrate_with_events(
    results: DataFrame, municipalities: DataFrame, targets: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the integrated table with events applied, so that a rebuild writes it only once."""
    return apply_events(
        integrate_results(results, municipalities, targets),
        prepare_for_skew_join(events),
    )
