"""The municipal panel: the base table for most analyses, with exactly one row per result key.

The integrated table repeats each result for every target vintage and directory entry. That is
useful for auditing but would bias counts and means, so the panel deduplicates each input.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.joins import attach_targets, enrich
from cartilha.operators.reshape import with_gap
from cartilha.operators.rows import (
    ascending,
    first_per_key,
    latest_per_key,
    drop_null_rows,
)
from cartilha.plans.catalog import read_tables
from cartilha.plans.silver import (
    RESULT_KEY,
    TERRITORY_COLUMNS,
    get_latest_targets,
    filter_due_targets,
)

SERIES_KEY = ("id_municipio", "serie", "rede")

_MEASURES = ("taxa_alfabetizacao", "media_portugues")


def deduplicate_results(results: DataFrame) -> DataFrame:
    """Keep one municipal result per non-null key, preferring the highest rate, then mean score."""
    return latest_per_key(
        drop_null_rows(results, *RESULT_KEY), [*SERIES_KEY, "ano"], _MEASURES
    )


def join_municipality_directory(
    results: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Add name, state and region from each municipality's first directory entry in sort order."""
    lookup = first_per_key(
        municipalities, ["id_municipio"], ascending(*TERRITORY_COLUMNS)
    )
    return enrich(results, lookup, "id_municipio", TERRITORY_COLUMNS)


def build_panel(
    results: DataFrame, municipalities: DataFrame, targets: DataFrame
) -> DataFrame:
    """Join each deduplicated result to one directory entry and its year's effective target."""
    effective_targets = get_latest_targets(
        filter_due_targets(targets, results), ["id_municipio", "rede"]
    )
    results_with_targets = attach_targets(
        deduplicate_results(results), effective_targets, "id_municipio", "left"
    )
    panel = join_municipality_directory(results_with_targets, municipalities).select(
        *RESULT_KEY, *TERRITORY_COLUMNS, *_MEASURES, "ano_base", "meta_taxa"
    )
    return with_gap(
        panel.withColumnRenamed("meta_taxa", "meta"), "taxa_alfabetizacao", "meta"
    )


def municipal_panel(spark: SparkSession, location: str) -> DataFrame:
    """Return result, territory, latest target and gap per year, municipality, grade and network."""
    input_tables = (
        "silver.indicador_municipio",
        "silver.dim_municipio",
        "silver.metas_municipio",
    )
    return build_panel(*read_tables(spark, location, *input_tables))
