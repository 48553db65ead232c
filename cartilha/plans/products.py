"""Entry points for each silver and gold table and the reports built on them.

``location`` is a lake or a source folder. Each table job replaces a single table in the lake chosen
by ``catalog.open_for_writing`` and returns the stored rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartilha.domain import CYCLE_CLOSE
from cartilha.lake import Lake
from cartilha.plans import build, events, gold
from cartilha.plans.catalog import open_for_writing, open_tables
from cartilha.sources.names import BRONZE_EVENTS, INTEGRATED

type Root = str | None


def _replace(
    spark: SparkSession, location: str, lake_root: Root, name: str
) -> DataFrame:
    tables, lake = open_for_writing(spark, location, lake_root)
    build.rebuild_tables(lake, [name], tables)
    return lake.read(name)


def parse_event_messages(spark: SparkSession, location: str) -> DataFrame:
    """Return every queue delivery as a typed event, including malformed messages."""
    return open_tables(spark, location).read(BRONZE_EVENTS).drop("dt")


def compacted_event_queue(
    spark: SparkSession, location: str, now: datetime = CYCLE_CLOSE
) -> DataFrame:
    """Encode the latest updates as queue messages to bootstrap a consumer without a full replay."""
    return events.encode_updates(
        open_tables(spark, location).read("silver.eventos_indicador"), now
    )


def silver_municipality_dim(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the cleaned municipality dimension."""
    return _replace(spark, location, lake_root, "silver.dim_municipio")


def silver_state_dim(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the cleaned state dimension."""
    return _replace(spark, location, lake_root, "silver.dim_uf")


def silver_municipality_indicator(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the published municipal results with grade and network codes mapped to labels."""
    return _replace(spark, location, lake_root, "silver.indicador_municipio")


def silver_state_indicator(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the published state results with grade and network codes mapped to labels."""
    return _replace(spark, location, lake_root, "silver.indicador_uf")


def silver_municipality_targets(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the municipal targets in long format, so they can be joined to results by year."""
    return _replace(spark, location, lake_root, "silver.metas_municipio")


def silver_state_targets(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the state targets in long format."""
    return _replace(spark, location, lake_root, "silver.metas_uf")


def silver_national_targets(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the national targets in long format."""
    return _replace(spark, location, lake_root, "silver.metas_brasil")


def silver_pupils(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the decoded pupil records, clustered by municipality."""
    return _replace(spark, location, lake_root, "silver.alunos")


def silver_latest_events(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the latest rate update per municipality and year."""
    return _replace(spark, location, lake_root, "silver.eventos_indicador")


def silver_integrated_indicator(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write municipal results joined to territory and target, ready for events to be merged in."""
    tables, lake = open_for_writing(spark, location, lake_root)
    build.rebuild_integrated_without_events(lake, tables)
    return lake.read(INTEGRATED)


def silver_merge_events(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Merge the latest events into the stored integrated table, creating it first if missing."""
    tables, lake = open_for_writing(spark, location, lake_root)
    if not lake.exists(INTEGRATED):
        build.rebuild_integrated_without_events(lake, tables)
    build.merge_events(lake, tables.read("silver.eventos_indicador"))
    return lake.read(INTEGRATED)


def gold_current_indicator(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the current snapshot for each municipality: its latest result and latest event."""
    return _replace(spark, location, lake_root, "gold.indicador_por_municipio")


def gold_target_vs_result(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the comparison of results to targets at municipal, state and national level."""
    return _replace(spark, location, lake_root, "gold.meta_vs_resultado")


def gold_time_series(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the yearly rates for all three territorial levels."""
    return _replace(spark, location, lake_root, "gold.evolucao_temporal")


def gold_proficiency_summary(
    spark: SparkSession, location: str, lake_root: Root = None
) -> DataFrame:
    """Write the mean score and weighted literacy rate per year, municipality and network."""
    return _replace(spark, location, lake_root, "gold.proficiencia_municipio")


def largest_target_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return the ten municipal results furthest below target, where support is most urgent."""
    tables = open_tables(spark, location)
    if isinstance(tables, Lake):
        return build.read_largest_gaps(tables)
    return gold.get_largest_gaps(
        gold.build_municipal_comparison(tables.read(INTEGRATED))
    )


def national_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the national literacy rate by year and network."""
    tables = open_tables(spark, location)
    if isinstance(tables, Lake):
        return build.read_national_trend(tables)
    return gold.get_trend(
        gold.build_national_series(tables.read("silver.metas_brasil"))
    )
