"""Catalog of table definitions, their dependencies and the providers that jobs read them from.

Jobs request tables by name, such as ``silver.alunos``. A lake returns the stored table, while a
source folder returns a lazy plan that derives it from the raw files. The same job can therefore run
on either.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartilha.lake import Lake
from cartilha.operators.reshape import create_literal_df
from cartilha.plans import events, gold, silver
from cartilha.sources import files, schemas
from cartilha.sources.folder import read_with_declared_schema, table_path
from cartilha.sources.names import BRONZE_EVENTS, INTEGRATED
from cartilha.sources.versions import cluster


@dataclass(frozen=True)
class TableDefinition:
    """A derived table's transformation, input tables and clustering columns.

    ``keeps_layout`` means the transformation preserves the partitioning of its first input.
    """

    transform: Callable[..., DataFrame]
    inputs: list[str]
    cluster_by: tuple[str, ...] = ()
    keeps_layout: bool = False

    def clustered(self, first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
        """Apply the transformation and return the result clustered for writing.

        Where possible, the input is clustered instead of the result. Range sampling then repeats
        only the scan, and short codes are shuffled instead of their labels.
        """
        if not self.keeps_layout:
            return cluster(self.transform(first_df, *other_dfs), self.cluster_by)
        result_df = self.transform(cluster(first_df, self.cluster_by), *other_dfs)
        return result_df.sortWithinPartitions(*self.cluster_by)


SILVER_TABLES = {
    "silver.dim_municipio": TableDefinition(
        silver.municipality_dim, ["bronze.diretorio_municipio"]
    ),
    "silver.dim_uf": TableDefinition(silver.state_dim, ["bronze.diretorio_uf"]),
    "silver.indicador_municipio": TableDefinition(
        silver.municipality_indicator,
        ["bronze.indicador_municipio", "bronze.dicionario"],
        cluster_by=("id_municipio",),
        keeps_layout=True,
    ),
    "silver.indicador_uf": TableDefinition(
        silver.state_indicator, ["bronze.indicador_uf", "bronze.dicionario"]
    ),
    "silver.metas_municipio": TableDefinition(
        silver.municipality_targets,
        ["bronze.meta_municipio"],
        cluster_by=("id_municipio",),
    ),
    "silver.metas_uf": TableDefinition(silver.state_targets, ["bronze.meta_uf"]),
    "silver.metas_brasil": TableDefinition(
        silver.national_targets, ["bronze.meta_brasil"]
    ),
    "silver.alunos": TableDefinition(
        silver.pupils,
        ["bronze.alunos", "bronze.dicionario"],
        cluster_by=("id_municipio",),
        keeps_layout=True,
    ),
    "silver.eventos_indicador": TableDefinition(events.latest_events, [BRONZE_EVENTS]),
    INTEGRATED: TableDefinition(
        silver.integrate_with_events,
        [
            "silver.indicador_municipio",
            "silver.dim_municipio",
            "silver.metas_municipio",
            "silver.eventos_indicador",
        ],
        cluster_by=silver.INTEGRATED_ORDER,
    ),
}

GOLD_TABLES = {
    "gold.indicador_por_municipio": TableDefinition(
        gold.current_indicator, [INTEGRATED], cluster_by=("sigla_uf",)
    ),
    "gold.meta_vs_resultado": TableDefinition(
        gold.target_vs_result,
        [
            INTEGRATED,
            "silver.indicador_uf",
            "silver.metas_uf",
            "silver.dim_uf",
            "silver.metas_brasil",
        ],
        cluster_by=("nivel", "sigla_uf"),
    ),
    # Each level is a separate union branch, so it gets its own files without clustering.
    "gold.evolucao_temporal": TableDefinition(
        gold.time_series,
        [INTEGRATED, "silver.indicador_uf", "silver.dim_uf", "silver.metas_brasil"],
    ),
    "gold.proficiencia_municipio": TableDefinition(
        gold.proficiency_summary,
        ["silver.alunos", "silver.dim_municipio"],
        cluster_by=("sigla_uf",),
    ),
}

TABLE_DEFINITIONS = SILVER_TABLES | GOLD_TABLES


class TableProvider(Protocol):
    """Interface for reading tables by name."""

    def read(self, name: str) -> DataFrame:
        """Read a table by its qualified name, ``layer.table``."""


class SourceViews:
    """All tables as lazy views over a source folder. Nothing is stored.

    The bronze events are the folder's decoded queue messages, or none if it has no such file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._views: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read a table by its qualified name, ``layer.table``."""
        if name not in self._views:
            self._views[name] = self._derive(name)
        return self._views[name]

    def _derive(self, name: str) -> DataFrame:
        if name in TABLE_DEFINITIONS:
            definition = TABLE_DEFINITIONS[name]
            return definition.transform(*map(self.read, definition.inputs))
        if name != BRONZE_EVENTS:
            return read_with_declared_schema(
                self.spark, self.folder, name.partition(".")[2]
            )
        if not files.exists(self.spark, table_path(self.folder, "mensagens_indicador")):
            return create_literal_df(self.spark, [], schemas.EVENTS_SCHEMA)
        return events.parse_events(
            read_with_declared_schema(self.spark, self.folder, "mensagens_indicador")
        )


def open_tables(spark: SparkSession, location: str) -> TableProvider:
    """The tables at a location, which is a lake or a source folder."""
    return Lake.found_at(spark, location) or SourceViews(spark, location)


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    """The named tables of a lake or a source folder."""
    tables = open_tables(spark, location)
    return [tables.read(name) for name in names]


def open_for_writing(
    spark: SparkSession, location: str, lake_root: str | None
) -> tuple[TableProvider, Lake]:
    """Return a job's input table provider and output lake.

    The output is ``lake_root`` if given, else the input if that is a lake, else a temporary lake.
    """
    tables = open_tables(spark, location)
    if lake_root is None and isinstance(tables, Lake):
        return tables, tables
    return tables, Lake(spark, lake_root)
