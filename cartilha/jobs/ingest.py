"""Extract the nine source tables to a landing folder without transforming them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import union_by_name
from cartilha.session import run_concurrently, new_scratch_path
from cartilha.sources import files, schemas
from cartilha.sources.folder import (
    CATALOG_PREFIX,
    export_sample,
    read_source,
    table_path,
    write_landing,
)

# The published directory tables have many unused columns, so select only the declared ones.
_PROJECTED_TABLES = ("diretorio_municipio", "diretorio_uf")


class ExtractResult(NamedTuple):
    """The landing data and CSV sample written for one source table."""

    name: str
    landed: DataFrame
    sample: DataFrame


def extract(
    spark: SparkSession, source: str, landing_dir: str, samples_dir: str
) -> list[ExtractResult]:
    """Overwrite every table's extract and CSV sample.

    All sources are opened before anything is written, so a missing source fails the job and
    leaves the previous extract intact.
    """
    is_folder = not source.startswith(CATALOG_PREFIX)
    if is_folder and files.qualify_path(spark, source) == files.qualify_path(
        spark, landing_dir
    ):
        raise ValueError("The landing folder must not be the source folder.")

    def open_source(name: str) -> tuple[str, DataFrame]:
        columns = (
            schemas.column_names(schemas.SOURCE_SCHEMAS[name])
            if name in _PROJECTED_TABLES
            else None
        )
        return name, read_source(spark, source, name, columns)

    tables = dict(run_concurrently(spark, open_source, schemas.SOURCE_SCHEMAS))

    def write_extract(name: str) -> ExtractResult:
        source_path = (
            table_path(source, name)
            if is_folder and name not in _PROJECTED_TABLES
            else None
        )
        landing_df = write_landing(tables[name], landing_dir, name, source_path)
        return ExtractResult(
            name, landing_df, export_sample(landing_df, samples_dir, name)
        )

    return run_concurrently(spark, write_extract, tables)


def ingest_sources(
    spark: SparkSession,
    source: str,
    landing_dir: str | None = None,
    samples_dir: str | None = None,
) -> DataFrame:
    """Extract the sources and report row, column and sample counts from the written files.

    Each output location defaults to a new scratch folder.
    """
    extracts = extract(
        spark,
        str(source),
        landing_dir or new_scratch_path(spark),
        samples_dir or new_scratch_path(spark),
    )
    counts = union_by_name(
        df.agg(F.count("*").alias(metric)).select(
            F.lit(name).alias("tabela"), F.lit(len(df.columns)).alias("colunas"), metric
        )
        for name, landing_df, sample_df in extracts
        for metric, df in (("linhas", landing_df), ("linhas_amostra", sample_df))
    )
    metrics = ("linhas", "colunas", "linhas_amostra")
    return counts.groupBy("tabela").agg(
        *[F.max(metric).alias(metric) for metric in metrics]
    )
