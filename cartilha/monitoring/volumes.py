"""Row counts of the tables used to monitor pipeline health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartilha.lake import READ_ERRORS, Lake
from cartilha.operators.reshape import create_literal_df
from cartilha.session import run_concurrently, logger

# The tables whose row counts are reported after each successful run.
MONITORED_TABLES = (
    "bronze.indicador_municipio",
    "bronze.alunos",
    "bronze.eventos_indicador",
    "silver.indicador_integrado",
    "gold.indicador_por_municipio",
    "gold.meta_vs_resultado",
    "gold.evolucao_temporal",
)


def count_table_rows(
    lake: Lake, table_names: Sequence[str] = MONITORED_TABLES
) -> DataFrame:
    """Count rows per table. Missing or unreadable tables get a null count instead of raising."""

    def get_row_count(table_name: str) -> tuple[str, bool, int | None]:
        try:
            if lake.exists(table_name):
                return table_name, True, lake.read(table_name).count()
        except READ_ERRORS as error:
            logger.warning("%s cannot be read: %s", table_name, error)
        return table_name, False, None

    row_counts = run_concurrently(lake.spark, get_row_count, table_names)
    return create_literal_df(
        lake.spark, row_counts, "tabela string, existe boolean, linhas bigint"
    )
