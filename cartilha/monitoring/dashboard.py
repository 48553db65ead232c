"""Operations dashboard with three summary panels built from the run log and the quality log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.monitoring import incidents, runs
from cartilha.operators.reshape import union_with_tag
from cartilha.plans.catalog import read_tables
from cartilha.sources.names import QUALITY_LOG, RUN_LOG


def build_dashboard(run_log: DataFrame, quality_log: DataFrame) -> DataFrame:
    """Union the stage latency, recent incident and latest run panels, numbering rows per panel.

    The logs are first reduced to one row per stage, twenty incidents and a single run.
    """
    panels = union_with_tag(
        {
            "latencia": runs.summarise_stage_latency(run_log),
            "incidentes": incidents.get_latest_incidents(quality_log),
            "ultima_execucao": runs.get_latest_run(run_log),
        },
        "painel",
    )
    # Within a panel, the other panels' columns are null, so one sort order works for all three.
    panel_window = Window.partitionBy("painel").orderBy(
        F.desc("duracao_media_s"),
        "inicio",
        "etapa",
        *incidents.newest_first(),
        "duracao_segundos",
    )
    return panels.select(
        "painel",
        F.row_number().over(panel_window).alias("posicao"),
        "etapa",
        "execucoes",
        "duracao_media_s",
        "duracao_maxima_s",
        "falhas",
        "dia",
        *incidents.CHECK_RESULT_COLUMNS,
        "duracao_segundos",
    )


def monitoring_dashboard(spark: SparkSession, location: str) -> DataFrame:
    """Build the three monitoring panels from the stored run log and quality log."""
    return build_dashboard(*read_tables(spark, location, RUN_LOG, QUALITY_LOG))
