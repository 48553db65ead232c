"""Batch pipeline from the sources to gold, with every stage timed and logged."""

import time
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import CYCLE_CLOSE, FAILURE, OK
from cartilha.functions.times import to_utc
from cartilha.jobs.bronze import load_day
from cartilha.jobs.ingest import extract
from cartilha.lake import Lake
from cartilha.monitoring.volumes import count_table_rows
from cartilha.operators.reshape import create_literal_df
from cartilha.plans.build import rebuild_gold, rebuild_silver
from cartilha.quality.rules import evaluate_and_log_rules
from cartilha.session import logger
from cartilha.sources import schemas
from cartilha.sources.names import QUALITY_LOG, RUN_LOG


class StageFailedError(RuntimeError):
    """Raised when a stage fails and aborts the run.

    The failure is recorded in the run log, and the original exception is chained.
    """

    def __init__(self, run_id: str, stage: str):
        super().__init__(f"Run {run_id} stopped at stage {stage}.")
        self.run_id = run_id
        self.stage = stage


def run_id(started_at: datetime) -> str:
    """Build a chronologically sortable run ID from the UTC start time."""
    return to_utc(started_at).strftime("%Y%m%d_%H%M%S")


def run_batch(
    lake: Lake, source: str, started_at: datetime, skip_extraction: bool = False
) -> DataFrame:
    """Run the stages in order and return table row counts, raising on the first failure.

    Each stage reads the previous stage's stored output and overwrites its own, so a failed run
    can be recovered by rerunning it. Set ``skip_extraction`` to reuse the lake's landing folder.
    """
    started_at = to_utc(started_at)
    landing_dir = lake.path("landing")
    stages: dict[str, Callable[[], object]] = {
        "ingestao_batch": lambda: extract(
            lake.spark, source, landing_dir, lake.path("samples")
        ),
        "camada_bronze": lambda: load_day(lake, landing_dir, started_at.date()),
        "camada_silver": lambda: rebuild_silver(lake),
        "qualidade_dados": lambda: evaluate_and_log_rules(lake, started_at),
        "camada_gold": lambda: rebuild_gold(lake),
    }
    if skip_extraction:
        del stages["ingestao_batch"]

    run_timer_start = time.monotonic()
    for stage, run_stage in stages.items():
        stage_timer_start = time.monotonic()
        status = FAILURE
        try:
            run_stage()
            status = OK
        except Exception as error:
            raise StageFailedError(run_id(started_at), stage) from error
        finally:
            elapsed_seconds = round(time.monotonic() - stage_timer_start, 1)
            stage_started_at = started_at + timedelta(
                seconds=stage_timer_start - run_timer_start
            )
            log_entry = (
                run_id(started_at),
                stage,
                status,
                elapsed_seconds,
                stage_started_at,
            )
            logger.info("Run %s, stage %s: %s after %.1f s", *log_entry[:4])
            lake.append(
                RUN_LOG,
                create_literal_df(lake.spark, [log_entry], schemas.RUN_LOG_SCHEMA),
            )
    return count_table_rows(lake)


def build_run_report(
    lake: Lake, started_at: datetime, row_counts: DataFrame
) -> DataFrame:
    """Combine table row counts with the run's counts of successful stages and non-OK checks."""
    is_ok = F.col("status") == OK
    stage_log = lake.read(RUN_LOG).filter(F.col("id_execucao") == run_id(started_at))
    quality_log = lake.read(QUALITY_LOG).filter(
        F.col("data_execucao") == F.lit(to_utc(started_at))
    )
    return row_counts.select(
        F.lit(run_id(started_at)).alias("id_execucao"),
        "tabela",
        "linhas",
        stage_log.select(F.count_if(is_ok)).scalar().alias("etapas_ok"),
        quality_log.select(F.count_if(~is_ok)).scalar().alias("regras_com_problema"),
    )


def run_monitored_pipeline(
    spark: SparkSession,
    source: str,
    lake_root: str | None = None,
    started_at: datetime = CYCLE_CLOSE,
    skip_extraction: bool = False,
) -> DataFrame:
    """Take a source folder all the way to gold under monitoring, and report on the run.

    The run uses the events that the lake has and adds none; that is the consumer's job.
    """
    lake = Lake(spark, lake_root)
    return build_run_report(
        lake, started_at, run_batch(lake, source, started_at, skip_extraction)
    )
