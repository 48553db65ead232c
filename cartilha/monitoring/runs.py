"""Reports on the run log, which has one row per executed stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import FAILURE, OK
from cartilha.operators.joins import materialize_lookup
from cartilha.operators.ordered import OrderedGroups, group_sum, sum_before
from cartilha.operators.rows import filter_to_max
from cartilha.plans.catalog import read_tables
from cartilha.sources.names import RUN_LOG

STAGE_COLUMNS = ("etapa", "status", "duracao_segundos")

# An execution is slow when it exceeds this multiple of the stage's median duration.
SLOW_FACTOR = 3


def summarise_stage_latency(run_log: DataFrame) -> DataFrame:
    """Aggregate executions, mean and max duration, and failures by stage, including failed runs."""
    return run_log.groupBy("etapa").agg(
        F.count("*").alias("execucoes"),
        F.round(F.avg("duracao_segundos"), 1).alias("duracao_media_s"),
        F.round(F.max("duracao_segundos"), 1).alias("duracao_maxima_s"),
        F.count_if(F.col("status") == FAILURE).alias("falhas"),
    )


def get_latest_run(run_log: DataFrame) -> DataFrame:
    """Return the log rows of the most recently started run. Run IDs sort by start time."""
    return filter_to_max(run_log, "id_execucao")


def summarise_runs(run_log: DataFrame) -> DataFrame:
    """Return each run's stage count, total duration in seconds and first failed stage, if any."""
    is_failure = F.col("status") == FAILURE
    first_failure = F.min(F.when(is_failure, F.struct("inicio", "etapa")))
    return run_log.groupBy("id_execucao").agg(
        F.count("*").alias("etapas"),
        F.sum("duracao_segundos").alias("duracao_total_s"),
        F.bool_or(is_failure).alias("houve_falha"),
        first_failure["etapa"].alias("etapa_com_falha"),
    )


def find_slow_stages(run_log: DataFrame, factor: float = SLOW_FACTOR) -> DataFrame:
    """Return executions that took over ``factor`` times their stage's median successful duration.

    Uses the lower median, which, unlike the mean, is robust to the outliers being detected.
    """
    duration_counts = (
        run_log.filter(F.col("status") == OK)
        .groupBy("etapa", "duracao_segundos")
        .count()
    )
    cumulative_counts = OrderedGroups(
        duration_counts, ["etapa"], "duracao_segundos"
    ).scan(duration_counts, faster=sum_before("count"), size=group_sum("count"))
    duration = F.col("duracao_segundos")
    median = F.col("mediana_s")
    in_lower_half = 2 * F.col("faster") < F.col("size")
    stage_medians = (
        cumulative_counts.filter(in_lower_half)
        .groupBy("etapa")
        .agg(F.max(duration).alias("mediana_s"))
    )
    slow_stages = run_log.join(materialize_lookup(stage_medians), "etapa").filter(
        duration > factor * median
    )
    return slow_stages.select(
        *run_log.columns, median, F.try_divide(duration, median).alias("vezes_mediana")
    )


def stage_latency(spark: SparkSession, location: str) -> DataFrame:
    """Report the latency and failure count of each stage, slowest first."""
    latency = summarise_stage_latency(*read_tables(spark, location, RUN_LOG))
    return latency.orderBy(F.desc("duracao_media_s"), "etapa")


def last_run_stages(spark: SparkSession, location: str) -> DataFrame:
    """Return the stages of the latest run in execution order."""
    stages = get_latest_run(*read_tables(spark, location, RUN_LOG))
    return stages.orderBy("inicio", *STAGE_COLUMNS).select(*STAGE_COLUMNS)


def run_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return one summary row per logged run."""
    return summarise_runs(*read_tables(spark, location, RUN_LOG))


def slow_stage_runs(spark: SparkSession, location: str) -> DataFrame:
    """Report individual slow executions, which a stage's mean and max latency do not identify."""
    return find_slow_stages(*read_tables(spark, location, RUN_LOG))
