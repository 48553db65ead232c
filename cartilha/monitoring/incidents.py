"""Reports on the quality log, which has one row per rule and run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import OK
from cartilha.functions.times import utc_day
from cartilha.operators.ordered import OrderedGroups, sum_before
from cartilha.operators.rows import ascending, drop_null_rows, top_k
from cartilha.plans.catalog import read_tables
from cartilha.sources.names import QUALITY_LOG

CHECK_RESULT_COLUMNS = ("regra", "tabela", "status", "registros_afetados")

_RULE_KEY = ("regra", "tabela", "detalhe")


def newest_first() -> list[Column]:
    """Return the incident sort order: newest first, with ties broken by the result columns."""
    return [F.desc("data_execucao"), *ascending(*CHECK_RESULT_COLUMNS)]


def get_latest_incidents(quality_log: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most recent warnings and failures, with their UTC date as ``dia``."""
    incidents = quality_log.filter(F.col("status") != OK)
    return top_k(incidents, newest_first(), k).withColumn(
        "dia", utc_day("data_execucao")
    )


def find_incident_periods(quality_log: DataFrame) -> DataFrame:
    """Group each rule's consecutive non-OK checks into periods, with the resolution time if any."""
    is_incident = F.col("status") != OK
    checks = quality_log.groupBy(*_RULE_KEY, "data_execucao").agg(
        F.bool_or(is_incident).alias("bad"),
        F.max(F.when(is_incident, F.col("registros_afetados"))).alias("affected"),
    )
    # Gaps and islands: a period and its resolving check share the same count of prior OK checks.
    has_incident = F.col("bad")
    check_time = F.col("data_execucao")
    rule_history = OrderedGroups(quality_log, _RULE_KEY, "data_execucao")
    checks_with_period = rule_history.scan(
        checks, spell=sum_before((~has_incident).cast("int"))
    )
    periods = checks_with_period.groupBy(*_RULE_KEY, "spell").agg(
        F.min(F.when(has_incident, check_time)).alias("inicio"),
        F.max(F.when(has_incident, check_time)).alias("fim"),
        F.count_if(has_incident).alias("verificacoes"),
        F.max("affected").alias("maximo_afetados"),
        F.max(F.when(~has_incident, check_time)).alias("resolvido_em"),
    )
    return drop_null_rows(periods, "inicio").drop("spell")


def recent_incidents(spark: SparkSession, location: str) -> DataFrame:
    """Return the twenty most recent data quality warnings and failures."""
    incidents = get_latest_incidents(*read_tables(spark, location, QUALITY_LOG))
    return incidents.select("dia", *CHECK_RESULT_COLUMNS)


def quality_incident_spells(spark: SparkSession, location: str) -> DataFrame:
    """Report each incident period's start, end, peak affected row count and resolution time."""
    return find_incident_periods(*read_tables(spark, location, QUALITY_LOG))
