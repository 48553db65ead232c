"""The ten data quality rules for the silver layer, and the log of their results.

The rules are non-blocking: a failure is logged and the run continues.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import CYCLE_CLOSE, FAILURE, MAX_RATE, MIN_RATE, WARNING
from cartilha.functions.times import to_utc
from cartilha.lake import Lake
from cartilha.operators.rows import filter_to_max
from cartilha.plans.catalog import TableProvider, open_for_writing, open_tables
from cartilha.plans.silver import PUPIL_KEY, RESULT_KEY
from cartilha.quality import checks
from cartilha.quality.checks import Rule
from cartilha.session import log_report, materialize
from cartilha.sources.names import INTEGRATED, QUALITY_LOG

# Expected range for the number of municipalities in the country.
EXPECTED_MUNICIPALITIES = (5500, 5600)

# Maximum difference, in percentage points, between a state's rate and its unweighted municipal mean.
RECONCILIATION_TOLERANCE = 20

# Lookback window for the report of latest check results.
REPORT_WINDOW = timedelta(minutes=5)

_RESULTS = "silver.indicador_municipio"
_MUNICIPALITIES = "silver.dim_municipio"

RULES = (
    Rule(
        number=1,
        kind="duplicidade",
        subject=_RESULTS,
        severity=FAILURE,
        description="resultado publicado mais de uma vez",
        check=checks.check_unique(_RESULTS, RESULT_KEY),
    ),
    Rule(
        number=2,
        kind="duplicidade",
        subject="silver.alunos",
        severity=FAILURE,
        description="número de aluno reutilizado na mesma edição da prova",
        check=checks.check_unique("silver.alunos", PUPIL_KEY),
    ),
    Rule(
        number=3,
        kind="valores_ausentes",
        subject=INTEGRATED,
        severity=FAILURE,
        description="resultado inutilizável: taxa ou código em falta",
        check=checks.check_not_null(INTEGRATED, ["taxa_alfabetizacao", "id_municipio"]),
    ),
    Rule(
        number=4,
        kind="valores_ausentes",
        subject=INTEGRATED,
        severity=WARNING,
        description="resultado que aparecerá anônimo nos painéis",
        check=checks.check_not_null(INTEGRATED, ["nome_municipio"]),
    ),
    Rule(
        number=5,
        kind="chave_relacionamento",
        subject="silver.indicador_municipio -> dim_municipio",
        severity=FAILURE,
        description="resultado de um município desconhecido",
        check=checks.check_reference(_RESULTS, _MUNICIPALITIES, "id_municipio"),
    ),
    Rule(
        number=6,
        kind="chave_relacionamento",
        subject="silver.eventos_indicador -> dim_municipio",
        severity=FAILURE,
        description="atualização de um município desconhecido",
        check=checks.check_reference(
            "silver.eventos_indicador", _MUNICIPALITIES, "id_municipio"
        ),
    ),
    Rule(
        number=7,
        kind="consistencia",
        subject=INTEGRATED,
        severity=FAILURE,
        description="taxa que não é um percentual possível",
        check=checks.check_range(INTEGRATED, "taxa_alfabetizacao", MIN_RATE, MAX_RATE),
    ),
    Rule(
        number=8,
        kind="consistencia",
        subject="silver.metas_municipio",
        severity=FAILURE,
        description="meta que não é um percentual possível",
        check=checks.check_range(
            "silver.metas_municipio", "meta_taxa", MIN_RATE, MAX_RATE
        ),
    ),
    Rule(
        number=9,
        kind="consistencia",
        subject=_MUNICIPALITIES,
        severity=WARNING,
        description="tamanho do cadastro de municípios",
        check=checks.check_cardinality(
            _MUNICIPALITIES, "id_municipio", *EXPECTED_MUNICIPALITIES
        ),
    ),
    Rule(
        number=10,
        kind="consistencia",
        subject="silver.indicador_municipio vs silver.indicador_uf",
        severity=WARNING,
        description="resultado estadual incompatível com os de seus municípios",
        check=checks.check_reconciles(
            _RESULTS, _MUNICIPALITIES, "silver.indicador_uf", RECONCILIATION_TOLERANCE
        ),
    ),
)


def evaluate_and_log_rules(
    lake: Lake, run_time: datetime, tables: TableProvider | None = None
) -> DataFrame:
    """Check the silver layer of ``tables`` (default: the lake) and append to the lake's quality log."""
    results = checks.evaluate_rules(tables or lake, RULES)
    run_timestamp = F.lit(to_utc(run_time)).alias("data_execucao")
    log_entries = materialize(
        results.select("numero", run_timestamp, *results.columns[1:]).hint("rebalance")
    )
    lake.append(QUALITY_LOG, log_entries.drop("numero"))
    log_report(
        "Latest quality verdicts",
        get_latest_check_results(lake.read(QUALITY_LOG), run_time),
    )
    return log_entries


def get_latest_check_results(quality_log: DataFrame, now: datetime) -> DataFrame:
    """Return the latest logged check results, plus all results from the last five minutes."""
    recent = filter_to_max(
        quality_log, "data_execucao", or_since=to_utc(now) - REPORT_WINDOW
    )
    return recent.drop("data_execucao").orderBy(F.desc("status"), "regra")


def run_quality_checks(
    spark: SparkSession,
    location: str,
    lake_root: str | None = None,
    run_time: datetime = CYCLE_CLOSE,
) -> DataFrame:
    """Check the silver layer against all ten rules and log the results."""
    tables, lake = open_for_writing(spark, location, lake_root)
    return evaluate_and_log_rules(lake, run_time, tables)


def quality_report(
    spark: SparkSession, location: str, now: datetime = CYCLE_CLOSE
) -> DataFrame:
    """Report the most recent check results in the quality log."""
    return get_latest_check_results(open_tables(spark, location).read(QUALITY_LOG), now)


def _evaluate_selected_rules(
    spark: SparkSession, location: str, *rule_numbers: int
) -> DataFrame:
    selected_rules = [rule for rule in RULES if rule.number in rule_numbers]
    return checks.evaluate_rules(open_tables(spark, location), selected_rules).drop(
        "detalhe"
    )


def check_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Check municipal results and pupils for duplicate keys."""
    return _evaluate_selected_rules(spark, location, 1, 2)


def check_missing_values(spark: SparkSession, location: str) -> DataFrame:
    """Check the integrated table for null rates, municipality codes and municipality names."""
    return _evaluate_selected_rules(spark, location, 3, 4)


def check_references(spark: SparkSession, location: str) -> DataFrame:
    """Check the referential integrity of results and events against the municipality directory."""
    return _evaluate_selected_rules(spark, location, 5, 6)


def check_value_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Check that rates and targets are valid percentages."""
    return _evaluate_selected_rules(spark, location, 7, 8)


def check_municipality_count(spark: SparkSession, location: str) -> DataFrame:
    """Check that the number of municipalities in the directory is within the expected range."""
    return _evaluate_selected_rules(spark, location, 9)


def check_state_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Check that state rates reconcile with the mean of their municipal rates."""
    return _evaluate_selected_rules(spark, location, 10)
