"""Audits that list the records behind failed checks, so they can be corrected at the source."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, TARGET_YEARS
from cartilha.functions.measures import is_valid_rate
from cartilha.functions.text import strip
from cartilha.operators.counts import duplicate_keys
from cartilha.operators.joins import join_null_safe, materialize_lookup, find_orphans
from cartilha.operators.reshape import union_with_tag
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import open_tables, read_tables
from cartilha.plans.silver import CODED_COLUMNS, PUPIL_KEY
from cartilha.quality.checks import diverging_state_rates
from cartilha.quality.rules import RECONCILIATION_TOLERANCE
from cartilha.sources.schemas import TARGET_COLUMNS

_SOURCES_WITH_MUNICIPALITY = (
    "alunos",
    "indicador_municipio",
    "meta_municipio",
    "eventos_indicador",
)


def find_duplicate_pupils(pupils: DataFrame) -> DataFrame:
    """Summarize how rows differ per duplicate pupil key; ``versoes`` is 1 for exact duplicates.

    Duplicate keys are found first, so that only their rows are compared on all columns.
    """
    keys = materialize_lookup(duplicate_keys(pupils, PUPIL_KEY).drop("linhas"))
    return (
        join_null_safe(pupils, keys, PUPIL_KEY, "left_semi")
        .groupBy(*pupils.columns)
        .count()
        .groupBy(*PUPIL_KEY)
        .agg(
            F.sum("count").alias("linhas"),
            F.count("*").alias("versoes"),
            F.count_distinct("id_municipio").alias("municipios"),
            F.count_distinct("id_escola").alias("escolas"),
            F.min("proficiencia").alias("nota_minima"),
            F.max("proficiencia").alias("nota_maxima"),
        )
    )


def find_unknown_municipalities(
    sources: Mapping[str, DataFrame], directory: DataFrame
) -> DataFrame:
    """Return codes missing from the directory; ``corrigivel`` flags those fixable by trimming."""
    references = union_with_tag(
        {name: df.select("id_municipio", "ano") for name, df in sources.items()},
        "tabela",
    )
    codes = (
        drop_null_rows(references, "id_municipio")
        .groupBy("tabela", "id_municipio")
        .agg(
            F.count("*").alias("linhas"),
            F.min("ano").alias("primeiro_ano"),
            F.max("ano").alias("ultimo_ano"),
        )
    )
    known_ids = (
        drop_null_rows(directory, "id_municipio").select("id_municipio").distinct()
    )
    return (
        find_orphans(codes, known_ids, "id_municipio")
        .join(
            known_ids.toDF("stripped"),
            strip("id_municipio") == F.col("stripped"),
            "left",
        )
        .select(*codes.columns, F.isnotnull("stripped").alias("corrigivel"))
    )


def find_dictionary_issues(
    sources: Mapping[str, DataFrame], dictionary: DataFrame
) -> DataFrame:
    """Return codes in use that have no dictionary entry, a null label, or duplicate entries."""
    codes_by_table = {}
    for table, (scope, columns) in CODED_COLUMNS.items():
        combinations = sources[table].groupBy(*columns).count()
        unpivoted = combinations.unpivot("count", list(columns), "coluna", "codigo")
        codes_by_table[table] = unpivoted.withColumn("scope", F.lit(scope))
    codes = (
        drop_null_rows(union_with_tag(codes_by_table, "tabela"), "codigo")
        .groupBy("tabela", "scope", "coluna", "codigo")
        .agg(F.sum("count").alias("linhas"))
    )
    entries = (
        dictionary.groupBy("id_tabela", "nome_coluna", "chave")
        .agg(F.count("*"), F.count("valor"))
        .toDF("scope", "coluna", "codigo", "entradas", "labels")
    )
    issue = (
        F.when(F.col("entradas") == 0, "sem_entrada")
        .when(F.col("entradas") > 1, "repetido")
        .when(F.col("labels") == 0, "sem_rotulo")
    )
    joined = codes.join(entries, ["scope", "coluna", "codigo"], "left").fillna(
        {"entradas": 0}
    )
    return drop_null_rows(joined.withColumn("problema", issue), "problema").select(
        "tabela", "coluna", "codigo", "problema", "entradas", "linhas"
    )


def find_inconsistent_records(raw_pupils: DataFrame) -> DataFrame:
    """Return one row per inconsistency between a pupil record's flags, score and weight."""
    has_score = F.isnotnull("proficiencia")
    is_literate = has_score & (F.col("proficiencia") >= LITERACY_CUTOFF)
    has_weight = F.isnotnull("peso_aluno") & (F.col("peso_aluno") > 0)
    violations = {
        "alfabetizado_sem_nota_suficiente": (F.col("alfabetizado") == "1")
        & ~is_literate,
        "nota_suficiente_nao_alfabetizado": (F.col("alfabetizado") == "0")
        & is_literate,
        "ausente_com_nota": (F.col("presenca") == "0") & has_score,
        "nota_sem_peso": has_score & ~has_weight,
    }
    reasons = F.array(
        *[F.when(condition, reason) for reason, condition in violations.items()]
    )
    invalid_df = drop_null_rows(raw_pupils, "id_aluno").filter(
        reduce(or_, violations.values())
    )
    columns = (
        "ano",
        "id_municipio",
        "id_escola",
        "id_aluno",
        "proficiencia",
        "peso_aluno",
    )
    return drop_null_rows(
        invalid_df.select(*columns, F.explode(reasons).alias("motivo")), "motivo"
    )


def find_invalid_target_trajectories(raw_targets: DataFrame) -> DataFrame:
    """Return yearly targets that are null, out of range, or below the previous valid target."""
    target_structs = []
    previous_valid = F.lit(None).cast("double")
    for year, column in zip(TARGET_YEARS, TARGET_COLUMNS, strict=True):
        target_year = F.lit(year).cast("bigint").alias("ano_meta")
        target = F.col(column).alias("meta")
        target_structs.append(
            F.struct(target_year, target, previous_valid.alias("meta_anterior"))
        )
        previous_valid = F.when(is_valid_rate(column), F.col(column)).otherwise(
            previous_valid
        )
    issue = (
        F.when(F.isnull("meta"), "ausente")
        .when(~is_valid_rate("meta"), "fora_da_faixa")
        .when(F.col("meta") < F.col("meta_anterior"), "decrescente")
    )
    yearly_targets = drop_null_rows(raw_targets, "id_municipio").select(
        F.col("ano").alias("ano_base"),
        "id_municipio",
        "rede",
        F.inline(F.array(*target_structs)),
    )
    return drop_null_rows(yearly_targets.withColumn("problema", issue), "problema")


def duplicate_pupil_keys(spark: SparkSession, location: str) -> DataFrame:
    """Report duplicate pupil keys, distinguishing exact duplicates from conflicting records."""
    return find_duplicate_pupils(*read_tables(spark, location, "silver.alunos"))


def orphan_municipality_codes(spark: SparkSession, location: str) -> DataFrame:
    """Report the municipality codes in each raw source that are missing from the directory."""
    tables = open_tables(spark, location)
    sources = {
        name: tables.read(f"bronze.{name}") for name in _SOURCES_WITH_MUNICIPALITY
    }
    return find_unknown_municipalities(
        sources, tables.read("bronze.diretorio_municipio")
    )


def state_rate_divergences(spark: SparkSession, location: str) -> DataFrame:
    """Report state results flagged by the reconciliation rule, with their municipal mean."""
    inputs = (
        "silver.indicador_municipio",
        "silver.dim_municipio",
        "silver.indicador_uf",
    )
    return diverging_state_rates(
        *read_tables(spark, location, *inputs), RECONCILIATION_TOLERANCE
    )


def undecoded_codes(spark: SparkSession, location: str) -> DataFrame:
    """Report codes that would get no label or cause join fan-out during decoding."""
    tables = open_tables(spark, location)
    sources = {name: tables.read(f"bronze.{name}") for name in CODED_COLUMNS}
    return find_dictionary_issues(sources, tables.read("bronze.dicionario"))


def pupil_record_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report internally inconsistent pupil records, with the reason for each."""
    return find_inconsistent_records(*read_tables(spark, location, "bronze.alunos"))


def target_trajectory_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report municipal targets for 2024 to 2030 that are null, out of range or decreasing."""
    return find_invalid_target_trajectories(
        *read_tables(spark, location, "bronze.meta_municipio")
    )
