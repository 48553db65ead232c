"""A quality gate that publishes gold from only the silver rows that pass validation.

Silver is not modified. Valid rows are written to the ``aceito`` layer, and rejected rows, with all
their columns and a rejection reason, to the ``quarentena`` layer. Each run overwrites both.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import CYCLE_CLOSE, FAILURE
from cartilha.functions.measures import is_valid_rate
from cartilha.lake import Lake
from cartilha.operators.counts import duplicate_keys, count_null_cells
from cartilha.operators.joins import (
    join_null_safe,
    split_by_bloom_filter,
    prepare_for_skew_join,
)
from cartilha.operators.reshape import union_by_name
from cartilha.operators.rows import ascending, top_k_per_key
from cartilha.plans.build import rebuild_gold, rebuild_silver
from cartilha.plans.catalog import GOLD_TABLES, SILVER_TABLES, open_for_writing
from cartilha.plans.silver import PUPIL_KEY, RESULT_KEY
from cartilha.quality.rules import evaluate_and_log_rules
from cartilha.session import run_concurrently, logger, materialize
from cartilha.sources.names import INTEGRATED


@dataclass(frozen=True)
class RowConstraints:
    """The constraints that a table's rows must satisfy, in evaluation order."""

    known_municipality: bool = False
    rate_column: str | None = None
    unique_key: tuple[str, ...] = ()


TABLE_CONSTRAINTS = {
    "silver.indicador_municipio": RowConstraints(
        True, "taxa_alfabetizacao", RESULT_KEY
    ),
    "silver.eventos_indicador": RowConstraints(known_municipality=True),
    "silver.metas_municipio": RowConstraints(rate_column="meta_taxa"),
    "silver.alunos": RowConstraints(unique_key=PUPIL_KEY),
}


@dataclass(frozen=True)
class AcceptedSilver:
    """A view of a lake's silver layer that returns only accepted rows for validated tables."""

    lake: Lake

    def read(self, name: str) -> DataFrame:
        """Read a table by its qualified name, ``silver.table``."""
        return self.lake.read(
            _table_name_in_layer("aceito", name)
            if name in (*TABLE_CONSTRAINTS, INTEGRATED)
            else name
        )


def validate_rows(
    df: DataFrame, constraints: RowConstraints, municipalities: DataFrame
) -> DataFrame:
    """Add a ``situacao`` column with each row's first violated constraint, or null if it is valid.

    Among otherwise valid rows that share a key, only the first when sorted by all columns is valid.
    Duplicate candidates are identified by key alone, so only those rows are shuffled in full.
    """
    if not (key := constraints.unique_key):
        return _apply_row_level_checks(df, constraints, municipalities)
    candidates_df, unique_df = split_by_bloom_filter(df, duplicate_keys(df, key), key)
    flagged_df = _flag_duplicates(
        _apply_row_level_checks(candidates_df, constraints, municipalities), key
    )
    return _apply_row_level_checks(unique_df, constraints, municipalities).union(
        flagged_df
    )


def publish_accepted(lake: Lake, run_time: datetime) -> bool:
    """Quarantine invalid rows, run and log checks on the rest, and rebuild gold if none fails."""

    def validate_and_split(name: str) -> None:
        validated = validate_rows(
            lake.read(name), TABLE_CONSTRAINTS[name], lake.read("silver.dim_municipio")
        )
        is_valid = F.isnull("situacao")
        lake.replace(
            _table_name_in_layer("quarentena", name), validated.filter(~is_valid)
        )
        lake.replace(
            _table_name_in_layer("aceito", name),
            validated.filter(is_valid).drop("situacao"),
        )

    run_concurrently(lake.spark, validate_and_split, TABLE_CONSTRAINTS)
    accepted = AcceptedSilver(lake)
    definition = SILVER_TABLES[INTEGRATED]
    integrated = definition.transform(*map(accepted.read, definition.inputs))
    lake.replace(_table_name_in_layer("aceito", INTEGRATED), integrated)

    passed = (
        evaluate_and_log_rules(lake, run_time, accepted)
        .filter(F.col("status") == FAILURE)
        .isEmpty()
    )
    if passed:
        rebuild_gold(lake, accepted)
    else:
        logger.warning("The accepted rows still fail a rule, so gold stays as it is.")
    return passed


def quarantine_and_publish(
    spark: SparkSession,
    location: str,
    lake_root: str | None = None,
    run_time: datetime = CYCLE_CLOSE,
) -> DataFrame:
    """Publish gold from the valid silver rows, and count the stored rows by table and status."""
    tables, lake = open_for_writing(spark, location, lake_root)
    if tables is not lake:
        rebuild_silver(lake, tables)
    published = GOLD_TABLES if publish_accepted(lake, run_time) else ()
    outputs = [
        *[
            (name, _table_name_in_layer("quarentena", name), F.col("situacao"))
            for name in TABLE_CONSTRAINTS
        ],
        *[
            (name, _table_name_in_layer("aceito", name), F.lit("aceito"))
            for name in TABLE_CONSTRAINTS
        ],
        *[(name, name, F.lit("publicado")) for name in published],
    ]
    status_dfs = []
    for name, output_table, status in outputs:
        df = lake.read(output_table)
        status_df = df.select(
            F.lit(name), status, count_null_cells(df.drop("situacao").columns)
        )
        status_dfs.append(status_df.toDF("tabela", "situacao", "nulls"))
    counts = F.count("*").alias("linhas"), F.sum("nulls").alias("celulas_nulas")
    return union_by_name(status_dfs).groupBy("tabela", "situacao").agg(*counts)


def _apply_row_level_checks(
    df: DataFrame, constraints: RowConstraints, municipalities: DataFrame
) -> DataFrame:
    enriched, reason = df, F.lit(None).cast("string")
    if constraints.rate_column:
        reason = F.when(~is_valid_rate(constraints.rate_column), "consistencia")
    if constraints.known_municipality:
        known_ids = municipalities.select(
            "id_municipio", F.lit(True).alias("_known")
        ).distinct()
        enriched = df.join(prepare_for_skew_join(known_ids), "id_municipio", "left")
        reason = F.when(F.isnull("_known"), "chave_relacionamento").otherwise(reason)
    return enriched.select(*df.columns, reason.alias("situacao"))


def _flag_duplicates(validated: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Flag all but the first valid row per key as duplicates.

    Ranking shuffles only two rows per key and task, enough to find the first and detect duplicates.
    """
    indexed = materialize(validated.withColumn("_row", F.monotonically_increasing_id()))
    order = ascending(*validated.columns, "_row")
    top_two = top_k_per_key(
        indexed.filter(F.isnull("situacao")), key, order, 2, "_place"
    )
    duplicates = (
        top_two.groupBy(*key)
        .agg(
            F.min_by("_row", "_place").alias("_first"), F.max("_place").alias("_places")
        )
        .filter(F.col("_places") > 1)
    )
    joined = join_null_safe(
        indexed, prepare_for_skew_join(materialize(duplicates)), key, "left"
    )
    reason = F.coalesce(
        "situacao", F.when(F.col("_row") != F.col("_first"), "duplicidade")
    )
    return joined.withColumn("situacao", reason).select(*validated.columns)


def _table_name_in_layer(layer: str, name: str) -> str:
    return f"{layer}.{name.partition('.')[2]}"
