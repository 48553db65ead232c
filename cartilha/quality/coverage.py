"""Coverage audits for rows that the silver layer drops without failing a quality rule.

The silver joins and merge silently skip unmatched rows. These audits list those rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import PUBLIC_NETWORK_ALIAS
from cartilha.functions.text import loose_label
from cartilha.operators.joins import enrich, prepare_for_skew_join
from cartilha.operators.reshape import union_with_tag
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import open_tables, read_tables
from cartilha.plans.events import EVENT_KEY
from cartilha.plans.silver import filter_due_targets
from cartilha.session import materialize


def find_unmatched_events(
    events: DataFrame, results: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Return the latest events that match no result row, with the first applicable reason."""
    unmatched = events.join(
        results.select(*EVENT_KEY).distinct(), list(EVENT_KEY), "left_anti"
    )
    known_ids = municipalities.select(
        "id_municipio", F.lit(True).alias("known")
    ).distinct()
    reason = (
        F.when(F.isnull("ano"), "sem_ano")
        .when(F.isnull("known"), "municipio_desconhecido")
        .otherwise("sem_resultado_publicado")
    )
    enriched = enrich(unmatched, known_ids, "id_municipio", ["known"])
    return enriched.select(*events.columns, reason.alias("motivo"))


def find_unmatched_targets(
    targets: DataFrame,
    results: DataFrame,
    territory_key: str,
    network_aliases: Mapping[str, str] = PUBLIC_NETWORK_ALIAS,
) -> DataFrame:
    """Return target networks that match no result, where the territory has results for that year.

    ``motivo`` is the first reason that applies:

    - ``sem_nome``: the target's network name is null or blank.
    - ``grafia``: a network in those results, ``rede_provavel``, differs in spelling only.
    - ``sinonimo``: a network in those results, ``rede_provavel``, has this name as its alias.
    - ``nome_desconhecido``: the name matches no result in any territory or year.
    - ``sem_resultado_publicado``: the name is valid, but has no result for this territory and year.
    """
    keys = ["chave", "ano"]
    lowercased = F.lower("rede")
    normalized = loose_label("rede")
    networks = (
        drop_null_rows(results, "rede").select(territory_key, "ano", "rede").distinct()
    )
    published = materialize(
        networks.toDF(*keys, "rede").withColumn("folded", lowercased)
    )
    aliases = [
        F.when(lowercased == network.lower(), loose_label(F.lit(alias)))
        for network, alias in network_aliases.items()
    ]
    names = published.select(
        "*", F.posexplode(F.array(normalized, *aliases)).alias("alias", "loose")
    )
    best_matches = names.groupBy(*keys, "loose").agg(
        F.min(F.struct("alias", "rede")).alias("match")
    )
    known_names = names.select("loose", F.lit(True).alias("known")).distinct()
    reason = (
        F.when(F.coalesce("loose", F.lit("")) == "", "sem_nome")
        .when(F.col("match.alias") == 0, "grafia")
        .when(F.isnotnull("match"), "sinonimo")
        .when(F.isnull("known"), "nome_desconhecido")
        .otherwise("sem_resultado_publicado")
    )
    suggested_network = F.col("match.rede").alias("rede_provavel")
    target_counts = (
        filter_due_targets(targets, results)
        .groupBy(territory_key, "ano_meta", "rede")
        .count()
    )
    return (
        target_counts.toDF(*keys, "rede", "linhas")
        .withColumns({"folded": lowercased, "loose": normalized})
        .join(published, [*keys, "folded"], "left_anti")
        .join(published, keys, "left_semi")
        .join(best_matches, [*keys, "loose"], "left")
        .join(prepare_for_skew_join(known_names), "loose", "left")
        .select(*keys, "rede", "linhas", suggested_network, reason.alias("motivo"))
    )


def unmerged_events(spark: SparkSession, location: str) -> DataFrame:
    """Report rate updates that will not reach gold until a matching result is published."""
    inputs = (
        "silver.eventos_indicador",
        "silver.indicador_municipio",
        "silver.dim_municipio",
    )
    return find_unmatched_events(*read_tables(spark, location, *inputs))


def unmatched_targets(spark: SparkSession, location: str) -> DataFrame:
    """Report municipal and state targets whose network matches no result, with the reason."""
    tables = open_tables(spark, location)
    return union_with_tag(
        {
            level: find_unmatched_targets(
                tables.read(f"silver.metas_{level}"),
                tables.read(f"silver.indicador_{level}"),
                key,
            )
            for level, key in (("municipio", "id_municipio"), ("uf", "sigla_uf"))
        }
    )
