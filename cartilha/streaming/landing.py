"""Streaming jobs that ingest, deduplicate and validate queue messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.measures import is_valid_rate
from cartilha.functions.times import parse_instant
from cartilha.lake import Lake
from cartilha.operators.joins import prepare_for_skew_join
from cartilha.operators.reshape import project_columns, union_by_name
from cartilha.plans.catalog import TableProvider, open_for_writing
from cartilha.plans.events import parse_events
from cartilha.session import cached
from cartilha.sources.names import (
    ACCEPTED_EVENTS,
    BRONZE_EVENTS,
    DISTINCT_MESSAGES,
    QUARANTINE,
)
from cartilha.streaming.queue import Queue

_CHECKED_FIELDS = ("id_municipio", "ano", "taxa_alfabetizacao", "timestamp_evento")


def land_events(queue: Queue, lake: Lake) -> None:
    """Parse each delivery and append it to bronze and the date-partitioned JSON Lines archive.

    This is the only job that ingests new events into a lake.
    """

    def land_batch(messages: DataFrame, batch_label: str) -> None:
        if messages.isEmpty():
            return
        # An archived micro-batch is already in the table, either under its label or via a replay.
        if not lake.archive.has_events(batch_label):
            lake.append(BRONZE_EVENTS, parse_events(messages), batch_label)
        if (events_df := lake.read_labelled(BRONZE_EVENTS, batch_label)) is not None:
            lake.archive.write_events(events_df, batch_label)

    queue.feed(lake, "land_events", land_batch)


def collapse_redeliveries(queue: Queue, lake: Lake) -> None:
    """Deduplicate deliveries into one stored row per message ID.

    The target table is the only state, as a state store would have to retain every payload forever.
    """

    def stage_deliveries(messages: DataFrame, batch_label: str) -> None:
        deliveries_df = project_columns(
            messages,
            id_mensagem="id_mensagem",
            primeira_entrega="entregue_em",
            ultima_entrega="entregue_em",
            entregas=F.lit(1).cast("bigint"),
            dados="dados",
        )
        lake.stage(DISTINCT_MESSAGES, deliveries_df, batch_label)

    queue.feed(
        lake, "collapse_redeliveries", stage_deliveries, merge_into=DISTINCT_MESSAGES
    )


def validate_messages(messages: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Parse and validate each delivery.

    Invalid events get the first failed rule in ``motivo`` and keep their raw payload in ``dados``.
    """
    events_df = parse_events(messages, keep=["dados"]).withColumn(
        "timestamp_evento", parse_instant(F.col("timestamp_evento"))
    )
    known_ids_df = municipalities_df.select(
        "id_municipio", F.lit(True).alias("known")
    ).distinct()
    has_nulls = F.greatest(*map(F.isnull, _CHECKED_FIELDS))
    reason = (
        F.when(~F.col("legivel"), "ilegivel")
        .when(has_nulls, "valores_ausentes")
        .when(F.isnull("known"), "chave_relacionamento")
        .when(~is_valid_rate("taxa_alfabetizacao"), "consistencia")
    )
    validated_df = events_df.join(
        prepare_for_skew_join(known_ids_df), "id_municipio", "left"
    ).withColumn("motivo", reason)
    rejected_payload = F.when(F.isnotnull("motivo"), F.col("dados")).alias("dados")
    return validated_df.select(
        "id_mensagem", *_CHECKED_FIELDS, "motivo", rejected_payload
    )


def validate_events(
    queue: Queue, lake: Lake, tables: TableProvider | None = None
) -> None:
    """Append valid events to the accepted table and quarantine the rest with payload and reason."""

    def route_batch(messages: DataFrame, batch_label: str) -> None:
        municipalities_df = (tables or lake).read("bronze.diretorio_municipio")
        with cached(validate_messages(messages, municipalities_df)) as validated_df:
            accepted_df = validated_df.filter(F.isnull("motivo")).drop(
                "motivo", "dados"
            )
            lake.append(ACCEPTED_EVENTS, accepted_df, batch_label)
            lake.append(
                QUARANTINE, validated_df.filter(F.isnotnull("motivo")), batch_label
            )

    queue.feed(lake, "validate_events", route_batch)


def validated_events(lake: Lake) -> DataFrame:
    """Return the union of accepted and quarantined events, with an ``aceito`` flag."""
    events_df = union_by_name([lake.read(ACCEPTED_EVENTS), lake.read(QUARANTINE)])
    is_accepted = F.isnull("motivo").alias("aceito")
    return events_df.select("id_mensagem", *_CHECKED_FIELDS, is_accepted, "motivo")


def consume_events(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Drain a source folder's queue into archive and bronze, and return the bronze event table."""
    lake = Lake(spark, lake_root)
    land_events(Queue.in_source_folder(spark, source), lake)
    return lake.read(BRONZE_EVENTS)


def stream_distinct_messages(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Drain the queue into one record per message: first payload, delivery times and count."""
    lake = Lake(spark, lake_root)
    collapse_redeliveries(Queue.in_source_folder(spark, source), lake)
    return lake.read(DISTINCT_MESSAGES)


def stream_validate_events(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Drain the queue, apply the data quality rules, and return each delivery with its result."""
    tables, lake = open_for_writing(spark, source, lake_root)
    validate_events(Queue.in_source_folder(spark, source), lake, tables)
    return validated_events(lake)
