"""Streaming jobs that refresh metrics as rate updates arrive, without waiting for a batch run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.measures import is_valid_rate, percentage_point_diff
from cartilha.functions.times import utc_day
from cartilha.lake import Lake
from cartilha.operators.joins import enrich
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.build import rebuild_tables, rebuild_integrated_without_events
from cartilha.plans.catalog import TableProvider, open_for_writing
from cartilha.plans.events import (
    EVENT_KEY,
    latest_events,
    parse_events,
    extract_rate_updates,
)
from cartilha.plans.live_tables import aggregate_daily_totals
from cartilha.plans.silver import get_latest_targets, get_unique_territories
from cartilha.session import cached
from cartilha.sources.names import (
    BRONZE_EVENTS,
    DAILY_ACTIVITY,
    INTEGRATED,
    LATEST_EVENTS,
    TARGET_ALERTS,
)
from cartilha.streaming.landing import land_events
from cartilha.streaming.queue import Queue

_RATE = "taxa_alfabetizacao_evento"


def _parse_latest_events(messages: DataFrame) -> DataFrame:
    return latest_events(parse_events(messages))


def track_latest_events(queue: Queue, lake: Lake) -> None:
    """Maintain the latest update per municipality and year, in streaming state and in a table."""
    stage_batch = partial(lake.stage, LATEST_EVENTS)
    queue.feed(
        lake,
        "track_latest_events",
        stage_batch,
        _parse_latest_events,
        merge_into=LATEST_EVENTS,
    )


def merge_arriving_events(queue: Queue, lake: Lake) -> None:
    """Merge each micro-batch's latest event per key into the stored integrated table.

    Incoming events are compared with those already in the table, so the job is stateless and
    resumes correctly after a batch run has rebuilt the table.
    """

    def stage_batch(messages: DataFrame, batch_label: str) -> None:
        lake.stage(INTEGRATED, _parse_latest_events(messages), batch_label)

    queue.feed(lake, "merge_arriving_events", stage_batch, merge_into=INTEGRATED)


def track_target_alerts(
    queue: Queue, lake: Lake, tables: TableProvider | None = None
) -> None:
    """Maintain an alert for each municipality and year whose latest rate is below target.

    Every updated key is re-evaluated, and its alert is cleared if it is no longer below target.
    """

    def evaluate_targets(latest_df: DataFrame, batch_label: str) -> None:
        updated_keys_df = latest_df.select(*EVENT_KEY).toDF("id_municipio", "ano_meta")
        targets_df = (tables or lake).read("silver.metas_municipio")
        latest_targets_df = get_latest_targets(
            targets_df.join(updated_keys_df, updated_keys_df.columns, "semi"),
            ["id_municipio"],
        )
        target_rates_df = latest_targets_df.select(
            *updated_keys_df.columns, "meta_taxa"
        ).toDF(*EVENT_KEY, "meta")
        evaluated_df = latest_df.join(
            target_rates_df, list(EVENT_KEY), "left"
        ).withColumns(
            {
                "gap_pontos": percentage_point_diff(_RATE, "meta"),
                "avaliado_em": F.current_timestamp(),
            }
        )
        lake.stage(TARGET_ALERTS, evaluated_df, batch_label)

    queue.feed(
        lake,
        "track_target_alerts",
        evaluate_targets,
        _parse_latest_events,
        merge_into=TARGET_ALERTS,
    )


def aggregate_municipal_activity(events_df: DataFrame) -> DataFrame:
    """Count updates and aggregate valid rates per municipality and UTC event date."""
    valid_rate = F.when(is_valid_rate(_RATE), F.col(_RATE))
    activity_df = (
        extract_rate_updates(events_df)
        .groupBy(utc_day("timestamp_evento").alias("dia"), "id_municipio")
        .agg(
            F.count("*").alias("eventos"),
            F.min(valid_rate).alias("taxa_minima"),
            F.max(valid_rate).alias("taxa_maxima"),
            F.sum(valid_rate).alias("soma_taxas"),
            F.count(valid_rate).alias("taxas_validas"),
        )
    )
    return drop_null_rows(activity_df, "dia")


def track_daily_activity(
    queue: Queue, lake: Lake, tables: TableProvider | None = None
) -> None:
    """Incrementally aggregate updates by state and event date, however late they arrive."""

    def stage_daily_totals(messages: DataFrame, batch_label: str) -> None:
        municipalities_df = (tables or lake).read("silver.dim_municipio")
        with cached(
            aggregate_municipal_activity(parse_events(messages))
        ) as activity_df:
            territories_df = get_unique_territories(
                municipalities_df.join(activity_df, "id_municipio", "semi")
            )
            enriched_df = enrich(
                activity_df, territories_df, "id_municipio", ["sigla_uf"]
            )
            lake.stage(DAILY_ACTIVITY, aggregate_daily_totals(enriched_df), batch_label)

    queue.feed(
        lake, "track_daily_activity", stage_daily_totals, merge_into=DAILY_ACTIVITY
    )


def refresh_current_indicator(
    queue: Queue, lake: Lake, tables: TableProvider | None = None
) -> DataFrame:
    """Drain the queue into bronze, then rebuild only the three tables downstream of the events.

    Returns the stored gold table of current municipal results.
    """
    land_events(queue, lake)
    gold_table = "gold.indicador_por_municipio"
    rebuild_tables(
        lake,
        ["silver.eventos_indicador", INTEGRATED, gold_table],
        tables,
        stored=[BRONZE_EVENTS],
    )
    return lake.read(gold_table)


def stream_latest_events(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Drain a source folder's queue, and return the newest update per municipality and year."""
    lake = Lake(spark, lake_root)
    track_latest_events(Queue.in_source_folder(spark, source), lake)
    return lake.read(LATEST_EVENTS)


def stream_merge_events(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Drain the queue into the integrated table, creating it if needed, and return the table."""
    tables, lake = open_for_writing(spark, source, lake_root)
    if not lake.exists(INTEGRATED):
        rebuild_integrated_without_events(lake, tables)
    merge_arriving_events(Queue.in_source_folder(spark, source), lake)
    return lake.read(INTEGRATED)


def stream_target_alerts(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Drain the queue, and return the municipalities and years currently below target."""
    tables, lake = open_for_writing(spark, source, lake_root)
    track_target_alerts(Queue.in_source_folder(spark, source), lake, tables)
    return lake.read(TARGET_ALERTS).drop("avaliado_em")


def stream_daily_activity(
    spark: SparkSession, source: str, lake_root: str | None = None
) -> DataFrame:
    """Drain the queue, and return update counts and rate statistics per day and state."""
    tables, lake = open_for_writing(spark, source, lake_root)
    track_daily_activity(Queue.in_source_folder(spark, source), lake, tables)
    return lake.read(DAILY_ACTIVITY).drop("soma_taxas", "taxas_validas")
