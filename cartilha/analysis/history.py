"""Change history of rate update events and their drift from published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.measures import percentage_point_diff
from cartilha.operators.ordered import OrderedGroups, lead, lag, rank
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.plans.events import EVENT_KEY, extract_rate_updates
from cartilha.session import materialize
from cartilha.sources.names import BRONZE_EVENTS

_RATE = "taxa_alfabetizacao"


def build_rate_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rate history per municipality and year, based on event time.

    ``valido_ate`` is exclusive, and null for the current version. Timestamp ties are broken by the
    highest rate, as when selecting the latest event.
    """
    updates = materialize(
        drop_null_rows(extract_rate_updates(events), "ano", "timestamp_evento")
        .groupBy(*EVENT_KEY, F.col("timestamp_evento").alias("valido_de"))
        .agg(F.max("taxa_alfabetizacao_evento").alias(_RATE))
    )
    ordered_groups = OrderedGroups(updates, EVENT_KEY, "valido_de")
    with_previous_rate = ordered_groups.scan(
        updates, number=rank(), earlier=lag(_RATE, "valido_de")
    )
    is_new_version = (F.col("number") == 1) | ~F.col(_RATE).eqNullSafe(F.col("earlier"))
    versions = ordered_groups.scan(
        with_previous_rate.filter(is_new_version).select(*updates.columns),
        versao=rank(),
        valido_ate=lead("valido_de", "valido_de"),
    )
    return versions.select(*EVENT_KEY, "versao", _RATE, "valido_de", "valido_ate")


def compute_update_drift(events: DataFrame, results: DataFrame) -> DataFrame:
    """Compare each latest event's rate with the published range for its municipality and year.

    Events have no network, so the range covers all networks. ``desvio_pontos`` is zero within the
    range, and otherwise the signed distance to the nearest bound.
    """
    rate_column = "taxa_alfabetizacao_evento"
    published_ranges = results.groupBy(*EVENT_KEY).agg(
        F.min(_RATE).alias("menor_publicada"), F.max(_RATE).alias("maior_publicada")
    )
    clamped_rate = F.least(
        F.greatest(rate_column, "menor_publicada"), "maior_publicada"
    )
    return (
        drop_null_rows(events, rate_column)
        .join(drop_null_rows(published_ranges, "menor_publicada"), list(EVENT_KEY))
        .withColumn("nearest", clamped_rate)
        .withColumn("desvio_pontos", percentage_point_diff(rate_column, "nearest"))
        .drop("nearest")
    )


def event_rate_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the event history as contiguous, non-overlapping validity intervals."""
    return build_rate_history(*read_tables(spark, location, BRONZE_EVENTS))


def events_vs_published(spark: SparkSession, location: str) -> DataFrame:
    """Return the drift of each latest reported rate from the range of published rates."""
    input_tables = ("silver.eventos_indicador", "silver.indicador_municipio")
    return compute_update_drift(*read_tables(spark, location, *input_tables))
