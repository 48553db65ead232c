"""Tables maintained by streaming jobs, and the merge function for each.

Each merge produces the same table whether batches are applied one at a time or all at once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.operators.joins import prepare_for_skew_join
from cartilha.operators.reshape import union_by_name
from cartilha.operators.rows import latest_per_key
from cartilha.plans.events import EVENT_KEY, get_latest_updates
from cartilha.plans.silver import INTEGRATED_ORDER, apply_events
from cartilha.sources import names


@dataclass(frozen=True)
class LiveTable:
    """A table's function for merging changes into stored rows, and its clustering columns."""

    merge: Callable[[DataFrame, DataFrame], DataFrame]
    cluster_by: tuple[str, ...] = ()


def _count_deliveries(stored: DataFrame, deliveries: DataFrame) -> DataFrame:
    return (
        union_by_name([stored, deliveries])
        .groupBy("id_mensagem")
        .agg(
            F.min("primeira_entrega").alias("primeira_entrega"),
            F.max("ultima_entrega").alias("ultima_entrega"),
            F.sum("entregas").alias("entregas"),
            F.min_by("dados", "primeira_entrega").alias("dados"),
        )
    )


def _merge_latest_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return get_latest_updates(union_by_name([stored, updates]))


def _apply_newer_events(integrated: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_events(
        integrated, prepare_for_skew_join(get_latest_updates(updates)), only_newer=True
    )


def _merge_active_alerts(stored: DataFrame, assessments: DataFrame) -> DataFrame:
    """Keep the latest assessment per key, clearing the alert unless the rate is below target."""
    rate_col = "taxa_alfabetizacao_evento"
    order_by = ["timestamp_evento", rate_col, "avaliado_em", "meta", "gap_pontos"]
    latest_df = latest_per_key(
        union_by_name([stored, assessments]), EVENT_KEY, order_by
    )
    return latest_df.filter(F.col(rate_col) < F.col("meta")).select(*stored.columns)


def _merge_daily_totals(stored: DataFrame, additions: DataFrame) -> DataFrame:
    return aggregate_daily_totals(union_by_name([stored, additions]))


def aggregate_daily_totals(partials_df: DataFrame) -> DataFrame:
    """Combine partial aggregates of rate updates (count, sum, min and max) per day and state."""
    return partials_df.groupBy("dia", "sigla_uf").agg(
        F.sum("eventos").alias("eventos"),
        F.try_divide(F.sum("soma_taxas"), F.sum("taxas_validas")).alias("taxa_media"),
        F.min("taxa_minima").alias("taxa_minima"),
        F.max("taxa_maxima").alias("taxa_maxima"),
        F.sum("soma_taxas").alias("soma_taxas"),
        F.sum("taxas_validas").alias("taxas_validas"),
    )


LIVE_TABLES = {
    names.DISTINCT_MESSAGES: LiveTable(_count_deliveries),
    names.LATEST_EVENTS: LiveTable(_merge_latest_updates),
    names.INTEGRATED: LiveTable(_apply_newer_events, INTEGRATED_ORDER),
    names.TARGET_ALERTS: LiveTable(_merge_active_alerts),
    names.DAILY_ACTIVITY: LiveTable(_merge_daily_totals),
}
