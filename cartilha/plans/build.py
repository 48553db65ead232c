"""Jobs that rebuild the stored silver and gold tables.

Each job reads its inputs from the lake it writes to, unless a ``tables`` provider is given.
"""

from collections.abc import Collection
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.lake import Lake
from cartilha.operators.counts import summarise_table
from cartilha.operators.joins import fits_broadcast, prepare_for_skew_join
from cartilha.operators.reshape import union_with_tag
from cartilha.plans import gold, silver
from cartilha.plans.catalog import (
    TABLE_DEFINITIONS,
    GOLD_TABLES,
    SILVER_TABLES,
    TableProvider,
    open_for_writing,
)
from cartilha.session import MAX_CONCURRENT_JOBS, log_report, materialize
from cartilha.sources.names import INTEGRATED


def rebuild_tables(
    lake: Lake,
    names: Collection[str],
    tables: TableProvider | None = None,
    stored: Collection[str] = (),
) -> None:
    """Rebuild the named tables in the lake concurrently, each as soon as its inputs are ready.

    Inputs rebuilt by this call or listed in ``stored`` are always read from the lake.
    """

    def read_input(name: str) -> DataFrame:
        from_lake = tables is None or name in names or name in stored
        return (lake if from_lake else tables).read(name)

    def rebuild_table(name: str) -> None:
        definition = TABLE_DEFINITIONS[name]
        for dependency in set(names).intersection(definition.inputs):
            futures[dependency].result()
        lake.replace(name, definition.clustered(*map(read_input, definition.inputs)))

    # Definitions are in topological order, so no job waits on a dependency that has not started.
    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for name in sorted(names, key=list(TABLE_DEFINITIONS).index):
            futures[name] = pool.submit(
                inheritable_thread_target(lake.spark)(rebuild_table), name
            )
    for future in futures.values():
        future.result()


def rebuild_silver(lake: Lake, tables: TableProvider | None = None) -> None:
    """Rebuild the ten silver tables from bronze."""
    rebuild_tables(lake, SILVER_TABLES, tables)


def rebuild_gold(lake: Lake, tables: TableProvider | None = None) -> None:
    """Rebuild the four gold tables from silver and log the two standard reports."""
    rebuild_tables(lake, GOLD_TABLES, tables)
    log_report("Municipal results furthest below target", read_largest_gaps(lake))
    log_report("National literacy rate", read_national_trend(lake))


def read_largest_gaps(lake: Lake) -> DataFrame:
    """The ten municipal results furthest below target in the stored gold layer."""
    return gold.get_largest_gaps(
        gold.filter_level(lake.read("gold.meta_vs_resultado"), "municipio")
    )


def read_national_trend(lake: Lake) -> DataFrame:
    """Read the national literacy rates from the stored gold layer."""
    return gold.get_trend(
        gold.filter_level(lake.read("gold.evolucao_temporal"), "brasil")
    )


def rebuild_integrated_without_events(lake: Lake, tables: TableProvider) -> None:
    """Rebuild the integrated table, leaving its event columns empty."""
    integrated_df = silver.integrate_results(
        tables.read("silver.indicador_municipio"),
        tables.read("silver.dim_municipio"),
        tables.read("silver.metas_municipio"),
    )
    lake.replace(INTEGRATED, integrated_df, silver.INTEGRATED_ORDER)


def merge_events(lake: Lake, events_df: DataFrame) -> None:
    """Update the event columns of the stored integrated table from the latest events.

    Readers see the previous version until the merge completes. A small set of events is broadcast,
    so the table is rewritten file by file and stays clustered without a shuffle.
    """
    integrated_df = lake.read(INTEGRATED)
    cluster_columns = silver.INTEGRATED_ORDER
    events_df = materialize(events_df)
    if events_df.isEmpty():
        return
    if fits_broadcast(events_df):
        merged_df = silver.apply_events(integrated_df, F.broadcast(events_df))
        lake.replace(INTEGRATED, merged_df.sortWithinPartitions(*cluster_columns))
    else:
        merged_df = silver.apply_events(integrated_df, prepare_for_skew_join(events_df))
        lake.replace(INTEGRATED, merged_df, cluster_by=cluster_columns)


def build_silver(
    spark: SparkSession, location: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the silver layer and return row and null counts for each stored table."""
    tables, lake = open_for_writing(spark, location, lake_root)
    rebuild_silver(lake, tables)
    return union_with_tag(
        {name: summarise_table(lake.read(name)) for name in SILVER_TABLES}, "tabela"
    )


def build_gold(
    spark: SparkSession, location: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the gold layer and return row, distinct row and null counts for each stored table."""
    tables, lake = open_for_writing(spark, location, lake_root)
    rebuild_gold(lake, tables)
    summaries = {
        name: summarise_table(lake.read(name), count_distinct_rows=True)
        for name in GOLD_TABLES
    }
    return union_with_tag(summaries, "tabela")
