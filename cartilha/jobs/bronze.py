"""Bronze layer jobs: load daily raw snapshots, roll back bad loads and recover lost tables."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import CYCLE_CLOSE
from cartilha.lake import READ_ERRORS, Lake, MissingTableError
from cartilha.operators.counts import (
    find_changed_keys,
    count_before_and_after,
    count_rows,
)
from cartilha.operators.reshape import union_by_name
from cartilha.session import run_concurrently, logger
from cartilha.sources import schemas
from cartilha.sources.folder import read_source, list_tables, table_path
from cartilha.sources.names import BRONZE_EVENTS

# End-of-cycle load dates: the last two days, with the final day reloaded for late corrections.
CLOSING_LOAD_DATES = tuple(
    CYCLE_CLOSE.date() - timedelta(days=offset) for offset in (2, 1, 1)
)


def load_day(lake: Lake, landing_dir: str, day: date) -> list[str]:
    """Archive the landing tables as snapshots for ``day`` and point the bronze tables at them.

    Returns the table names. Raises ``MissingTableError`` if the folder has no source tables.
    """
    names = [
        name
        for name in list_tables(lake.spark, landing_dir)
        if name in schemas.SOURCE_SCHEMAS
    ]
    if not names:
        raise MissingTableError(
            f"The landing folder {landing_dir} holds no source table."
        )

    def archive_table(name: str) -> None:
        df = read_source(lake.spark, landing_dir, name)
        lake.archive.write_snapshot(
            df, name, day, stored_at=table_path(landing_dir, name)
        )

    run_concurrently(lake.spark, archive_table, names)
    for name in names:
        lake.load_snapshot(name, day)
    return names


def load_bronze(
    spark: SparkSession,
    landing_dir: str,
    lake_root: str | None = None,
    load_dates: Sequence[date] = CLOSING_LOAD_DATES,
) -> DataFrame:
    """Load the landing folder for each date in order and return archive and bronze row counts."""
    lake = Lake(spark, lake_root)
    names = sorted(
        {name for day in load_dates for name in load_day(lake, landing_dir, day)}
    )
    archive_counts = union_by_name(
        count_rows(
            {name: lake.archive.read_snapshot(name, day) for name in names}
        ).select(
            "tabela", F.lit(day).alias("dt"), F.col("linhas").alias("linhas_arquivo")
        )
        for day in sorted(set(load_dates))
    )
    bronze_counts = count_rows({name: lake.read(f"bronze.{name}") for name in names})
    return archive_counts.join(
        bronze_counts.withColumnRenamed("linhas", "linhas_bronze"), "tabela"
    )


def restore_snapshot(
    lake: Lake, table: str, day: date, group_by: Sequence[str] = ()
) -> DataFrame:
    """Roll a bronze table back to an archived snapshot and return row counts before and after.

    The archive is not modified. If the snapshot does not exist, the job fails and the table is
    unchanged. A missing or unreadable table can also be restored; its prior row count is zero.
    """
    name, before_df = f"bronze.{table}", None
    try:
        before_df = lake.read(name)
    except READ_ERRORS as error:
        logger.warning("Restoring over an unreadable %s: %s", name, error)
    lake.load_snapshot(table, day)
    after_df = lake.read(name)
    return count_before_and_after(
        after_df.limit(0) if before_df is None else before_df, after_df, group_by
    )


def compare_snapshots(
    lake: Lake, table: str, from_date: date, to_date: date, keys: Sequence[str]
) -> DataFrame:
    """Return the keys added, removed or changed between two archived snapshots of a table."""
    before_df, after_df = (
        lake.archive.read_snapshot(table, day) for day in (from_date, to_date)
    )
    return find_changed_keys(before_df, after_df, keys)


def replay_events(lake: Lake) -> DataFrame:
    """Backfill archived events missing from the bronze table, or all events if it does not exist.

    The archive is not modified, and replaying into an intact table leaves its rows unchanged.
    """
    missing_events = lake.archive.read_events()
    if lake.exists(BRONZE_EVENTS):
        missing_events = missing_events.exceptAll(lake.read(BRONZE_EVENTS))
    lake.append(BRONZE_EVENTS, missing_events)
    return lake.read(BRONZE_EVENTS)
