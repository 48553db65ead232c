"""Row selection: null filtering, deduplication by key and top-k queries."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(reduce(and_, map(F.isnotnull, columns)))


def ascending(*columns: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def filter_to_max(
    df: DataFrame, column: str, or_since: datetime | None = None
) -> DataFrame:
    """Keep rows with the column's maximum value, plus those at or after ``or_since`` if given."""
    condition = F.col(column) == df.select(F.max(column)).scalar()
    if or_since is not None:
        condition |= F.col(column) >= F.lit(or_since)
    return df.filter(condition)


def top_k(
    df: DataFrame, order_by: Sequence[Column], k: int, distinct: bool = False
) -> DataFrame:
    """Return the first ``k`` rows in sort order. Each task keeps only its local top ``k``."""
    return (df.distinct() if distinct else df).orderBy(*order_by).limit(k)


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (a partial window group limit), so each task
    shuffles at most ``k`` rows per key, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key with all its columns. Supports mixed sort directions."""
    return top_k_per_key(df, keys, order_by, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the ``order_by`` columns per key; nulls sort lowest.

    This is a plain aggregation, so it combines map-side and also works on streaming DataFrames.
    """
    latest = F.max(F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
