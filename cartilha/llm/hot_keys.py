"""Lookup joins for heavily skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.tasks import unique_column_name
from cartilha.operators.joins import broadcast_if_small

MAX_HOT_KEYS = 2**12


def join_skewed_lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    column: str,
    spread_by: str,
    narrow: bool = False,
) -> DataFrame:
    """Add ``column`` with the lookup ``value`` for each row's key, or null if there is no match.

    ``lookup_df`` is a materialized table with a unique ``key``, its ``value`` and ``copies``, the
    key's row count. A key is hot if it accounts for more than ``1 / MAX_HOT_KEYS`` of those rows,
    so there are fewer than ``MAX_HOT_KEYS`` hot keys, and they are broadcast. In the join to the
    remaining keys, hot rows are salted by the ``spread_by`` column to spread them across tasks.
    Set ``narrow`` if lookup rows have a small fixed width, so a small table can skip the shuffle.
    """
    num_keys, total_rows = lookup_df.agg(F.count("*"), F.sum("copies")).first()
    is_hot = F.col("copies") * MAX_HOT_KEYS > (total_rows or 0)
    key_col, hot_col, cold_col = (
        unique_column_name(df, column) + suffix for suffix in ("own", "hot", "cold")
    )

    def select_entries(condition: Column, name: str) -> DataFrame:
        return lookup_df.filter(condition).select(F.struct("key", "value").alias(name))

    def add_salt(join_key: Column, salt: Column) -> Column:
        return F.struct(join_key.alias("key"), salt.cast("bigint").alias("salt"))

    salt = F.when(F.isnull(hot_col), 0).otherwise(F.xxhash64(spread_by))
    cold_condition = add_salt(F.col(key_col), salt) == add_salt(
        F.col(cold_col)["key"], F.lit(0)
    )
    cold_df = select_entries(~is_hot, cold_col)
    return (
        df.withColumn(key_col, key)
        .join(
            F.broadcast(select_entries(is_hot, hot_col)),
            F.col(key_col) == F.col(hot_col)["key"],
            "left",
        )
        .join(
            broadcast_if_small(cold_df, num_keys) if narrow else cold_df,
            cold_condition,
            "left",
        )
        .withColumn(
            column, F.coalesce(F.col(hot_col)["value"], F.col(cold_col)["value"])
        )
        .drop(key_col, hot_col, cold_col)
    )
