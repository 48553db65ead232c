"""Row counts, duplicate key detection and table snapshot comparison."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.operators.partitions import summarise_per_key
from cartilha.operators.reshape import union_by_name, union_with_tag


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``linhas``."""
    row_count = F.count("*").alias("linhas")
    key_counts = summarise_per_key(
        df.select(*keys), keys, lambda keys_df: keys_df.groupBy(*keys).agg(row_count)
    )
    return key_counts.filter(F.col("linhas") > 1)


def total(counts: Column | str) -> Column:
    """Return an aggregate expression that sums ``counts``, defaulting to zero for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name (``tabela``) and row count (``linhas``), including empty tables."""
    counts = {name: df.agg(F.count("*").alias("linhas")) for name, df in tables.items()}
    return union_with_tag(counts, "tabela")


def count_null_cells(columns: Sequence[str]) -> Column:
    """Count the null values across ``columns`` in each row."""
    return reduce(add, [F.isnull(column).cast("bigint") for column in columns])


def summarise_table(df: DataFrame, count_distinct_rows: bool = False) -> DataFrame:
    """Return one row counting rows, null cells and optionally distinct rows (adds a shuffle)."""
    null_count = count_null_cells(df.columns)
    if not count_distinct_rows:
        return df.agg(
            F.count("*").alias("linhas"), total(null_count).alias("celulas_nulas")
        )
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return distinct_rows.agg(
        total("_copies").alias("linhas"),
        F.count("*").alias("linhas_distintas"),
        total(null_count * F.col("_copies")).alias("celulas_nulas"),
    )


def count_before_and_after(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows per key in two table snapshots, as ``linhas_antes`` and ``linhas_depois``."""
    return _count_by_snapshot(_union_snapshots(before, after, keys), keys)


def find_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two snapshots in content or duplicate count.

    Counts full rows in each snapshot instead of joining, so duplicate keys cause no fan-out.
    """
    before_count = F.col("linhas_antes")
    after_count = F.col("linhas_depois")

    def compare_snapshots(snapshots: DataFrame) -> DataFrame:
        row_counts = _count_by_snapshot(snapshots, before.columns)
        return row_counts.groupBy(*keys).agg(
            F.bool_or(before_count != after_count).alias("_differs"),
            F.sum(before_count).alias("linhas_antes"),
            F.sum(after_count).alias("linhas_depois"),
        )

    key_diffs = summarise_per_key(
        _union_snapshots(before, after, before.columns), keys, compare_snapshots
    )
    change_type = (
        F.when(before_count == 0, "incluido")
        .when(after_count == 0, "removido")
        .otherwise("alterado")
    )
    return key_diffs.filter("_differs").select(
        *keys, change_type.alias("mudanca"), before_count, after_count
    )


def _union_snapshots(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return union_by_name(
        df.select(*columns, F.lit(is_after).alias("_after"))
        for df, is_after in ((before, False), (after, True))
    )


def _count_by_snapshot(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    return snapshots.groupBy(*keys).agg(
        F.count_if(~F.col("_after")).alias("linhas_antes"),
        F.count_if("_after").alias("linhas_depois"),
    )
