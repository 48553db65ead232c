"""Tests that large tables are shuffled once, with a partition count that scales with size."""

import pytest
from pyspark.sql import functions as F

from cartilha.operators import partitions
from cartilha.operators.counts import find_changed_keys, duplicate_keys
from cartilha.sources.versions import cluster
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "TASK_BYTES", 500)
    monkeypatch.setattr(partitions, "CROWDED_ROWS", 100)


def write_and_read_bronze(lake, name: str, df):
    lake.replace(f"bronze.{name}", df)
    return lake.read(f"bronze.{name}")


def test_find_changed_keys_shuffles_once_without_partial_aggregation(spark, lake):
    old_df = write_and_read_bronze(
        lake, "before", spark.range(999).selectExpr("id", "0.0D AS x")
    )
    new_df = spark.range(1, 1000).selectExpr("id", "if(id = 7, null, -0.0D) AS x")
    changes_df = find_changed_keys(
        old_df, write_and_read_bronze(lake, "after", new_df), ["id"]
    )
    _, pre_shuffle_plan = get_physical_plan(changes_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert_rows_equal(
        changes_df,
        [(0, "removido", 1, 0), (7, "alterado", 1, 1), (999, "incluido", 0, 1)],
    )


def test_skewed_key_is_aggregated_separately(spark, lake):
    key = F.when(F.col("id") % 2 == 0, F.col("id")).alias("key")
    old_df = write_and_read_bronze(lake, "before", spark.range(1000).select(key))
    new_df = write_and_read_bronze(lake, "after", spark.range(1002).select(key))
    changes_df = find_changed_keys(old_df, new_df, ["key"])
    assert "ENSURE_REQUIREMENTS" in get_physical_plan(changes_df)
    assert_rows_equal(
        changes_df, [(None, "alterado", 500, 501), (1000, "incluido", 0, 1)]
    )


def test_duplicate_keys_aggregates_only_after_shuffle(spark, lake):
    df = write_and_read_bronze(
        lake, "rows", spark.range(1000).selectExpr("id % 999 AS id")
    )
    duplicates_df = duplicate_keys(df, ["id"])
    assert "Aggregate" not in get_physical_plan(duplicates_df).partition("Exchange")[2]
    assert_rows_equal(duplicates_df, [(0, 2)])


def test_range_partition_count_scales_with_table_size(spark, lake):
    tables = [
        write_and_read_bronze(lake, f"t{size}", spark.range(0, size, 1, 1))
        for size in (2000, 8000)
    ]
    small_count, large_count = (
        cluster(df, ["id"]).rdd.getNumPartitions() for df in tables
    )
    assert 1 < small_count < large_count
