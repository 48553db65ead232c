"""Tests that slicing large groups distributes work across tasks without changing results."""

import random

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartilha.operators import ordered
from cartilha.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from cartilha.reports import REPORTS
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    settings,
    table,
)

SCHEMA = "k string, t double, v bigint"
KEYS = st.sampled_from(["large", "large", "large", "small", None])
VALUES = st.none() | st.integers(-3, 3)


@hypothesis_settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    cells=st.dictionaries(st.tuples(KEYS, st.integers(-40, 40)), VALUES, min_size=15)
)
def test_scans_match_sequential_reference(spark, cells):
    rows = [(key, time / 2, value) for (key, time), value in cells.items()]
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        values = [value for _, _, value in group]
        padded = [None, *values, None]
        for index, row in enumerate(group):
            sums = sum(filter(None, values[:index])), sum(filter(None, values))
            expected.append((*row, index + 1, *sums, padded[index], padded[index + 2]))

    df = table(spark, SCHEMA, *rows).repartition(3)
    with settings(spark, {SLICE_ROWS_SETTING: 4}):
        scanned_df = OrderedGroups(df, ["k"], "t").scan(
            df,
            position=ordered.rank(),
            before=ordered.sum_before("v"),
            whole=ordered.group_sum(F.coalesce("v", F.lit(0))),
            earlier=ordered.lag("v", "t"),
            later=ordered.lead("v", "t"),
        )
    assert_rows_equal(scanned_df, expected)


def test_ties_share_rank_when_sort_key_is_skewed(spark):
    rng = random.Random(3)
    times = [rng.choice([0.0, -0.0, 0.0, 5.0, rng.uniform(-9, 9)]) for _ in range(400)]
    df = table(spark, SCHEMA, *[("k", time, 1) for time in times]).repartition(4)
    with settings(spark, {SLICE_ROWS_SETTING: 20}):
        ranked_df = OrderedGroups(df, ["k"], "t").scan(df, position=ordered.rank())
    expected = [(time, 1 + sum(other < time for other in times)) for time in times]
    assert_rows_equal(ranked_df.select("t", "position"), expected)


def test_slice_boundary_treats_zero_and_negative_zero_as_equal(spark):
    df = table(spark, SCHEMA, *[("k", time, 1) for time in [-0.0] + [0.0] * 99])
    with settings(spark, {SLICE_ROWS_SETTING: 20}):
        ranked_df = OrderedGroups(df, ["k"], "t").scan(df, position=ordered.rank())
    assert set(collect_rows(ranked_df, "position")) == {(1,)}


@pytest.mark.parametrize("order", ["id", "0"], ids=["distinct values", "one value"])
def test_large_group_is_distributed_across_partitions(spark, order):
    df = spark.range(0, 40_000, 1, 32).selectExpr(
        "string(id div 40000) AS k", f"{order} * id AS t"
    )
    conf = {
        SLICE_ROWS_SETTING: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        ranked_df = OrderedGroups(df, ["k"], "t").scan(df, position=ordered.rank())
        by_partition = ranked_df.groupBy(F.spark_partition_id())
        partition_stats = collect_rows(
            by_partition.agg(F.count("*"), F.max("position"))
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 40_000 / 3


@pytest.mark.parametrize(
    "name",
    [
        "quality_incident_spells",
        "event_rate_history",
        "year_over_year_change",
        "municipal_rate_inequality",
        "school_ranking",
        "weighted_score_quantiles",
        "pupils_to_target",
    ],
)
def test_reports_match_reference_sql_when_sliced(
    spark, awkward_folder, name, materialized_plans
):
    with settings(spark, {SLICE_ROWS_SETTING: 2}):
        report_df = REPORTS[name](spark, awkward_folder)
    assert "_slice" in "".join([get_physical_plan(report_df), *materialized_plans])
    assert_matches_sql(report_df, awkward_folder, SQL_STATEMENTS[name])
