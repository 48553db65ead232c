"""Test skew handling when one municipality is a hot key and the lookup table is not broadcast."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from cartilha.analysis import distributions, progress, schools
from cartilha.operators import neighbours
from cartilha.operators.ordered import SLICE_ROWS_SETTING
from cartilha.plans.catalog import SourceViews
from cartilha.sources.folder import read_with_declared_schema
from cartilha.sources.names import INTEGRATED
from cartilha.streaming.landing import validate_messages
from tests import awkward
from tests.support import get_physical_plan, collect_rows, settings, table

NUM_FILES = 6
ROWS_PER_FILE = 1500

# Thresholds are scaled down to match the size of the test tables.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def make_record(table_name: str, row_id: int) -> dict:
    municipality_id = "capital" if row_id % 2 else str(row_id)
    value = row_id * 7919 % 10_000 / 100
    indicator = {
        "ano": 2024,
        "id_municipio": municipality_id,
        "rede": "3",
        "taxa_alfabetizacao": value,
    }
    if table_name == "mensagens_indicador":
        return {
            "id_mensagem": row_id,
            "entregue_em": awkward.JUNE,
            "dados": json.dumps(indicator),
        }
    student = {"id_escola": str(row_id), "id_aluno": str(row_id)}
    return indicator | student | {"proficiencia": 700 + value, "peso_aluno": value}


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed")
    for name, rows in awkward.make_tables(seed=1).items():
        path = folder / f"{name}.parquet"
        if name not in ("alunos", "indicador_municipio", "mensagens_indicador"):
            awkward.write_table(path, name, rows)
            continue
        path.mkdir()
        for start in range(0, NUM_FILES * ROWS_PER_FILE, ROWS_PER_FILE):
            records = [
                make_record(name, n) for n in range(start, start + ROWS_PER_FILE)
            ]
            awkward.write_table(path / f"{start}.parquet", name, records)
    return str(folder)


def integrated(spark, folder):
    return SourceViews(spark, folder).read(INTEGRATED)


def judged(spark, folder):
    table_names = ("mensagens_indicador", "diretorio_municipio")
    return validate_messages(
        *[read_with_declared_schema(spark, folder, name) for name in table_names]
    )


@pytest.mark.parametrize(
    ("job", "joins"),
    [
        (integrated, 3),
        (judged, 1),
        (schools.bootstrap_rate_error, 1),
    ],
)
def test_aqe_splits_skewed_partitions_in_every_hot_key_join(spark, skewed, job, joins):
    with settings(spark, LARGE_CLUSTER_CONF):
        result_df = job(spark, skewed)
        result_df.collect()
        final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("Join(skew=true)")
        == final_plan.count("SortMergeJoin")
        == joins
    )


@pytest.mark.parametrize(
    "job",
    [
        distributions.approx_coverage_counts,
        distributions.approx_score_quantiles,
        distributions.weighted_score_quantiles,
        progress.pupils_to_target,
    ],
)
def test_student_table_is_scanned_once_and_aggregated_or_salted_before_shuffle(
    spark, skewed, materialized_plans, monkeypatch, job
):
    monkeypatch.setattr("cartilha.operators.joins.MAX_BROADCAST_ROWS", -1)
    with settings(spark, LARGE_CLUSTER_CONF | {SLICE_ROWS_SETTING: 500}):
        plan_lines = "\n".join(
            [get_physical_plan(job(spark, skewed)), *materialized_plans]
        ).splitlines()
    (scan_idx,) = [
        i
        for i, line in enumerate(plan_lines)
        if re.search(r"parquet \[\S*id_aluno", line)
    ]
    shuffle_idx = max(
        i for i in range(scan_idx) if "Exchange hashpartitioning" in plan_lines[i]
    )
    assert (
        "_salt" in plan_lines[shuffle_idx] or "partial_" in plan_lines[shuffle_idx + 1]
    )


def test_extreme_outliers_do_not_skew_grid_cell_join(spark, monkeypatch):
    rng, joined_dfs = random.Random(1), []
    inliers = [(n, 5 + rng.random(), 5 + rng.random()) for n in range(4000)]
    points_df = table(
        spark, "id int, x double, y double", *inliers, (-1, 900.0, 0.0), (-2, 0.0, -7e4)
    )
    join_on_cells = neighbours._join_on_cells

    def join_spy(*args):
        joined_dfs.append(join_on_cells(*args))
        return joined_dfs[0]

    monkeypatch.setattr(neighbours, "_join_on_cells", join_spy)
    neighbours.find_nearest_neighbours(points_df, "id", ["x", "y"], k=5)
    counts_df = (
        joined_dfs[0]
        .groupBy("_cell", "_salt")
        .agg(F.count_distinct("neighbour").alias("points"))
    )
    assert max(collect_rows(counts_df, "points")) < (len(inliers) / 6,)
