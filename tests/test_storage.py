import csv
import shutil
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartilha.lake import Lake, MissingTableError
from cartilha.session import run_concurrently
from cartilha.sources.folder import export_sample, read_source
from cartilha.sources.names import LATEST_EVENTS
from cartilha.sources.versions import WriteMode
from tests.support import assert_rows_equal, collect_rows, settings, table

MONDAY = date(2026, 6, 29)
TUESDAY = date(2026, 6, 30)


def ids(df) -> list[int]:
    return sorted(value for (value,) in collect_rows(df))


def create_failing_df(spark):
    value = F.when(F.col("id") == 90, F.raise_error(F.lit("lost"))).otherwise(
        F.col("id")
    )
    return spark.range(0, 100, 1, 4).select(value.alias("id"))


def test_table_can_be_overwritten_from_its_own_data(spark, lake):
    lake.replace("silver.t", spark.range(3))
    original_df = lake.read("silver.t")
    lake.replace("silver.t", original_df.selectExpr("id + 10 AS id"))
    assert ids(Lake(spark, lake.root).read("silver.t")) == [10, 11, 12]
    assert ids(original_df) == [0, 1, 2]


@pytest.mark.parametrize("write", [Lake.replace, Lake.append])
def test_failed_write_leaves_table_unchanged(spark, lake, write):
    lake.replace("silver.t", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        write(lake, "silver.t", create_failing_df(spark))
    assert ids(lake.read("silver.t")) == [0, 1, 2]


def test_append_is_idempotent_per_label(spark, lake):
    for label in ("first", "second", "first"):
        lake.append("bronze.t", spark.range(1), label)
    assert ids(lake.read("bronze.t")) == [0, 0]


def test_concurrent_appends_are_all_committed(spark, lake):
    run_concurrently(
        spark, lambda n: lake.append("bronze.t", spark.range(n, n + 1)), range(6)
    )
    assert ids(lake.read("bronze.t")) == list(range(6))


def test_compaction_preserves_rows_and_reduces_file_count(spark, lake):
    for start in range(3):
        lake.append("bronze.t", spark.range(start, 3), f"portion-{start}")
    lake.compact("bronze.t")
    lake.append("bronze.t", spark.range(2, 3), "portion-2")
    assert ids(lake.read("bronze.t")) == [0, 1, 1, 2, 2, 2]
    assert len(lake.read("bronze.t").inputFiles()) == 1


def updates(spark, municipality_ids: range, second: int):
    return spark.range(municipality_ids.start, municipality_ids.stop).selectExpr(
        "string(id) AS id_municipio",
        "2024L AS ano",
        f"{second}D AS taxa_alfabetizacao_evento",
        f"timestamp_seconds({second}) AS timestamp_evento",
    )


def read_latest_rates(lake) -> dict[str, float]:
    return dict(
        collect_rows(
            lake.read(LATEST_EVENTS), "id_municipio", "taxa_alfabetizacao_evento"
        )
    )


def test_staged_changes_are_merged_atomically_in_one_rewrite(spark, lake):
    for second in (1, 2, 3):
        lake.stage(
            LATEST_EVENTS, updates(spark, range(second, 4), second), f"portion-{second}"
        )
    assert read_latest_rates(lake) == {}
    for _ in range(2):
        lake.merge_staged(LATEST_EVENTS)
    assert read_latest_rates(lake) == {"1": 1.0, "2": 2.0, "3": 3.0}
    assert [write.kind for write in lake.versions.history(LATEST_EVENTS)] == [
        WriteMode.MERGED
    ]


@pytest.mark.parametrize("interrupted", ["merge", "rebuild"])
def test_concurrent_merges_do_not_overwrite_rebuild(spark, lake, interrupted):
    def rebuild(writer: Lake) -> None:
        writer.replace(LATEST_EVENTS, updates(spark, range(5, 7), second=9))

    def merge(writer: Lake) -> None:
        for second in (1, 2):
            lake.stage(
                LATEST_EVENTS,
                updates(spark, range(second, second + 1), 1),
                f"p-{second}",
            )
            writer.merge_staged(LATEST_EVENTS)

    interrupted_op, *concurrent_ops = (
        (merge, rebuild) if interrupted == "merge" else (rebuild, merge)
    )

    class ConcurrentWriteLake(Lake):
        def _write(self, *args) -> None:
            if concurrent_ops:
                concurrent_ops.pop()(lake)
            super()._write(*args)

    lake.replace(LATEST_EVENTS, updates(spark, range(1), second=0))
    interrupted_op(ConcurrentWriteLake(spark, lake.root))
    remerged_rates = {"1": 1.0, "2": 1.0} if interrupted == "merge" else {}
    assert read_latest_rates(lake) == {"5": 9.0, "6": 9.0} | remerged_rates


def test_merge_succeeds_after_expired_folders_are_deleted(spark, lake):
    for second in range(4):
        lake.stage(
            LATEST_EVENTS, updates(spark, range(second, 4), second), f"portion-{second}"
        )
        for folder in lake.expired_folders():
            shutil.rmtree(folder.removeprefix("file:"))
        lake.merge_staged(LATEST_EVENTS)
    assert read_latest_rates(lake) == {"0": 0.0, "1": 1.0, "2": 2.0, "3": 3.0}
    assert len(list(Path(lake.root).glob("*/silver/*/0*"))) == 4


def test_reading_missing_table_raises_unless_it_defaults_to_empty(lake):
    with pytest.raises(MissingTableError):
        lake.read("silver.alunos")
    assert lake.read("bronze.eventos_indicador").count() == 0
    assert not lake.exists("bronze.eventos_indicador")


def test_rejects_path_traversal_in_table_names_and_labels(spark, lake):
    with pytest.raises(ValueError, match="layer.table"):
        lake.replace("../elsewhere", spark.range(1))
    with pytest.raises(ValueError, match="label"):
        lake.append("bronze.t", spark.range(1), "../elsewhere")
    with pytest.raises(ValueError, match="not a table name"):
        lake.archive.write_snapshot(spark.range(1), "..", MONDAY)


def test_superseded_folders_are_listed_but_not_deleted(spark, lake):
    lake.replace("gold.t", spark.range(1))
    original_folders = [write.folder for write in lake.versions.current("gold.t")]
    lake.replace("gold.t", spark.range(2))
    lake.append("gold.t", spark.range(3))
    assert lake.expired_folders() == original_folders
    assert spark.read.parquet(*original_folders).count() == 1


def test_clustering_writes_sorted_ranges_and_splits_hot_key_across_files(spark, lake):
    key = (
        F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id") * 7 % 1000).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lake.replace(
            "silver.t", spark.range(0, 16_000, 1, 16).select(key), cluster_by=["key"]
        )
    paths = sorted(lake.read("silver.t").inputFiles())
    keys_per_file = [
        pq.read_table(path.removeprefix("file://"))["key"].to_pylist() for path in paths
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert max(map(len, keys_per_file)) < 16_000 / 4


def test_snapshot_overwrites_only_its_date_partition_even_when_empty(spark, lake):
    archive = lake.archive
    archive.write_snapshot(spark.range(2), "alunos", MONDAY)
    for row_count in (5, 3, 0, 0, 1):
        archive.write_snapshot(spark.range(row_count), "alunos", TUESDAY)
        reopened_archive = Lake(spark, lake.root).archive
        assert ids(reopened_archive.read_snapshot("alunos", TUESDAY)) == list(
            range(row_count)
        )
    assert ids(archive.read_snapshot("alunos", MONDAY)) == [0, 1]
    assert archive.days("alunos") == [MONDAY, TUESDAY]


def test_failed_snapshot_write_leaves_archive_and_bronze_unchanged(spark, lake):
    lake.archive.write_snapshot(spark.range(2), "alunos", MONDAY)
    lake.load_snapshot("alunos", MONDAY)
    for day in (MONDAY, TUESDAY):
        with pytest.raises(Exception, match="lost"):
            lake.archive.write_snapshot(create_failing_df(spark), "alunos", day)
    assert ids(lake.read("bronze.alunos")) == [0, 1]
    assert lake.archive.days("alunos") == [MONDAY]


def test_export_sample_writes_standard_csv(spark, tmp_path):
    names = ['Vila "Nova", Alta', "duas\nlinhas", " São João\t", "barra\\", "a\r\nb"]
    df = table(spark, "n int, nome string", *enumerate(names + ["outra"] * 60))
    assert export_sample(df, tmp_path, "t", order_by=["n"]).count() == 50
    (path,) = Path(tmp_path, "t.csv").glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["n", "nome"]
    assert [name for _, name in records[:5]] == names


def test_reads_source_from_catalog(spark):
    table(spark, "a int, b int", (1, 2)).createOrReplaceGlobalTempView("published")
    assert_rows_equal(
        read_source(spark, "catalog:global_temp", "published", ["b"]), [(2,)]
    )
