"""Tests for ingestion, bronze loads, and monitored batch runs, including failures and restarts."""

import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartilha.jobs import batch, bronze, ingest
from cartilha.lake import Lake, MissingTableError
from cartilha.operators import joins
from cartilha.plans import products
from cartilha.plans.catalog import SourceViews
from cartilha.sources.folder import read_with_declared_schema, table_path
from cartilha.sources.names import BRONZE_EVENTS, QUALITY_LOG, RUN_LOG
from tests import awkward
from tests.support import (
    SQL_STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
)

MONDAY = date(2026, 6, 29)
TUESDAY = date(2026, 6, 30)


def write_pupils_folder(path: Path, *pupil_ids: str) -> str:
    return awkward.write_folder(
        path, {"alunos": [{"ano": 2024, "id_aluno": n} for n in pupil_ids]}
    )


def test_ingestion_preserves_rows_and_is_idempotent(spark, awkward_folder, tmp_path):
    landing = str(tmp_path / "landing")
    samples = str(tmp_path / "samples")
    first_run = collect_rows(
        ingest.ingest_sources(spark, awkward_folder, landing, samples)
    )
    assert_rows_equal(
        ingest.ingest_sources(spark, awkward_folder, landing, samples), first_run
    )
    for name in ("alunos", "diretorio_municipio"):
        landed_df = spark.read.parquet(table_path(landing, name))
        assert_rows_equal(
            landed_df, read_with_declared_schema(spark, awkward_folder, name)
        )


def test_ingestion_drops_extra_columns_only_from_directory_tables(
    spark, awkward_folder, tmp_path
):
    table_names = ("diretorio_uf", "meta_brasil")
    ignore = shutil.ignore_patterns(*[f"{name}.parquet" for name in table_names])
    source = str(shutil.copytree(awkward_folder, tmp_path / "source", ignore=ignore))
    for name in table_names:
        df = read_with_declared_schema(spark, awkward_folder, name).withColumn(
            "extra", F.lit(1)
        )
        df.write.parquet(table_path(source, name))
    column_counts = dict(
        collect_rows(ingest.ingest_sources(spark, source), "tabela", "colunas")
    )
    assert (column_counts["diretorio_uf"], column_counts["meta_brasil"]) == (3, 12)


def test_missing_source_fails_before_writing_to_landing(
    spark, awkward_folder, tmp_path
):
    ignore = shutil.ignore_patterns("meta_uf.parquet")
    source = shutil.copytree(awkward_folder, tmp_path / "source", ignore=ignore)
    with pytest.raises(AnalysisException, match="meta_uf"):
        ingest.ingest_sources(spark, str(source), str(tmp_path / "landing"))
    assert not (tmp_path / "landing").exists()


def test_ingestion_rejects_overwriting_source(spark, tmp_path):
    source = write_pupils_folder(tmp_path / "source", "a")
    with pytest.raises(ValueError, match="source folder"):
        ingest.ingest_sources(spark, source, f"file:{source}/")


def test_load_day_raises_on_empty_landing_folder(lake, tmp_path):
    with pytest.raises(MissingTableError, match="landing"):
        bronze.load_day(lake, str(tmp_path), MONDAY)


def test_bad_load_can_be_diffed_and_rolled_back(lake, tmp_path):
    bronze.load_day(lake, write_pupils_folder(tmp_path / "good", "a", "b", "b"), MONDAY)
    bronze.load_day(lake, write_pupils_folder(tmp_path / "bad", "b"), TUESDAY)
    changes_df = bronze.compare_snapshots(lake, "alunos", MONDAY, TUESDAY, ["id_aluno"])
    assert_rows_equal(changes_df, [("a", "removido", 1, 0), ("b", "alterado", 2, 1)])

    with pytest.raises(MissingTableError, match="2026-01-01"):
        bronze.restore_snapshot(lake, "alunos", date(2026, 1, 1))
    assert_rows_equal(bronze.restore_snapshot(lake, "alunos", MONDAY), [(1, 3)])
    assert_rows_equal(bronze.restore_snapshot(lake, "alunos", MONDAY), [(3, 3)])
    assert "dt" not in lake.read("bronze.alunos").columns
    assert lake.archive.read_snapshot("alunos", TUESDAY).count() == 1


def test_corrupted_bronze_table_can_be_restored(spark, lake):
    for day in (MONDAY, TUESDAY):
        lake.archive.write_snapshot(spark.range(3), "alunos", day)
    lake.load_snapshot("alunos", TUESDAY)
    for path in Path(lake.archive.snapshot_path("alunos", TUESDAY)).glob("*.parquet"):
        # Simulate file corruption.
        path.write_bytes(b"not Parquet at all")
    assert_rows_equal(
        bronze.restore_snapshot(Lake(spark, lake.root), "alunos", MONDAY), [(0, 3)]
    )


def test_event_replay_is_idempotent(spark, awkward_folder, lake):
    events_df = SourceViews(spark, awkward_folder).read(BRONZE_EVENTS)
    lake.archive.write_events(events_df, "backfill")
    for _ in range(2):
        assert_rows_equal(bronze.replay_events(lake), events_df)
    assert_rows_equal(lake.archive.read_events(), events_df)


def test_time_series_files_are_partitioned_by_level(spark, awkward_folder):
    series_df = products.gold_time_series(spark, awkward_folder)
    file_levels_df = series_df.select("_metadata.file_path", "nivel").distinct()
    assert (
        file_levels_df.count()
        == file_levels_df.select("file_path").distinct().count()
        >= 3
    )


@pytest.mark.parametrize(
    "broadcast_bound", [0, 1000], ids=["many events", "few events"]
)
def test_event_merge_is_idempotent(
    spark, awkward_folder, lake, monkeypatch, broadcast_bound
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_bound)
    for _ in range(2):
        merged_df = products.silver_merge_events(spark, awkward_folder, lake.root)
    assert_matches_sql(merged_df, awkward_folder, SQL_STATEMENTS["silver_merge_events"])


def test_missing_messages_table_yields_no_events(spark, awkward_folder, lake, tmp_path):
    ignore = shutil.ignore_patterns("mensagens_indicador.parquet")
    source = str(shutil.copytree(awkward_folder, tmp_path / "source", ignore=ignore))
    assert products.silver_latest_events(spark, source, lake.root).count() == 0


def test_batch_stops_at_first_failure_and_recovers_on_rerun(
    spark, awkward_folder, lake
):
    class FailingLake(Lake):
        def replace(self, name, *args, **kwargs):
            if name == "silver.alunos":
                raise OSError("disk full")
            super().replace(name, *args, **kwargs)

    first, second, third = (
        datetime(2026, 7, 1, hour, tzinfo=UTC) for hour in (1, 2, 3)
    )
    with pytest.raises(batch.StageFailedError, match="camada_bronze"):
        batch.run_batch(lake, awkward_folder, first, skip_extraction=True)
    with pytest.raises(batch.StageFailedError, match="camada_silver") as exc_info:
        batch.run_batch(FailingLake(spark, lake.root), awkward_folder, second)
    assert isinstance(exc_info.value.__cause__, OSError)
    assert not lake.exists(QUALITY_LOG) and not lake.exists("gold.meta_vs_resultado")

    volumes_df = batch.run_batch(
        lake, "the source is not read again", third, skip_extraction=True
    )
    missing_tables = [
        name for name, exists, _ in collect_rows(volumes_df) if not exists
    ]
    assert missing_tables == ["bronze.eventos_indicador"]
    assert collect_rows(
        lake.read(RUN_LOG).orderBy("inicio"), "id_execucao", "etapa", "status"
    ) == [
        ("20260701_010000", "camada_bronze", "FALHA"),
        ("20260701_020000", "ingestao_batch", "OK"),
        ("20260701_020000", "camada_bronze", "OK"),
        ("20260701_020000", "camada_silver", "FALHA"),
        ("20260701_030000", "camada_bronze", "OK"),
        ("20260701_030000", "camada_silver", "OK"),
        ("20260701_030000", "qualidade_dados", "OK"),
        ("20260701_030000", "camada_gold", "OK"),
    ]
    assert lake.read(QUALITY_LOG).filter("status = 'FALHA'").count() > 0
    for name, statement in (
        ("silver.indicador_integrado", "silver_integrated_indicator"),
        ("gold.meta_vs_resultado", "gold_target_vs_result"),
        ("gold.proficiencia_municipio", "gold_proficiency_summary"),
    ):
        assert_matches_sql(lake.read(name), awkward_folder, SQL_STATEMENTS[statement])
