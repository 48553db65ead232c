"""End-to-end tests for the CLI commands against a shared lake."""

import shutil
from pathlib import Path

import pytest

from cartilha.cli import main
from cartilha.lake import Lake
from cartilha.plans.products import gold_current_indicator
from cartilha.sources.names import LATEST_EVENTS
from tests.support import SQL_STATEMENTS, assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def queue(awkward_folder):
    return f"{awkward_folder}/mensagens_indicador.parquet"


@pytest.fixture(scope="module")
def built(spark, awkward_folder, queue, tmp_path_factory):
    lake = str(tmp_path_factory.mktemp("lake"))
    assert main(["stream", "land", "--queue", queue, "--lake", lake], spark) == 0
    run_args = [
        "run",
        "--source",
        awkward_folder,
        "--lake",
        lake,
        "--now",
        "2026-07-01",
    ]
    assert main(run_args, spark) == 0
    return lake


@pytest.mark.parametrize(
    "report",
    [
        "largest_target_gaps",
        "national_trend",
        "check_references",
        "orphan_municipality_codes",
    ],
)
def test_lake_reports_match_reference_sql_on_sources(
    spark, built, awkward_folder, tmp_path, report
):
    output = str(tmp_path / "out")
    assert main(["report", report, "--data", built, "--output", output], spark) == 0
    assert_matches_sql(
        spark.read.parquet(output), awkward_folder, SQL_STATEMENTS[report]
    )


def test_sql_command_queries_batch_and_streaming_tables(spark, built, queue, capsys):
    assert main(["stream", "latest", "--queue", queue, "--lake", built], spark) == 0
    query = """SELECT concat(count(*), ' differ')
        FROM (TABLE silver_eventos_indicador EXCEPT TABLE silver_eventos_correntes)"""
    assert main(["sql", query, "--lake", built], spark) == 0
    assert "|0 differ" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("dashboard", "camada_gold"),
        ("volumes", "gold.evolucao_temporal"),
        ("restore alunos --day 2026-07-01", "linhas_depois"),
        (
            "compare alunos --since 2026-07-01 --day 2026-07-01 --key ano id_aluno",
            "mudanca",
        ),
    ],
)
def test_commands_print_their_result(spark, built, capsys, command, expected):
    assert main([*command.split(), "--lake", built], spark) == 0
    assert expected in capsys.readouterr().out


def test_gold_rebuild_logs_reports_and_expires_previous_versions(
    spark, built, capsys, caplog
):
    assert main(["gold", "--lake", built], spark) == 0
    assert (
        "furthest below target" in caplog.text
        and "National literacy rate" in caplog.text
    )
    assert main(["expired", "--lake", built], spark) == 0
    assert capsys.readouterr().out.count("/tables/gold/") == 4


def test_published_updates_stream_into_another_lake(spark, built, tmp_path):
    updates_dir = (
        Lake(spark, built).versions.current("silver.eventos_indicador")[0].folder
    )
    queue_dir = str(tmp_path / "inbox")
    other_lake = str(tmp_path / "other")
    assert main(["publish", updates_dir, "--queue", queue_dir], spark) == 0
    assert (
        main(["stream", "latest", "--queue", queue_dir, "--lake", other_lake], spark)
        == 0
    )
    assert_rows_equal(
        Lake(spark, other_lake).read(LATEST_EVENTS), spark.read.parquet(updates_dir)
    )


def test_stages_run_individually_and_replay_rebuilds_missing_event_table(
    spark, built, awkward_folder, tmp_path
):
    lake = tmp_path / "lake"
    landing = tmp_path / "landing"
    archive = "bronze/eventos_indicador"
    shutil.copytree(Path(built, archive), lake / archive)
    for command in (
        f"ingest --source {awkward_folder} --landing {landing} --samples {tmp_path / 'samples'}",
        f"bronze --landing {landing} --lake {lake}",
        f"replay --lake {lake}",
        f"silver --lake {lake}",
        f"quality --lake {lake}",
    ):
        assert main(command.split(), spark) == 0
    current_df = gold_current_indicator(spark, str(lake))
    assert_matches_sql(
        current_df, awkward_folder, SQL_STATEMENTS["gold_current_indicator"]
    )
    assert Lake(spark, lake).exists("gold.indicador_por_municipio")


def test_failures_return_nonzero_exit_code(spark, tmp_path):
    lake = str(tmp_path)
    assert main(["silver", "--lake", lake], spark) == 1
    assert main(["run", "--source", f"{lake}/nowhere", "--lake", lake], spark) == 1
