from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cartilha.quality.gate import (
    TABLE_CONSTRAINTS,
    RowConstraints,
    validate_rows,
    publish_accepted,
    quarantine_and_publish,
)
from cartilha.session import materialize
from cartilha.sources.names import QUALITY_LOG
from tests import awkward
from tests.support import assert_rows_equal, collect_rows
from tests.test_worked_examples import (
    MUNICIPALITY_COLUMNS,
    RESULT_COLUMNS,
    messages,
    records,
)

TABLES = {
    "diretorio_municipio": records(MUNICIPALITY_COLUMNS, ("1", "Alta", "AA", "Norte")),
    "indicador_municipio": records(
        RESULT_COLUMNS,
        (2024, "9", "2", "3", 101.0),
        (2024, "1", "2", "3", -1.0),
        *[(2024, "1", "2", "3", 0.0)] * 2,
        (2024, "1", "2", "3", 100.0),
    ),
    "meta_municipio": records(
        "id_municipio rede meta_alfabetizacao_2024",
        ("1", "3", 100.0),
        ("1", "3", 100.5),
        ano=2023,
    ),
    "alunos": records(
        "id_escola", (None,), ("z",), ("Z",), id_aluno="a", proficiencia=743.0
    ),
    "mensagens_indicador": messages(("1", 2024, 500.0, 1), ("9", 2024, 5.0, 1)),
}


def test_rejects_rows_by_first_violation_and_builds_gold_from_accepted_rows(
    spark, lake, tmp_path
):
    source_folder = awkward.write_folder(tmp_path / "in", TABLES)
    summary_df = quarantine_and_publish(spark, source_folder, lake.root)
    assert_rows_equal(
        summary_df,
        [
            ("silver.indicador_municipio", "chave_relacionamento", 1, 1),
            ("silver.indicador_municipio", "consistencia", 1, 1),
            ("silver.indicador_municipio", "duplicidade", 2, 2),
            ("silver.indicador_municipio", "aceito", 1, 1),
            ("silver.eventos_indicador", "chave_relacionamento", 1, 0),
            ("silver.eventos_indicador", "aceito", 1, 0),
            ("silver.metas_municipio", "consistencia", 1, 1),
            ("silver.metas_municipio", "aceito", 1, 1),
            ("silver.alunos", "duplicidade", 2, 15),
            ("silver.alunos", "aceito", 1, 7),
            ("gold.indicador_por_municipio", "publicado", 1, 1),
            ("gold.meta_vs_resultado", "publicado", 1, 0),
            ("gold.evolucao_temporal", "publicado", 1, 0),
            ("gold.proficiencia_municipio", "publicado", 1, 6),
        ],
    )
    assert collect_rows(lake.read("aceito.alunos"), "id_escola") == [("Z",)]
    assert collect_rows(lake.read("gold.meta_vs_resultado"), "resultado", "meta") == [
        (0.0, 100.0)
    ]

    results_table = "silver.indicador_municipio"
    published_version = lake.versions.current("gold.meta_vs_resultado")
    null_rate = F.lit(None).cast("double")
    lake.replace(
        results_table,
        lake.read(results_table).withColumn("taxa_alfabetizacao", null_rate),
    )
    assert not publish_accepted(lake, datetime(2026, 7, 2, tzinfo=UTC))
    assert lake.versions.current("gold.meta_vs_resultado") == published_version
    assert (lake.read("quarentena.alunos").count(), lake.read(QUALITY_LOG).count()) == (
        2,
        20,
    )


def test_quarantine_preserves_all_rows_and_accepted_rows_fail_no_checks(
    spark, lake, awkward_folder
):
    quarantine_and_publish(spark, awkward_folder, lake.root)
    assert lake.read(QUALITY_LOG).filter("status = 'FALHA'").isEmpty()
    for name in TABLE_CONSTRAINTS:
        accepted_df = lake.read(name.replace("silver", "aceito"))
        rejected_df = lake.read(name.replace("silver", "quarentena"))
        assert_rows_equal(
            accepted_df.union(rejected_df.drop("situacao")), lake.read(name)
        )


@pytest.mark.parametrize(("sieve_words", "compared"), [(2**19, 400), (1, 2000)])
def test_only_candidate_duplicates_are_compared(
    spark, monkeypatch, sieve_words, compared
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("cartilha.quality.gate.materialize", materialize_spy)
    monkeypatch.setattr("cartilha.operators.joins._SIEVE_WORDS", sieve_words)
    input_df = spark.range(2000).selectExpr("nullif(id % 1800, 0) AS key", "id")
    validated_df = validate_rows(
        input_df, RowConstraints(unique_key=("key",)), spark.range(0)
    )
    expected = [(n, "duplicidade" if n >= 1800 else None) for n in range(2000)]
    assert_rows_equal(validated_df.select("id", "situacao"), expected)
    assert max(df.count() for df in materialized_dfs) == compared
