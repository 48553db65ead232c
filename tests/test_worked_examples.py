"""Test reports on small synthetic datasets against manually calculated results."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartilha.plans import products
from cartilha.reports import REPORTS
from cartilha.sources.schemas import LEVEL_COLUMNS
from tests import awkward
from tests.support import assert_rows_equal, collect_rows

RESULT_COLUMNS = "ano id_municipio serie rede taxa_alfabetizacao"
STATE_RESULT_COLUMNS = "ano sigla_uf serie rede taxa_alfabetizacao"
MUNICIPALITY_COLUMNS = "id_municipio nome sigla_uf nome_regiao"
PUBLIC_NETWORK = "Rede Pública (estado e município)"


def records(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


def at(hour: int) -> datetime:
    return datetime(2026, 6, 1, hour)


def messages(*updates: tuple) -> list[dict]:
    """Build message records from (municipality, year, rate, event hour) tuples."""
    event_rows = [(*update, at(hour).isoformat()) for *update, hour in updates]
    events = records(
        "id_municipio ano taxa_alfabetizacao timestamp_evento", *event_rows
    )
    message_rows = enumerate(map(json.dumps, events))
    return records("id_mensagem dados", *message_rows, entregue_em=awkward.JUNE)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: REPORTS[name](
        spark, awkward.write_folder(tmp_path, tables)
    )


MUNICIPALITY_TABLES = {
    "diretorio_municipio": records(
        MUNICIPALITY_COLUMNS,
        ("1", "Alta", "AA", "Norte"),
        ("2", "Baixa", "AA", "Norte"),
        ("2", None, "BB", "Sul"),
    ),
    "indicador_municipio": records(
        RESULT_COLUMNS,
        (2023, "1", "2", "mun", 40.0),
        (2024, "1", "2", "mun", 45.0),
        (2024, "1", "2", "mun", 30.0),
        (2022, "2", "2", "mun", 47.0),
        (2024, "2", "2", "mun", 45.0),
        (2024, "9", "2", "mun", 50.0),
        (2024, "2", "2", "est", None),
    ),
    "meta_municipio": records(
        "ano id_municipio rede meta_alfabetizacao_2024 meta_alfabetizacao_2030",
        (2023, "1", "MUN", 50.0, 80.0),
        (2024, "1", "mun", 50.0, 75.0),
        (2023, "2", "mun", 50.0, 75.0),
        (2023, "9", "mun", 50.0, None),
    ),
}


def test_largest_gaps_are_deduplicated_and_ties_ordered_by_name(report):
    assert collect_rows(
        report("largest_target_gaps", **MUNICIPALITY_TABLES),
        "nome",
        "sigla_uf",
        "gap_pontos",
    ) == [
        ("Alta", "AA", -20.0),
        ("Alta", "AA", -5.0),
        ("Baixa", "AA", -5.0),
        (None, "BB", -5.0),
        (None, None, 0.0),
    ]


def test_municipal_panel_deduplicates_results_directory_entries_and_target_versions(
    report,
):
    ignored_columns = "serie", "rede", "nome_regiao", "media_portugues"
    panel_df = report("municipal_panel", **MUNICIPALITY_TABLES).drop(*ignored_columns)
    assert_rows_equal(
        panel_df,
        [
            (2023, "1", "Alta", "AA", 40.0, None, None, None, None),
            (2024, "1", "Alta", "AA", 45.0, 2024, 50.0, -5.0, False),
            (2022, "2", "Baixa", "AA", 47.0, None, None, None, None),
            (2024, "2", "Baixa", "AA", 45.0, 2023, 50.0, -5.0, False),
            (2024, "9", None, None, 50.0, 2023, 50.0, 0.0, True),
        ],
    )


def test_gaps_per_state_break_ties_by_municipality_code_and_exclude_met_targets(report):
    gaps_df = report("largest_gaps_per_state", **MUNICIPALITY_TABLES).select(
        "sigla_uf", "posicao", "id_municipio"
    )
    assert_rows_equal(gaps_df, [("AA", 1, "1"), ("AA", 2, "2")])


def test_result_equal_to_target_counts_as_attained(report):
    assert_rows_equal(
        report("target_attainment_by_state", **MUNICIPALITY_TABLES).drop(
            "serie", "rede"
        ),
        [(2024, "AA", 2, 0, 0.0, 5.0, -5.0), (2024, None, 1, 1, 100.0, None, 0.0)],
    )


def test_projection_equal_to_final_target_is_on_pace(report):
    assert_rows_equal(
        report("pace_to_2030", **MUNICIPALITY_TABLES).drop("serie", "rede"),
        [
            ("1", 2, 2024, 45.0, 75.0, 5.0, 5.0, 75.0, True),
            ("2", 2, 2024, 45.0, 75.0, -1.0, 5.0, 39.0, False),
        ],
    )


def test_target_revisions_exclude_unchanged_targets(report):
    revision = ("1", "mun", 2030, 2024, 2023, 75.0, 80.0, -5.0)
    assert_rows_equal(report("target_revisions", **MUNICIPALITY_TABLES), [revision])


def test_year_over_year_change_ranks_ties_equally_and_requires_consecutive_years(
    report,
):
    assert_rows_equal(
        report("year_over_year_change", **MUNICIPALITY_TABLES)
        .filter("ano = 2024")
        .drop("ano", "serie", "rede"),
        [
            ("9", 50.0, None, None, 1, None),
            ("1", 45.0, 40.0, 5.0, 2, 1),
            ("2", 45.0, None, None, 2, None),
        ],
    )


def test_time_series_reads_each_geographic_level_from_its_source(spark, tmp_path):
    national_row = {"ano": 2023, "rede": "p", "taxa_alfabetizacao": 56.0}
    tables = {
        "indicador_municipio": records(RESULT_COLUMNS, (2024, "1", "2", "3", 45.0)),
        "indicador_uf": records(
            STATE_RESULT_COLUMNS,
            (2024, " aa", "2", "3", 60.0),
            (2024, "ZZ", "2", "3", 1.0),
        ),
        "diretorio_uf": records("sigla nome", ("AA", "Acima")),
        "meta_brasil": [
            national_row
            | {"meta_alfabetizacao_2024": 60.0, "meta_alfabetizacao_2025": 64.0},
            national_row | {"ano": 2024},
        ],
    }
    assert_rows_equal(
        products.gold_time_series(spark, awkward.write_folder(tmp_path, tables)),
        [
            ("municipio", "1", None, None, 2024, "2", "3", 45.0),
            ("uf", "AA", "Acima", "AA", 2024, "2", "3", 60.0),
            ("uf", "ZZ", None, "ZZ", 2024, "2", "3", 1.0),
            ("brasil", "BR", "Brasil", None, 2023, None, "p", 56.0),
        ],
    )


STATE_TABLES = {
    "indicador_uf": records(
        STATE_RESULT_COLUMNS,
        (2024, "AA", "2", PUBLIC_NETWORK, 59.999),
        (2024, "BB", "2", "Rede do Estado", 70.0),
    ),
    "meta_uf": records(
        "ano sigla_uf rede meta_alfabetizacao_2024",
        (2023, "AA", "Rede Pública", 50.0),
        (2024, "AA", "Rede Pública", 60.0),
        (2023, "AA", "Rede do Estado", 1.0),
        (2023, "BB", "REDE DO ESTADO", 70.0),
        (2023, "BB", " Rede do Estado", 1.0),
        (2023, "BB", "Estadual", 1.0),
        (2023, "BB", None, 1.0),
        (2023, "CC", "Estadual", 1.0),
    ),
}


def test_state_gaps_match_public_network_alias_and_use_latest_target(report):
    assert_rows_equal(
        report("state_target_gaps", **STATE_TABLES).drop("ano", "serie", "rede"),
        [("AA", 2024, 59.999, 60.0, 0.0, False), ("BB", 2023, 70.0, 70.0, 0.0, True)],
    )


def test_unmatched_targets_are_classified_by_reason(report):
    assert_rows_equal(
        report("unmatched_targets", **STATE_TABLES).drop("nivel", "ano"),
        [
            ("AA", "Rede Pública", 2, PUBLIC_NETWORK, "sinonimo"),
            ("AA", "Rede do Estado", 1, None, "sem_resultado_publicado"),
            ("BB", " Rede do Estado", 1, "Rede do Estado", "grafia"),
            ("BB", "Estadual", 1, None, "nome_desconhecido"),
            ("BB", None, 1, None, "sem_nome"),
        ],
    )


def test_trajectory_audit_compares_against_last_valid_target(report):
    rates_by_year = dict(
        zip(
            range(2024, 2031), [50.0, 50.0, None, 101.0, 49.0, 49.5, 100.0], strict=True
        )
    )
    target = {"id_municipio": "1"} | {
        f"meta_alfabetizacao_{year}": rate for year, rate in rates_by_year.items()
    }
    audit_df = report(
        "target_trajectory_audit", meta_municipio=[target, {"id_municipio": None}]
    )
    assert_rows_equal(
        audit_df.select("ano_meta", "meta", "meta_anterior", "problema"),
        [
            (2026, None, 50.0, "ausente"),
            (2027, 101.0, 50.0, "fora_da_faixa"),
            (2028, 49.0, 50.0, "decrescente"),
        ],
    )


def test_reading_level_shift_compares_consecutive_years_only(report):
    def make_result(year: int, *shares: float | None) -> dict:
        shares_by_level = dict(zip(LEVEL_COLUMNS, [*shares, *[0.0] * 7], strict=True))
        return {
            "ano": year,
            "id_municipio": "1",
            "serie": "2",
            "rede": "3",
        } | shares_by_level

    yearly_shares = [
        (2022, 9.0, 1.0),
        (2023, 5.0, None),
        (2024, 30.0, 5.0),
        (2024, 30.0, 20.0),
    ]
    results = [make_result(*row) for row in [*yearly_shares, (2025, 10.0, 45.0)]]
    levels_df = report("reading_level_shift", indicador_municipio=results)
    assert_rows_equal(
        levels_df.filter("nivel IN (0, 8)").drop("id_municipio", "serie", "rede"),
        [
            (2022, 0, 9.0, 9.0, None, None),
            (2022, 8, 0.0, 10.0, None, None),
            (2024, 0, 30.0, 30.0, None, None),
            (2024, 8, 0.0, 50.0, None, None),
            (2025, 0, 10.0, 10.0, 30.0, -20.0),
            (2025, 8, 0.0, 55.0, 50.0, 5.0),
        ],
    )


EVENT_TABLES = MUNICIPALITY_TABLES | {
    "mensagens_indicador": messages(
        ("1", 2024, 30.0, 1),
        ("1", 2024, 30.0, 2),
        ("1", 2024, 20.0, 3),
        ("1", 2024, 35.0, 3),
        ("1", 2023, 42.5, 1),
        ("2", 2024, None, 1),
        ("9", 2024, 49.0, 1),
        ("1", 2026, 1.0, 1),
        ("1", None, 2.0, 1),
        ("8", 2024, 3.0, 1),
        ("8", 2024, 4.0, 2),
    )
}


def test_unmerged_events_report_first_applicable_reason(report):
    assert_rows_equal(
        report("unmerged_events", **EVENT_TABLES),
        [
            ("1", 2026, 1.0, at(1), "sem_resultado_publicado"),
            ("1", None, 2.0, at(1), "sem_ano"),
            ("8", 2024, 4.0, at(2), "municipio_desconhecido"),
        ],
    )


def test_event_within_published_range_has_no_drift(report):
    assert_rows_equal(
        report("events_vs_published", **EVENT_TABLES).drop("timestamp_evento"),
        [
            ("1", 2024, 35.0, 30.0, 45.0, 0.0),
            ("1", 2023, 42.5, 40.0, 40.0, 2.5),
            ("9", 2024, 49.0, 50.0, 50.0, -1.0),
        ],
    )


def test_rate_history_skips_unchanged_rates_and_breaks_timestamp_ties_by_highest_rate(
    report,
):
    history_df = report("event_rate_history", **EVENT_TABLES).filter(
        "id_municipio = '1' AND ano = 2024"
    )
    expected = [(1, 30.0, at(1), at(3)), (2, 35.0, at(3), None)]
    assert_rows_equal(history_df.drop("id_municipio", "ano"), expected)


def test_reference_checks_count_orphan_results_by_row_and_orphan_events_by_key(report):
    checks_df = report("check_references", **EVENT_TABLES).select(
        "numero", "status", "registros_afetados"
    )
    assert_rows_equal(checks_df, [(5, "FALHA", 1), (6, "FALHA", 2)])


PUPIL_TABLES = {
    "diretorio_municipio": MUNICIPALITY_TABLES["diretorio_municipio"],
    "alunos": records(
        "id_municipio id_escola id_aluno rede presenca alfabetizado proficiencia peso_aluno",
        ("1", "x", "a", "3", "1", "1", 743.0, 3.0),
        ("1", "x", "b", "3", "0", "1", 723.0, 1.0),
        ("1", "y", "c", "4", "1", "0", 733.0, 2.0),
        ("2", "z", "d", "4", "1", "0", 773.0, 2.0),
        ("2", "z", "e", "3", "0", "0", None, None),
        ("2", "z", None, "3", "1", "0", 900.0, 1.0),
        ano=2024,
        serie="2",
    ),
}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "proficiency_by_territory",
            [
                ("uf", "AA", 2024, 4, 8.0, 745.5, 62.5),
                ("regiao", "Norte", 2024, 4, 8.0, 745.5, 62.5),
                ("brasil", "BR", 2024, 4, 8.0, 745.5, 62.5),
            ],
        ),
        ("network_inequality_by_region", [(2024, "Norte", 2, 2, 75.0, 50.0, -25.0)]),
        (
            "participation_by_municipality",
            [
                (2024, "1", 3, 2, 3, 1, 100.0, 100 / 3, 100 / 3),
                (2024, "2", 2, 1, 1, 1, 50.0, 50.0, 100.0),
            ],
        ),
        (
            "school_ranking",
            [
                (2024, "1", "x", 2, 1, 733.0, 733.0, 2, 1),
                (2024, "1", "y", 1, 1, 733.0, 733.0, 2, 1),
                (2024, "2", "z", 1, 0, 773.0, 773.0, 1, 1),
            ],
        ),
        ("score_variance_split", [(2024, "AA", 4, 350.0, 300.0, 0.0, 50.0)]),
        (
            "pupil_record_audit",
            [
                (2024, "1", "x", "b", 723.0, 1.0, "alfabetizado_sem_nota_suficiente"),
                (2024, "1", "x", "b", 723.0, 1.0, "ausente_com_nota"),
                (2024, "2", "z", "d", 773.0, 2.0, "nota_suficiente_nao_alfabetizado"),
            ],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_pupil_reports_return_expected_rows(report, name, expected):
    assert_rows_equal(report(name, **PUPIL_TABLES), expected)


def test_cutoff_sensitivity_includes_scores_equal_to_cutoff(report):
    rates_df = report("cutoff_sensitivity", **PUPIL_TABLES).filter(
        "corte IN (703, 733, 743, 783)"
    )
    expected = [
        (703, 4, 0, 100.0),
        (733, 3, 1, 87.5),
        (743, 2, 1, 62.5),
        (783, 0, 1, 0.0),
    ]
    assert_rows_equal(rates_df.drop("ano", "sigla_uf"), expected)


def test_published_rate_difference_of_exactly_twenty_points_is_within_tolerance(report):
    published_rows = [
        ("1", "3", 55.0),
        ("1", "4", 20.5),
        ("2", "3", 9.0),
        ("2", "5", 9.0),
    ]
    results = records(
        "id_municipio rede taxa_alfabetizacao", *published_rows, ano=2024, serie="2"
    )
    assert_rows_equal(
        report("microdata_vs_published", **PUPIL_TABLES, indicador_municipio=results)
        .filter("ano = 2024 AND serie = '2'")
        .drop("ano", "serie"),
        [
            ("1", "3", 2, 75.0, 55.0, "confere"),
            ("1", "4", 1, 0.0, 20.5, "diverge"),
            ("2", "3", 0, None, 9.0, "so_publicada"),
            ("2", "4", 1, 100.0, None, "so_microdados"),
        ],
    )


INVALID_TABLES = {
    "diretorio_municipio": MUNICIPALITY_TABLES["diretorio_municipio"],
    "alunos": records(
        "ano id_aluno id_municipio rede proficiencia",
        *[(None, "a", " 1", "1", 700.0)] * 2,
        (2024, "a", "7", "2", 710.0),
        (2024, "a", None, "3", None),
        (2025, "a", "7", "4", 720.0),
    ),
    "dicionario": records(
        "id_tabela chave valor",
        ("alunos", "2", None),
        *[("alunos", "3", "Municipal")] * 2,
        ("alunos", "4", "Privada"),
        ("uf", "1", "Federal"),
        nome_coluna="rede",
    ),
}


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicting_records(report):
    assert_rows_equal(
        report("duplicate_pupil_keys", **INVALID_TABLES),
        [(None, "a", 2, 1, 1, 0, 700.0, 700.0), (2024, "a", 3, 2, 1, 0, 710.0, 710.0)],
    )


def test_orphan_report_flags_padded_codes_as_correctable_and_ignores_null_codes(report):
    assert_rows_equal(
        report("orphan_municipality_codes", **INVALID_TABLES),
        [("alunos", " 1", 2, None, None, True), ("alunos", "7", 2, 2024, 2025, False)],
    )


def test_code_lookup_is_scoped_to_source_table(report):
    assert_rows_equal(
        report("undecoded_codes", **INVALID_TABLES).drop("tabela", "coluna"),
        [
            ("1", "sem_entrada", 0, 2),
            ("2", "sem_rotulo", 1, 1),
            ("3", "repetido", 2, 1),
        ],
    )


def test_column_profile_includes_empty_tables_and_unexpected_columns(spark, tmp_path):
    source_dir = awkward.write_folder(tmp_path, {})
    pupil_data = {
        "obs.nova": ["a", "a", "A", " ", "b\N{NO-BREAK SPACE}", None],
        "ano": [1] * 6,
    }
    pq.write_table(pa.table(pupil_data), tmp_path / "alunos.parquet")
    profile_df = REPORTS["source_column_profile"](spark, source_dir)
    assert_rows_equal(
        profile_df.filter("tabela = 'alunos' OR coluna = 'sigla'"),
        [
            ("alunos", "obs.nova", 6, 1, 4, 1, 1),
            ("alunos", "ano", 6, 0, 1, None, None),
            ("diretorio_uf", "sigla", 0, 0, 0, 0, 0),
        ],
    )


LOG_TABLES = {
    "log_execucoes": records(
        "id_execucao etapa status duracao_segundos inicio",
        ("1", "bronze", "OK", 1.0, at(1).replace(tzinfo=UTC)),
        ("1", "silver", "FALHA", 9.0, at(9).replace(tzinfo=UTC)),
        ("2", "bronze", "FALHA", 3.5, at(2).replace(tzinfo=UTC)),
        ("3", "silver", "OK", 2.0, at(4).replace(tzinfo=UTC)),
        ("3", "bronze", "OK", 3.0, at(3).replace(tzinfo=UTC)),
    ),
    "log_qualidade": records(
        "data_execucao regra status registros_afetados",
        *[(at(0).replace(tzinfo=UTC), "old", "ALERTA", n) for n in range(25)],
        (at(1).replace(tzinfo=UTC), "new", "FALHA", 7),
        (at(2).replace(tzinfo=UTC), "new", "OK", 0),
        tabela="t",
    ),
}
EXPECTED_LATENCY = [("silver", 2, 5.5, 9.0, 1), ("bronze", 3, 2.5, 3.5, 1)]
EXPECTED_INCIDENTS = [
    (date(2026, 6, 1), "new", 7),
    *[(date(2026, 6, 1), "old", n) for n in range(19)],
]
EXPECTED_LAST_RUN = [("bronze", "OK", 3.0), ("silver", "OK", 2.0)]


def test_standalone_reports_and_dashboard_panels_return_expected_rows(report):
    dashboard_df = report("monitoring_dashboard", **LOG_TABLES).orderBy("posicao")
    for name, panel, columns, expected in (
        ("stage_latency", "latencia", None, EXPECTED_LATENCY),
        (
            "recent_incidents",
            "incidentes",
            ["dia", "regra", "registros_afetados"],
            EXPECTED_INCIDENTS,
        ),
        ("last_run_stages", "ultima_execucao", None, EXPECTED_LAST_RUN),
    ):
        standalone_df = report(name, **LOG_TABLES)
        for df in (standalone_df, dashboard_df.filter(f"painel = '{panel}'")):
            assert collect_rows(df, *(columns or standalone_df.columns)) == expected


def test_run_summary_aggregates_by_run_and_reports_failed_stage(report):
    assert_rows_equal(
        report("run_summary", **LOG_TABLES),
        [
            ("1", 2, 10.0, True, "silver"),
            ("2", 1, 3.5, True, "bronze"),
            ("3", 2, 5.0, False, None),
        ],
    )


def test_slow_runs_must_exceed_three_times_lower_median_of_successful_runs(report):
    slow_runs_df = report("slow_stage_runs", **LOG_TABLES).select(
        "id_execucao", "mediana_s", "vezes_mediana"
    )
    assert_rows_equal(slow_runs_df, [("2", 1.0, 3.5), ("1", 2.0, 4.5)])
