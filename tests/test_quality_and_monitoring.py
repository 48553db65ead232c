from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cartilha.monitoring.deliveries import event_delivery_health
from cartilha.monitoring.incidents import find_incident_periods
from cartilha.monitoring.volumes import count_table_rows
from cartilha.quality.checks import evaluate_rules
from cartilha.quality.rules import RULES, get_latest_check_results, run_quality_checks
from cartilha.sources.names import INTEGRATED, QUALITY_LOG
from tests.support import (
    assert_quantiles_within_rank_error,
    assert_rows_equal,
    get_data_folder,
    get_physical_plan,
    create_input_df,
    collect_rows,
    run_reference_query,
    table,
)

NOW = datetime(2026, 7, 1, tzinfo=UTC)


def run_quality_check(rule_number: int, tables: dict) -> tuple[str, int]:
    results_df = evaluate_rules(
        SimpleNamespace(read=tables.__getitem__), [RULES[rule_number - 1]]
    )
    (row,) = collect_rows(results_df, "status", "registros_afetados")
    return row


def test_duplicate_check_counts_each_key_once(spark):
    students_df = table(
        spark, "ano int, id_aluno string", *[(None, "a")] * 3, (2024, "a")
    )
    assert run_quality_check(2, {"silver.alunos": students_df}) == ("FALHA", 1)
    assert run_quality_check(2, {"silver.alunos": students_df.distinct()}) == ("OK", 0)


def test_null_check_counts_each_row_once(spark):
    schema = "id_municipio string, taxa_alfabetizacao double"
    df = table(spark, schema, (None, None), ("", 1.0), ("1", None))
    assert run_quality_check(3, {INTEGRATED: df}) == ("FALHA", 2)


def test_range_check_accepts_boundary_values_and_nulls(spark):
    rates = [(rate,) for rate in (-0.01, 0.0, 100.0, 100.01, None)]
    df = table(spark, "taxa_alfabetizacao double", *rates)
    assert run_quality_check(7, {INTEGRATED: df}) == ("FALHA", 2)


@pytest.mark.parametrize(
    ("count", "status"),
    [(5499, "ALERTA"), (5500, "OK"), (5600, "OK"), (5601, "ALERTA")],
)
def test_municipality_count_is_reported_even_when_check_passes(spark, count, status):
    codes_df = spark.range(2 * count).select(
        (F.col("id") % count).alias("id_municipio")
    )
    assert run_quality_check(9, {"silver.dim_municipio": codes_df}) == (status, count)


def test_state_reconciliation_allows_difference_of_exactly_twenty_points(spark):
    common_schema = "ano int, serie string, rede string, taxa_alfabetizacao double"
    municipal_rates = [("1", 40.0), ("1", 60.0), ("unknown", 0.0)]
    municipal_rows = [(code, 2024, "2", "3", rate) for code, rate in municipal_rates]
    state_rows = [("AA", 2024, "2", "3", rate) for rate in (30.0, 70.0, 70.25, 29.75)]
    tables = {
        "silver.indicador_municipio": table(
            spark, f"id_municipio string, {common_schema}", *municipal_rows
        ),
        "silver.dim_municipio": table(
            spark, "id_municipio string, sigla_uf string", ("1", "AA")
        ),
        "silver.indicador_uf": table(
            spark, f"sigla_uf string, {common_schema}", *state_rows
        ),
    }
    assert run_quality_check(10, tables) == ("ALERTA", 2)


def test_rules_on_the_same_table_share_one_scan(spark, lake):
    schema = "id_municipio string, nome_municipio string, taxa_alfabetizacao double"
    lake.replace(INTEGRATED, table(spark, schema, ("1", None, 5.0)))
    results_df = evaluate_rules(
        lake, [rule for rule in RULES if rule.subject == INTEGRATED]
    )
    assert get_physical_plan(results_df).count("FileScan") == 1
    assert collect_rows(results_df, "numero", "status") == [
        (3, "OK"),
        (4, "ALERTA"),
        (7, "OK"),
    ]


def test_each_run_appends_ten_check_results(spark, awkward_folder, empty_folder, lake):
    expected_log_rows = []
    for day_offset, folder in enumerate([awkward_folder, empty_folder]):
        run_time = NOW + timedelta(day_offset)
        results_df = run_quality_checks(spark, folder, lake.root, run_time)
        assert_rows_equal(
            results_df.drop("data_execucao", "detalhe"),
            run_reference_query(folder, "all_verdicts"),
        )
        assert set(collect_rows(results_df, "data_execucao")) == {
            (run_time.replace(tzinfo=None),)
        }
        assert len(set(collect_rows(results_df, "detalhe"))) == 10
        expected_log_rows += collect_rows(results_df.drop("numero"))
    assert_rows_equal(lake.read(QUALITY_LOG), expected_log_rows)


def test_four_runs_within_five_minutes_report_all_forty_results(
    spark, empty_folder, lake, caplog
):
    previous_entry = {"data_execucao": NOW - timedelta(minutes=1), "status": "OK"}
    lake.append(
        QUALITY_LOG, create_input_df(spark, "log_qualidade", *[previous_entry] * 30)
    )
    with caplog.at_level("INFO", "cartilha"):
        run_quality_checks(spark, empty_folder, lake.root, NOW)
    assert (caplog.text.count("| OK |"), caplog.text.count("| ALERTA |")) == (39, 1)


def test_report_covers_last_five_minutes_or_falls_back_to_latest_run(spark):
    ages_in_minutes = {"one": 1, "five": 5, "six": 6}
    entries = [
        {"data_execucao": NOW - timedelta(minutes=age), "regra": name, "status": "OK"}
        for name, age in ages_in_minutes.items()
    ]
    log_df = create_input_df(spark, "log_qualidade", *entries)
    assert collect_rows(get_latest_check_results(log_df, NOW), "regra") == [
        ("five",),
        ("one",),
    ]
    assert collect_rows(
        get_latest_check_results(log_df, NOW + timedelta(days=1)), "regra"
    ) == [("one",)]


def test_incident_periods_end_at_next_passing_check(spark):
    checks = [
        (1, "FALHA", 3),
        (2, "OK", 99),
        (2, "ALERTA", 8),
        (3, "OK", 0),
        (9, "FALHA", 1),
    ]
    entries = [
        {
            "data_execucao": NOW.replace(day=day),
            "status": status,
            "registros_afetados": count,
        }
        for day, status, count in checks
    ]
    incidents_df = find_incident_periods(
        create_input_df(spark, "log_qualidade", *entries)
    )
    july_1, july_2, july_3, july_9 = (datetime(2026, 7, day) for day in (1, 2, 3, 9))
    assert_rows_equal(
        incidents_df.drop("regra", "tabela", "detalhe"),
        [(july_1, july_2, 2, 8, july_3), (july_9, july_9, 1, 1, None)],
    )


def test_row_counts_handle_missing_and_corrupt_tables(spark, lake):
    for name, row_count in (("gold.full", 3), ("gold.empty", 0), ("gold.damaged", 3)):
        lake.replace(name, spark.range(row_count))
    for path in Path(lake.root).glob("tables/gold/damaged/*/*.parquet"):
        # Simulate a corrupt Parquet file.
        path.write_bytes(b"not Parquet at all")
    counts_df = count_table_rows(
        lake, ["gold.full", "gold.empty", "gold.damaged", "gold.none"]
    )
    assert collect_rows(counts_df) == [
        ("gold.full", True, 3),
        ("gold.empty", True, 0),
        ("gold.damaged", False, None),
        ("gold.none", False, None),
    ]


def test_delivery_health_has_exact_counts_and_approximate_quantiles(
    spark, awkward_folder, empty_folder
):
    for folder in (get_data_folder("sf0.1"), awkward_folder, empty_folder):
        events_by_day = defaultdict(list)
        for *_, event_time, delivered_at, is_parseable, _payload in run_reference_query(
            folder, "timed_events"
        ):
            delay = (delivered_at - event_time).total_seconds() if event_time else None
            events_by_day[delivered_at.date()].append((is_parseable, delay))
        actual_rows = collect_rows(event_delivery_health(spark, folder))
        assert sorted(row[0] for row in actual_rows) == sorted(events_by_day)
        for day, *counts, p50, p95, p99 in actual_rows:
            delays = [delay for _, delay in events_by_day[day] if delay is not None]
            malformed_count = sum(
                not is_parseable for is_parseable, _ in events_by_day[day]
            )
            late_count = sum(delay > 3600 for delay in delays)
            assert counts == [
                len(events_by_day[day]),
                malformed_count,
                len(delays),
                late_count,
            ]
            assert_quantiles_within_rank_error(
                delays, {0.5: p50, 0.95: p95, 0.99: p99}, tolerance=0.001
            )
