"""Tests for analyses with no exact reference SQL query, plus a few hand-computed cases."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from cartilha.analysis import distributions, progress, schools, small_areas, trends
from cartilha.analysis.calibration import calibrate_weights, calibrate_pupil_weights
from cartilha.analysis.pupils import PUPILS_AND_MUNICIPALITIES
from cartilha.plans.catalog import read_tables
from tests.support import (
    SQL_STATEMENTS,
    assert_quantiles_within_rank_error,
    assert_rows_equal,
    get_data_folder,
    create_input_df,
    collect_rows,
    run_sql,
    run_reference_query,
    table,
)


@pytest.fixture(params=["sf0.1", "awkward_folder", "empty_folder"])
def folder(request):
    name = request.param
    return (
        request.getfixturevalue(name)
        if name.endswith("_folder")
        else get_data_folder(name)
    )


def make_pupil_record(
    municipality_id: str, network: str, score: float | None, weight: float | None
) -> dict:
    key_fields = {
        "ano": 2024,
        "id_aluno": "a",
        "id_municipio": municipality_id,
        "serie": "2",
        "rede": network,
    }
    return key_fields | {"proficiencia": score, "peso_aluno": weight}


def create_empty_municipalities_df(spark):
    return table(spark, "id_municipio string, sigla_uf string, nome_regiao string")


def test_gini_matches_pairwise_mean_difference_formula(spark):
    groups = {
        "mixed": [10.0, 10.0, 35.5, 80.0, 99.0],
        "equal": [0.1] * 3,
        "zero": [0.0] * 2,
    }
    rows = [
        (2024, name, "2", "3", rate) for name, rates in groups.items() for rate in rates
    ]
    schema = "ano int, nome_regiao string, serie string, rede string, taxa_alfabetizacao double"
    inequality_df = trends.compute_rate_inequality(table(spark, schema, *rows))
    actual = dict(collect_rows(inequality_df, "nome_regiao", "gini"))
    rates = groups["mixed"]
    gini = sum(abs(a - b) for a, b in product(rates, rates)) / (
        2 * len(rates) * sum(rates)
    )
    assert actual == {"mixed": pytest.approx(gini), "equal": 0.0, "zero": 0.0}


@pytest.mark.parametrize("unit", [1.0, 0.1, 3e7])
def test_weighted_quantile_boundaries_are_inclusive_and_scale_invariant(spark, unit):
    weights = {700.0: 1, 710.0: 4, 720.0: 2.5, 730.0: 2.5}
    records = [
        make_pupil_record("1", "3", score, unit * weight)
        for score, weight in weights.items()
    ]
    actual_df = distributions.compute_weighted_quantiles(
        create_input_df(spark, "alunos", *records)
    )
    assert collect_rows(actual_df, *distributions.QUANTILES) == [
        (700.0, 710.0, 710.0, 720.0, 730.0)
    ]


def test_state_rate_can_decrease_while_every_municipality_improves(spark):
    literacy_weights = {
        (2023, "strong"): (72.0, 18.0),
        (2023, "weak"): (2.0, 8.0),
        (2024, "strong"): (45.0, 5.0),
        (2024, "weak"): (15.0, 35.0),
    }
    records = [
        make_pupil_record(municipality_id, "3", score, weight) | {"ano": year}
        for (year, municipality_id), weights in literacy_weights.items()
        for score, weight in zip((800.0, 700.0), weights, strict=True)
    ]
    actual_df = progress.decompose_change(
        create_input_df(spark, "alunos", *records),
        create_empty_municipalities_df(spark),
    )
    assert_rows_equal(actual_df, [(2024, None, 74.0, 60.0, 10.0, -24.0)])


@pytest.mark.parametrize(
    ("target", "effort"),
    [(20.0, (0, 0.0)), (21.0, (1, 3.0)), (60.0, (2, 3.0)), (61.0, (3, 43.0))],
)
def test_effort_to_target_selects_pupils_nearest_cutoff_first(spark, target, effort):
    records = [
        make_pupil_record("1", "3", score, 0.1)
        for score in (743.0, 740.0, 740.0, 700.0, 600.0)
    ]
    schema = (
        "id_municipio string, rede string, ano_base int, ano_meta int, meta_taxa double"
    )
    targets_df = table(spark, schema, ("1", None, 2023, 2024, target))
    actual_df = progress.compute_effort_to_target(
        create_input_df(spark, "alunos", *records), targets_df
    )
    assert_rows_equal(actual_df, [(2024, "1", target, 5, 20.0, *effort)])


@pytest.mark.parametrize(
    ("target", "needed"), [(40.0, 1), (41.0, 2), (80.0, 3), (81.0, 4)]
)
def test_effort_to_target_breaks_second_grade_ties_by_descending_weight(
    spark, target, needed
):
    records = [
        make_pupil_record("1", "3", 740.0, weight)
        for weight in (1.0, 2.0, 4.0, 2.0, 1.0)
    ]
    records.append(make_pupil_record("1", "3", 800.0, 50.0) | {"serie": "5"})
    schema = (
        "id_municipio string, rede string, ano_base int, ano_meta int, meta_taxa double"
    )
    targets_df = table(spark, schema, ("1", None, 2023, 2024, target))
    actual_df = progress.compute_effort_to_target(
        create_input_df(spark, "alunos", *records), targets_df
    )
    assert_rows_equal(actual_df, [(2024, "1", target, 5, 0.0, needed, 3.0)])


def reference_shrinkage_estimates(
    weights, literate_weights, squared_weight_sums
) -> list[np.ndarray]:
    direct_rates = 100 * literate_weights / weights
    effective_sizes = weights**2 / squared_weight_sums
    pooled_rate = sum(literate_weights) / sum(weights)
    if len(direct_rates) == 1 or pooled_rate in (0, 1):
        return np.broadcast_arrays(
            effective_sizes, direct_rates, 100 * pooled_rate, 0.0, 100 * pooled_rate
        )
    sampling_var = 1e4 * pooled_rate * (1 - pooled_rate) / effective_sizes
    low = 0.0
    high = 1e5
    for _ in range(100):
        between_var = (low + high) / 2
        mean = np.average(direct_rates, weights=1 / (between_var + sampling_var))
        too_low = (
            sum((direct_rates - mean) ** 2 / (between_var + sampling_var))
            > len(direct_rates) - 1
        )
        low, high = (between_var, high) if too_low else (low, between_var)
    shrunk_rates = mean + low / (low + sampling_var) * (direct_rates - mean)
    return np.broadcast_arrays(effective_sizes, direct_rates, mean, low, shrunk_rates)


def test_small_area_rates_match_bisection_reference(spark, folder):
    _, municipalities = run_sql(
        folder,
        f"""SELECT ano, id_municipio, sigla_uf,
            sum(peso_aluno), sum(literate_weight), sum(peso_aluno * peso_aluno)
        FROM ({SQL_STATEMENTS["weighted_pupils"]}) WHERE id_municipio IS NOT NULL GROUP BY ALL""",
    )
    rows_by_year_state = defaultdict(list)
    expected = []
    for municipality in municipalities:
        rows_by_year_state[municipality[0], municipality[2]].append(municipality)
    for state_rows in rows_by_year_state.values():
        estimates = np.transpose(
            reference_shrinkage_estimates(
                *np.array([municipality[3:] for municipality in state_rows]).T
            )
        )
        expected += [
            (*municipality[:3], *row)
            for municipality, row in zip(state_rows, estimates.tolist(), strict=True)
        ]
    assert_rows_equal(small_areas.small_area_rates(spark, folder), expected)


def test_approx_quantiles_are_within_rank_error(spark, folder):
    _, groups = run_sql(
        folder,
        f"""SELECT ano, sigla_uf, rede, list(proficiencia)
        FROM ({SQL_STATEMENTS["silver_pupils"]})
        LEFT JOIN ({SQL_STATEMENTS["territories"]}) USING (id_municipio)
        WHERE proficiencia IS NOT NULL GROUP BY ALL""",
    )
    scores_by_group = {row[:3]: row[3] for row in groups}
    actual = collect_rows(distributions.approx_score_quantiles(spark, folder))
    assert_rows_equal(
        [row[:4] for row in actual],
        [(*key, len(scores)) for key, scores in scores_by_group.items()],
    )
    for row in actual:
        quantiles = dict(zip(distributions.QUANTILES.values(), row[4:], strict=True))
        assert_quantiles_within_rank_error(
            scores_by_group[row[:3]], quantiles, tolerance=0.002
        )


def test_coverage_estimates_are_close_to_exact_distinct_counts(spark, folder):
    _, groups = run_sql(
        folder,
        f"""SELECT if(grouping(sigla_uf) = 1, 'brasil', 'uf'), ano, sigla_uf, count(*),
            count(DISTINCT id_aluno), count(DISTINCT id_escola), count(DISTINCT id_municipio)
        FROM alunos LEFT JOIN ({SQL_STATEMENTS["territories"]}) USING (id_municipio)
        WHERE ano IS NOT NULL AND id_aluno IS NOT NULL GROUP BY ano, ROLLUP (sigla_uf)""",
    )
    actual = collect_rows(distributions.approx_coverage_counts(spark, folder))
    assert {row[:4]: row[4:] for row in actual} == {
        row[:4]: pytest.approx(row[4:], rel=0.03) for row in groups
    }


def test_coverage_counts_empty_string_ids_but_not_nulls(spark):
    pupils_df = create_input_df(spark, "alunos", {"ano": 2024, "id_aluno": ""})
    assert_rows_equal(
        distributions.estimate_coverage(
            pupils_df, create_empty_municipalities_df(spark)
        ),
        [(level, 2024, None, 1, 1, 0, 0) for level in ("uf", "brasil")],
    )


def test_coverage_estimates_ignore_duplicates_and_row_order(spark):
    pupils_df, municipalities_df = read_tables(
        spark, get_data_folder("sf0.1"), *PUPILS_AND_MUNICIPALITIES
    )
    expected_df, actual_df = (
        distributions.estimate_coverage(df, municipalities_df).drop("linhas")
        for df in (pupils_df, pupils_df.union(pupils_df).repartition(5, "caderno"))
    )
    assert_rows_equal(actual_df, expected_df)


def test_bootstrap_error_is_close_to_linearised_error(spark, folder):
    actual = collect_rows(schools.bootstrap_rate_error(spark, folder))
    expected = run_reference_query(folder, "linearised_rate_error")
    assert_rows_equal([row[:4] for row in actual], [row[:4] for row in expected])
    assert {row[:2]: row[4] for row in actual} == {
        (year, state): pytest.approx(error, rel=0.25) if school_count >= 30 else None
        for year, state, school_count, _, error in expected
    }


def test_standard_error_equals_stddev_of_bootstrap_rates(spark):
    tables = read_tables(spark, get_data_folder("sf0.01"), *PUPILS_AND_MUNICIPALITIES)
    resampled_df = schools.bootstrap_rates(*tables, 200).filter(
        "resample > 0 AND schools >= 30"
    )
    rates_by_year_state = defaultdict(list)
    for year, state, rate in collect_rows(resampled_df, "ano", "sigla_uf", "rate"):
        rates_by_year_state[year, state].append(rate)
    assert {len(rates) for rates in rates_by_year_state.values()} == {200}
    errors_df = (
        schools.estimate_standard_errors(*tables)
        .filter("escolas >= 30")
        .drop("escolas", "taxa")
    )
    assert_rows_equal(
        errors_df,
        [(*key, statistics.stdev(rates)) for key, rates in rates_by_year_state.items()],
    )


def test_resamples_do_not_depend_on_partitioning(spark):
    pupils_df, municipalities_df = read_tables(
        spark, get_data_folder("sf0.01"), *PUPILS_AND_MUNICIPALITIES
    )
    assert_rows_equal(
        schools.estimate_standard_errors(pupils_df.repartition(7), municipalities_df),
        schools.estimate_standard_errors(pupils_df, municipalities_df),
    )


def test_dominant_school_does_not_inflate_size_weighted_error(spark):
    weights = {"huge": (5400.0, 600.0)} | {
        str(n): (n % 5 + 1.0, 7.0) for n in range(60)
    }
    records = [
        make_pupil_record("1", "3", score, weight) | {"id_escola": school_id}
        for school_id, school_weights in weights.items()
        for score, weight in zip((800.0, 700.0), school_weights, strict=True)
    ]
    pupils_df = create_input_df(spark, "alunos", *records)
    (row,) = collect_rows(
        schools.estimate_standard_errors(
            pupils_df, create_empty_municipalities_df(spark), by_size=True
        )
    )
    total_weight = sum(map(sum, weights.values()))
    literacy_rate = (
        sum(literate_weight for literate_weight, _ in weights.values()) / total_weight
    )
    residuals = [
        school_weights[0] - sum(school_weights) * literacy_rate
        for school_weights in weights.values()
    ]
    closed_form_error = 100 * math.hypot(*residuals) / total_weight
    assert row[2:] == (
        61,
        pytest.approx(100 * literacy_rate),
        pytest.approx(closed_form_error, rel=0.15),
    )


def assert_raked(cells: list[tuple]) -> None:
    """Assert both margins match enrolment and network factor ratios are equal across municipalities."""
    enrolled = Counter()
    calibrated = Counter()
    factors = {}
    ratios = {}
    for (
        year,
        municipality_id,
        network,
        count,
        weight,
        factor,
        calibrated_weight,
    ) in cells:
        assert math.isclose(calibrated_weight, weight * factor)
        for margin in ((year, "town", municipality_id), (year, "network", network)):
            enrolled[margin] += count
            calibrated[margin] += calibrated_weight
        factors.setdefault((year, municipality_id), {})[network] = factor
    assert calibrated == pytest.approx(dict(enrolled), rel=1e-8)
    for (year, _), network_factors in factors.items():
        for a, b in product(network_factors, network_factors):
            assert math.isclose(
                ratios.setdefault(
                    (year, a, b), network_factors[a] / network_factors[b]
                ),
                network_factors[a] / network_factors[b],
            )


def test_calibrated_weights_match_both_margins(spark, folder):
    _, cells = run_sql(
        folder,
        """SELECT ano, id_municipio, rede, count(*),
            sum(peso_aluno) FILTER (peso_aluno > 0 AND proficiencia IS NOT NULL) AS weight
        FROM alunos
        WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND id_aluno IS NOT NULL
            AND rede IN ('1', '2', '3', '4')
        GROUP BY ALL HAVING weight IS NOT NULL""",
    )
    actual = collect_rows(calibrate_pupil_weights(spark, folder))
    assert_rows_equal([row[:5] for row in actual], cells)
    assert_raked(actual)


def test_calibration_handles_extreme_weights_and_disconnected_networks(spark):
    records = [
        *[make_pupil_record("a", "1", 750.0, 1e-7)] * 40,
        *[make_pupil_record("a", "2", 750.0, 1e4)] * 3,
        *[
            make_pupil_record("b", "1", 750.0, 5.0),
            make_pupil_record("b", "2", 750.0, 0.5),
            make_pupil_record("b", "2", None, None),
        ],
        *[make_pupil_record("c", "3", 750.0, 2.0)] * 9,
        *[
            make_pupil_record("d", "4", 750.0, 2.0),
            make_pupil_record("d", "3", 750.0, 0.0),
        ],
    ]
    cells = collect_rows(calibrate_weights(create_input_df(spark, "alunos", *records)))
    assert len(cells) == 6
    assert_raked(cells)
