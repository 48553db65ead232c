"""Model tests using brute-force references, holdout sets, and synthetic data with ground truth."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartilha.models import clusters, density, outlook, profiles, regression, risk
from cartilha.models.features import (
    municipality_features,
    build_observed_features,
    build_yearly_rates,
)
from cartilha.plans.catalog import open_tables, read_tables
from cartilha.reports import REPORTS
from cartilha.session import materialize
from tests.support import assert_rows_equal, get_data_folder, collect_rows, table

RATE = "taxa_alfabetizacao"
NEXT_RATE = "taxa_seguinte"
PROFILE_SCHEMA = (
    f"id_municipio string, ano bigint, nome_regiao string, {RATE} double, gap double, "
    "proficiencia_media double"
)
TRAINING_SCHEMA = (
    f"{RATE} double, proficiencia_media double, participacao double, {NEXT_RATE} double"
)
RATES_SCHEMA = f"id_municipio string, ano bigint, {RATE} double, {NEXT_RATE} double"


def make_synthetic_features(num_municipalities: int = 600) -> list[tuple]:
    """Generate feature rows in which the next year's rate depends on proficiency.

    Includes missing values, outlier targets and a cluster of identical municipalities.
    """
    rng, rows = random.Random(4), []

    def maybe_null(value):
        return value if rng.random() > 0.05 else None

    for municipality in range(num_municipalities):
        rate = rng.uniform(5, 85)
        region = rng.choice(["Norte", "Sul", "", None])
        for year in (2023, 2024, 2025):
            score = rng.gauss(740, 15)
            target = rate + rng.gauss(3, 4)
            next_rate = min(
                max(rate + 3 + (score - 740) / 5 + rng.gauss(0, 2), 0.0), 100.0
            )
            next_target = 9999.0 if municipality % 97 == 0 else rate + rng.gauss(3, 4)
            profile = (
                region,
                rate,
                target,
                rate - target,
                next_target,
                municipality % 40,
            )
            pupil_metrics = (maybe_null(score), maybe_null(rng.uniform(70, 100)))
            if year == 2025 and municipality % 6 == 0:
                profile = ("Sul", 100.0, 80.0, 20.0, 84.0, 1)
                pupil_metrics = (800.0, 100.0)
            label = maybe_null(next_rate) if year < 2025 else None
            rows.append((f"{municipality:04}", year, *profile, *pupil_metrics, label))
            rate = next_rate
    return rows


@pytest.fixture(scope="module", params=["sample", "made up"])
def features(request, spark):
    sample_df = municipality_features(spark, get_data_folder("sf0.01"))
    synthetic_df = table(
        spark, sample_df.schema.toNullable().toDDL(), *make_synthetic_features()
    )
    return materialize(sample_df if request.param == "sample" else synthetic_df)


def create_profiles_df(spark, points):
    rows = [
        (f"{n:04}", 2025, "Norte", *map(float, point)) for n, point in enumerate(points)
    ]
    return table(spark, PROFILE_SCHEMA, *rows)


def standardise(points: pd.DataFrame) -> np.ndarray:
    values = points[list(profiles.PROFILE_COLUMNS)].to_numpy()
    return (values - values.mean(axis=0)) / values.std(axis=0)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def rank_neighbours(distances: np.ndarray, point: int) -> list[int]:
    """Return the indices of the other points sorted by distance, breaking ties by index."""
    return [
        other for other in np.argsort(distances[point], stable=True) if other != point
    ]


def test_regression_matches_numpy_least_squares(features):
    training = features.toPandas().dropna(
        subset=[*regression.EXPLANATORY_COLUMNS, NEXT_RATE]
    )
    design = np.column_stack(
        [np.ones(len(training)), training[list(regression.EXPLANATORY_COLUMNS)]]
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design, training[NEXT_RATE])
    mse = rss / len(training)
    metrics = (
        len(training),
        float(mse**0.5),
        float(1 - mse / training[NEXT_RATE].var(ddof=0)),
    )
    terms = zip(
        ["intercepto", *regression.EXPLANATORY_COLUMNS],
        coefficients.tolist(),
        strict=True,
    )
    assert_rows_equal(
        regression.fit_next_rate_ols(features), [(*term, *metrics) for term in terms]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1.0, 2.0, 4.0, 1.0), (2.0, 1.0, 8.0, 3.0), (5.0, 5.0, 5.0, 5.0)],
        [(n / 10, 700 + n * 0.3, float(n * n), float(n % 3)) for n in range(9)],
        [(float(n), float(n * n), 88.8, float(n % 3)) for n in range(9)],
    ],
    ids=["too few rows", "dependent predictors", "constant predictor"],
)
def test_rank_deficient_regression_returns_nulls(spark, rows):
    result = regression.fit_next_rate_ols(table(spark, TRAINING_SCHEMA, *rows))
    assert collect_rows(result.drop("termo")) == [(None, len(rows), None, None)] * 4


def test_r_squared_is_null_for_constant_label(spark):
    rows = [(float(n), float(n * n), float(n % 4), 61.7) for n in range(9)]
    intercept, *_ = collect_rows(
        regression.fit_next_rate_ols(table(spark, TRAINING_SCHEMA, *rows))
    )
    assert_rows_equal([intercept], [("intercepto", 61.7, 9, 0.0, None)])


def test_forecast_beats_naive_baseline_on_holdout_year(spark):
    forecasts = regression.rate_forecast(spark, get_data_folder("sf0.1")).toPandas()
    assert forecasts.taxa_prevista.between(0, 100).all()
    holdout = forecasts[forecasts.conjunto == "teste"].dropna()
    mse = holdout[["taxa_prevista", RATE]].sub(holdout[NEXT_RATE], axis=0).pow(2).mean()
    assert mse["taxa_prevista"] < mse[RATE]


def test_forecast_has_no_label_leakage(features):
    label = F.when(F.col("ano") == 2024, 0.0).otherwise(F.col(NEXT_RATE))
    baseline_df, perturbed_df = (
        regression.forecast_rates(df).where("conjunto = 'teste'").drop(NEXT_RATE)
        for df in (features, features.withColumn(NEXT_RATE, label))
    )
    assert baseline_df.count() == features.where("ano = 2024").count()
    assert_rows_equal(perturbed_df, baseline_df)


def test_forecast_is_null_without_prior_training_year(features):
    forecasts_df = regression.forecast_rates(features.where("ano >= 2024"))
    null_flags_df = forecasts_df.select(
        "conjunto", F.isnull("taxa_prevista")
    ).distinct()
    assert_rows_equal(null_flags_df, [("teste", True), ("futuro", False)])


def test_miss_risk_auc_and_calibration_on_holdout_municipalities(features):
    scored = risk.predict_next_year_risk(features).toPandas()
    assert len(scored) == features.where("meta_seguinte IS NOT NULL").count()
    assert scored.risco.between(0, 1).all()
    holdout = scored[scored.conjunto == "teste"]
    missed = holdout.perdeu_meta.astype(bool)
    assert holdout.id_municipio.str.endswith(("0", "5")).all()
    concordant_pairs = (
        holdout.risco[missed].to_numpy()[:, None] > holdout.risco[~missed].to_numpy()
    )
    assert concordant_pairs.mean() > 0.68
    assert abs(holdout.risco.mean() - missed.mean()) < 0.05


def test_miss_risk_is_null_for_single_class_training_data(features):
    result = risk.predict_next_year_risk(
        features.withColumn("meta_seguinte", F.lit(0.0))
    )
    assert set(collect_rows(result, "risco")) == {(None,)}


def test_long_term_risk_is_calibrated_on_simulated_trajectories(spark):
    rng, num_series = np.random.default_rng(7), 3000
    levels = rng.normal(45, 8, (num_series, 1)) + np.cumsum(
        rng.normal(1.5, 2, (num_series, 10)), axis=1
    )
    observed = (levels + rng.normal(0, 3, levels.shape)).tolist()
    history = [
        (str(municipality), 2021 + n, series[n], series[n + 1] if n < 4 else None)
        for municipality, series in enumerate(observed)
        for n in range(5)
    ]
    rates = table(spark, RATES_SCHEMA, *history)
    targets = table(
        spark,
        "id_municipio string, rede string, ano_base bigint, ano_meta bigint, meta_taxa double",
        *[
            (str(municipality), None, 2023, 2030, 62.0)
            for municipality in range(num_series)
        ],
    )
    scored = outlook.predict_long_term_risk(rates, targets).toPandas()
    scored["missed"] = [
        observed[int(municipality)][-1] < 62 for municipality in scored.id_municipio
    ]
    quintiles = scored.groupby(pd.qcut(scored.risco, 5), observed=True)[
        ["risco", "missed"]
    ].mean()
    assert len(scored) == num_series
    assert (quintiles.risco - quintiles.missed).abs().max() < 0.05
    assert quintiles.missed.iloc[0] < 0.2 and quintiles.missed.iloc[-1] > 0.9


def test_long_term_risk_backtest_on_latest_observed_year(spark):
    table_names = ("bronze.indicador_municipio", "silver.metas_municipio")
    results, targets = read_tables(spark, get_data_folder("sf0.1"), *table_names)
    rates = build_yearly_rates(results)
    predicted_df = outlook.predict_long_term_risk(rates, targets, year=2025)
    history_only_df = outlook.predict_long_term_risk(
        build_yearly_rates(results.where("ano < 2025")), targets, 2025
    )
    assert_rows_equal(predicted_df, history_only_df)

    scored = predicted_df.join(rates.where("ano = 2025"), "id_municipio").toPandas()
    missed = scored[RATE] < scored.meta_2025
    z_scores = (scored[RATE] - scored.taxa_prevista_2025) / scored.desvio_previsao
    assert ((scored.risco - missed) ** 2).mean() < missed.var()
    assert 0.92 < (z_scores.abs() < 2).mean() < 0.98


def test_pupil_features_reduce_backtest_error(spark):
    tables = open_tables(spark, get_data_folder("sf0.1"))
    rates = materialize(build_observed_features(tables))
    targets = tables.read("silver.metas_municipio")

    def compute_mse(use_pupils: bool) -> float:
        predicted_df = outlook.predict_long_term_risk(rates, targets, 2025, use_pupils)
        scored = predicted_df.join(rates.where("ano = 2025"), "id_municipio").toPandas()
        return ((scored[RATE] - scored.taxa_prevista_2025) ** 2).mean()

    assert compute_mse(use_pupils=True) < compute_mse(use_pupils=False)


def test_five_year_prediction_interval_coverage(spark):
    tables = open_tables(spark, get_data_folder("sf0.1"))
    history_df = spark.read.parquet(
        f"{get_data_folder('sf0.1')}/historico_municipio.parquet"
    )
    coded_df = history_df.selectExpr("*", "'2' AS serie", "'3' AS rede")
    training_df = build_yearly_rates(coded_df.where("ano <= 2020"))
    predicted_df = outlook.predict_long_term_risk(
        training_df, tables.read("silver.metas_municipio"), 2025
    )
    actual_df = build_yearly_rates(tables.read("bronze.indicador_municipio")).where(
        "ano = 2025"
    )
    scored = predicted_df.join(actual_df, "id_municipio").toPandas()
    z_scores = (scored[RATE] - scored.taxa_prevista_2025) / scored.desvio_previsao
    assert 0.9 < (z_scores.abs() < 2).mean() < 0.98


def test_long_term_risk_is_null_without_history(spark):
    table_names = ("bronze.indicador_municipio", "silver.metas_municipio")
    results, targets = read_tables(spark, get_data_folder("sf0.001"), *table_names)
    predicted_df = outlook.predict_long_term_risk(
        build_yearly_rates(results.where("ano = 2025")), targets
    )
    assert set(collect_rows(predicted_df, "risco", "perdera_meta")) == {(None, None)}


def test_nearest_peers_match_brute_force(features):
    latest = (
        features.where("ano = 2025")
        .toPandas()
        .dropna(subset=list(profiles.PROFILE_COLUMNS))
    )
    latest = latest.sort_values("id_municipio")
    codes = latest.id_municipio.tolist()
    points = standardise(latest)
    distances = pairwise_distances(points, points)
    expected = [
        (code, rank, codes[other], float(distances[point, other]))
        for point, code in enumerate(codes)
        for rank, other in enumerate(rank_neighbours(distances, point)[:5], start=1)
    ]
    assert_rows_equal(profiles.find_nearest_peers(features), expected)


def test_kmeans_converges_with_low_inertia_and_is_deterministic(features):
    result = clusters.cluster_profiles_kmeans(features)
    clustered = result.toPandas()
    points = np.column_stack(
        [standardise(clustered), pd.get_dummies(clustered.nome_regiao)]
    )

    def compute_centroids(assignments: np.ndarray) -> np.ndarray:
        return np.array(
            [
                points[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )

    labels = clustered.grupo.to_numpy() - 1
    distances = pairwise_distances(points, compute_centroids(labels))
    assert clustered.distancia.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() > 0.99
    assert clustered.groupby("grupo")[RATE].mean().sort_values().index.tolist() == [
        1,
        2,
        3,
        4,
    ]

    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(50):
            centroids = compute_centroids(
                pairwise_distances(points, centroids).argmin(axis=1)
            )
        costs.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    assert (clustered.distancia**2).sum() < 1.05 * min(costs)
    assert_rows_equal(
        clusters.cluster_profiles_kmeans(features.repartition(3, "gap")), result
    )


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_kmeans_returns_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    points = [(50, 0, 740)] * 60 + [
        (50 + 100.0**-n, 0, 740) for n in range(distinct - 1)
    ]
    labels = collect_rows(
        clusters.cluster_profiles_kmeans(create_profiles_df(spark, points)), "grupo"
    )
    assert len(labels) == len(points)
    assert {label for (label,) in labels} == set(range(1, min(distinct, 4) + 1))


def test_dbscan_finds_non_convex_clusters_and_flags_noise(spark):
    angles = np.linspace(0, 2 * np.pi, 120, endpoint=False)
    ring = [(50 + 30 * np.cos(angle), 30 * np.sin(angle), 740) for angle in angles]
    centre = [(50 + x, y, 740) for x in range(-2, 3) for y in range(-2, 3)]
    outliers = [(65, 0, 740), (0, 50, 740)]
    result = density.cluster_profiles_dbscan(
        create_profiles_df(spark, ring + centre + outliers), radius=0.3
    )
    assert collect_rows(
        result.orderBy("id_municipio"), "grupo", "tamanho_grupo", "ruido"
    ) == (
        [("0000", 120, False)] * 120
        + [("0120", 25, False)] * 25
        + [(None, None, True)] * 2
    )


def test_dbscan_clusters_span_regions_only_when_by_region_is_false(spark):
    line_df = create_profiles_df(spark, [(rate, 0, 740) for rate in range(40)])
    two_regions_df = line_df.withColumn(
        "nome_regiao", F.when(F.col(RATE) < 20, "Norte").otherwise("Sul")
    )
    for by_region, expected_labels in ((True, {"0000", "0020"}), (False, {"0000"})):
        result = density.cluster_profiles_dbscan(
            two_regions_df, radius=1.0, by_region=by_region
        )
        assert {label for (label,) in collect_rows(result, "grupo")} == expected_labels


@pytest.mark.parametrize("centres", [[(60, 0, 750)], [(35, -15, 720), (75, 5, 770)]])
def test_dbscan_defaults_recover_true_clusters_in_single_region(spark, centres):
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(centre, (6, 4, 8), (250, 3)) for centre in centres])
    result = (
        density.cluster_profiles_dbscan(create_profiles_df(spark, points))
        .orderBy("id_municipio")
        .toPandas()
    )
    labels_per_blob = [
        result.grupo[start : start + 250] for start in range(0, len(points), 250)
    ]
    assert all((labels == labels.mode()[0]).mean() > 0.9 for labels in labels_per_blob)
    assert len({labels.mode()[0] for labels in labels_per_blob}) == len(centres)


@pytest.mark.parametrize("radius", [None, 1.0])
def test_dbscan_merges_clusters_within_radius(spark, radius):
    points = [(50, 0, 740)] * 6 + [(50.001, 0, 740)] * 6 + [(90, 0, 740)] * 6
    result = density.cluster_profiles_dbscan(
        create_profiles_df(spark, points), radius=radius
    )
    assert set(collect_rows(result, "grupo", "tamanho_grupo")) == {
        ("0000", 12),
        ("0012", 6),
    }


def test_dbscan_matches_brute_force(features):
    radius, min_neighbours = 0.3, 4
    result = density.cluster_profiles_dbscan(
        features, min_neighbours, radius
    ).toPandas()
    result = result.sort_values("id_municipio", ignore_index=True)
    distances = pairwise_distances(standardise(result), standardise(result))
    neighbours = [
        [other for other in rank_neighbours(distances, point) if row[other] <= radius]
        for point, row in enumerate(distances)
    ]
    labels = {
        point: point
        for point, nearby in enumerate(neighbours)
        if len(nearby) >= min_neighbours
    }
    edges = [
        (core, other)
        for core in labels
        for other in neighbours[core]
        if other in labels
    ]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    for point, row in result.iterrows():
        core = next(
            (index for index in [point, *neighbours[point]] if index in labels), None
        )
        if core is None:
            assert (row.papel, row.ruido) == ("ruido", True)
        else:
            role = "nucleo" if core == point else "borda"
            assert (row.papel, row.grupo) == (role, result.id_municipio[labels[core]])
    assert set(result.papel) == {"nucleo", "borda", "ruido"}


@pytest.mark.parametrize(
    "name",
    [
        "rate_regression",
        "rate_forecast",
        "target_miss_risk",
        "target_2030_risk",
        "similar_municipalities",
        "vulnerability_clusters",
        "vulnerability_density_clusters",
    ],
)
def test_models_preserve_schema_on_edge_case_and_empty_input(
    spark, awkward_folder, empty_folder, name
):
    edge_case_df, empty_case_df = (
        REPORTS[name](spark, folder) for folder in (awkward_folder, empty_folder)
    )
    assert edge_case_df.dtypes == empty_case_df.dtypes
    assert collect_rows(edge_case_df)
    assert len(collect_rows(empty_case_df)) == (4 if name == "rate_regression" else 0)
