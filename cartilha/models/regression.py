"""Regression models that explain and forecast next year's rate."""

from functools import partial

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import MAX_RATE, MIN_RATE
from cartilha.functions.measures import is_valid_rate
from cartilha.functions.numbers import clamp
from cartilha.models.features import (
    FEATURE_KEY,
    NEXT_RATE,
    RATE,
    FeatureScaler,
    is_constant,
    municipality_features,
    get_latest_year,
    build_observed_features,
)
from cartilha.operators.reshape import union_by_name
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import open_tables
from cartilha.session import run_concurrently, materialize

EXPLANATORY_COLUMNS = (RATE, "proficiencia_media", "participacao")
PREDICTORS = (*EXPLANATORY_COLUMNS, "size", "to_target", "to_next_target")

RIDGE_PENALTY = 0.3

# Clip predictors to this many standard deviations so data entry errors cannot dominate a model.
_OUTLIER_LIMIT = 4.0

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def _fit_least_squares(train_df: DataFrame) -> list[float] | None:
    """Compute the OLS intercept and slopes from single-pass covariances, or None if not unique."""
    columns = [*EXPLANATORY_COLUMNS, NEXT_RATE]
    cov_expr = F.array(
        *[F.covar_pop(a, b) for a in EXPLANATORY_COLUMNS for b in columns]
    )
    means_expr = F.array(*map(F.avg, columns))
    row_count, means, cov_values = train_df.agg(
        F.count("*"), means_expr, cov_expr
    ).first()
    if row_count <= len(EXPLANATORY_COLUMNS):
        return None
    cov_matrix = np.reshape(cov_values, (len(EXPLANATORY_COLUMNS), len(columns)))
    cov_xx = cov_matrix[:, :-1]
    cov_xy = cov_matrix[:, -1]
    stddevs = np.sqrt(np.abs(np.diag(cov_xx)))
    if any(map(is_constant, means, stddevs)):
        return None
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
        return None
    slopes = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def fit_next_rate_ols(features: DataFrame) -> DataFrame:
    """Regress next year's rate on this year's features with OLS and return one row per term."""
    train_df = materialize(
        drop_null_rows(features, *EXPLANATORY_COLUMNS, NEXT_RATE).select(
            *EXPLANATORY_COLUMNS, NEXT_RATE
        )
    )
    terms = {
        "intercepto": F.lit(1.0),
        **{name: F.col(name) for name in EXPLANATORY_COLUMNS},
    }
    solution = _fit_least_squares(train_df) or [None] * len(terms)
    coefficients = {
        term: F.lit(value).cast("double")
        for term, value in zip(terms, solution, strict=True)
    }
    residual = F.col(NEXT_RATE) - sum(
        coefficients[term] * terms[term] for term in terms
    )
    mse = F.avg(residual * residual)
    metrics = train_df.agg(
        F.count("*").alias("linhas_treino"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop(NEXT_RATE))).alias("r2"),
    )
    return (
        metrics.withColumns(coefficients)
        .unpivot(metrics.columns, list(terms), "termo", "coeficiente")
        .select("termo", "coeficiente", *metrics.columns)
    )


def with_predictors(features: DataFrame) -> DataFrame:
    """Add the derived predictors. Targets outside the valid rate range are treated as null."""
    target_gaps = {
        name: F.when(is_valid_rate(target), F.col(target) - F.col(RATE))
        for name, target in (("to_target", "meta"), ("to_next_target", "meta_seguinte"))
    }
    return features.withColumns({"size": F.log1p("alunos_avaliados"), **target_gaps})


def build_predictor_vector(scaler: FeatureScaler) -> Column:
    """Build the feature vector, standardising and mean-imputing with training set statistics."""
    scaled_cols = map(scaler.standard, PREDICTORS)
    clipped_cols = [
        clamp(column, -_OUTLIER_LIMIT, _OUTLIER_LIMIT) for column in scaled_cols
    ]
    return array_to_vector(F.array(*clipped_cols, *scaler.region_flags()))


def forecast_year(rows: DataFrame, year: int) -> DataFrame:
    """Return the rows for ``year`` with ``taxa_prevista``, training on earlier years only.

    The model is a ridge regression on the change in rate, so with little evidence the forecast
    shrinks towards this year's rate plus the mean change rather than towards the national mean.
    """
    train_df = drop_null_rows(rows, NEXT_RATE).filter(F.col("ano") < year)
    scoring_df = rows.filter(F.col("ano") == year)
    scaler = FeatureScaler.measure(train_df, PREDICTORS)
    if not scaler.rows:
        return scoring_df.withColumn("taxa_prevista", F.lit(None).cast("double"))
    vector = build_predictor_vector(scaler).alias("features")
    rate_change = (F.col(NEXT_RATE) - F.col(RATE)).alias("label")
    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    predictions = estimator.fit(train_df.select(vector, rate_change)).transform(
        scoring_df.select("*", vector)
    )
    forecast = F.round(clamp(F.col(RATE) + F.col("prediction"), MIN_RATE, MAX_RATE), 6)
    return predictions.select(*rows.columns, forecast.alias("taxa_prevista"))


def forecast_rates(features: DataFrame) -> DataFrame:
    """Forecast from the latest year (``futuro``) and backtest on the previous year (``teste``)."""
    predictors_df = materialize(with_predictors(features))
    latest_year = get_latest_year(predictors_df)
    years = (latest_year, latest_year - 1)
    forecasts = union_by_name(
        run_concurrently(
            predictors_df.sparkSession, partial(forecast_year, predictors_df), years
        )
    )
    split = (
        F.when(F.col("ano") == latest_year, "futuro")
        .otherwise("teste")
        .alias("conjunto")
    )
    return forecasts.select(*FEATURE_KEY, split, RATE, NEXT_RATE, "taxa_prevista")


def rate_regression(spark: SparkSession, location: str) -> DataFrame:
    """Regress next year's rate on this year's rate, proficiency and participation."""
    return fit_next_rate_ols(build_observed_features(open_tables(spark, location)))


def rate_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast each municipality's rate for the next cycle, with a backtest on the latest one."""
    return forecast_rates(municipality_features(spark, location))
