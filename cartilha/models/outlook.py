"""Estimate the probability of missing a long-term target.

There are no 2030 outcomes yet to train a classifier on, so the probability comes from extrapolating
year-over-year rate changes to the target year. The forecast is then adjusted with a residual
correction from pupil features, fitted on a backtest of the latest year.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import FINAL_TARGET_YEAR, MAX_RATE, MIN_RATE
from cartilha.functions.measures import is_valid_rate
from cartilha.functions.numbers import clamp
from cartilha.models.features import (
    NEXT_RATE,
    RATE,
    FeatureScaler,
    get_latest_year,
    build_observed_features,
    with_region,
)
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import open_tables
from cartilha.plans.silver import get_latest_targets
from cartilha.session import materialize

# Floor on the rate-dependent shock variance, as a fraction of the average shock variance.
_MIN_VARIANCE_SHARE = 0.1

_PUPIL_FEATURES = {
    "proficiency": "proficiencia_media",
    "participation": "participacao",
    "size": "log1p(alunos_avaliados)",
}
_MIN_BACKTEST_ROWS = 100
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class AutoregressiveModel:
    """An AR(1) model with measurement noise.

    Next year's true rate is ``gain + persistence * rate`` plus a shock whose variance depends on
    the rate: rates near the maximum improve less and vary less. The observed rate is the true rate
    plus measurement noise, which, unlike the shocks, does not accumulate over time.
    """

    persistence: float
    gain: float
    gain_variance: float
    noise_variance: float
    mean_rate: float
    shock_variance: float
    shock_variance_per_point: float

    @classmethod
    def estimate(cls, rates: DataFrame) -> Self | None:
        """Fit by the method of moments. Return None with fewer than three yearly transitions."""
        # Each window partition has one row per year, and a labelled row precedes next year's row.
        rate_in_two_years = F.lead(NEXT_RATE).over(
            Window.partitionBy("id_municipio").orderBy("ano")
        )
        transitions = drop_null_rows(
            rates.withColumn("after_next", rate_in_two_years), NEXT_RATE
        )
        complete_case_rate = F.when(F.isnotnull("after_next"), F.col(RATE))
        count, mean_rate, variance, ols_slope, corrected_slope = transitions.agg(
            F.count("*"),
            F.avg(RATE),
            F.var_pop(RATE),
            F.regr_slope(NEXT_RATE, RATE),
            F.try_divide(
                F.covar_pop("after_next", RATE),
                F.covar_pop(NEXT_RATE, complete_case_rate),
            ),
        ).first()
        if count < 3:
            return None

        # Noise attenuates the OLS slope, but cancels in the ratio of lag-2 to lag-1 covariance.
        ols_slope = 1.0 if ols_slope is None else min(max(ols_slope, 0.0), 1.0)
        persistence = min(max(corrected_slope or 0.0, ols_slope), 1.0)
        noise_variance = (
            variance * (1 - ols_slope / persistence) if persistence else 0.0
        )

        observed_gain = F.col(NEXT_RATE) - persistence * F.col(RATE)
        yearly_gains = transitions.groupBy("ano").agg(
            F.avg(observed_gain).alias("gain")
        )
        gain, mean_gain_variance = yearly_gains.agg(
            F.avg("gain"), F.var_samp("gain") / F.count("*")
        ).first()
        squared_residual = (observed_gain - gain) ** 2
        residual_variance, variance_slope = transitions.agg(
            F.avg(squared_residual), F.regr_slope(squared_residual, RATE)
        ).first()
        return cls(
            persistence=persistence,
            gain=gain,
            # Year effects are shared by all municipalities, so a short history adds uncertainty.
            gain_variance=residual_variance / count + (mean_gain_variance or 0.0),
            noise_variance=noise_variance,
            mean_rate=mean_rate,
            shock_variance=max(
                residual_variance - noise_variance * (1 + persistence**2), 0.0
            ),
            shock_variance_per_point=variance_slope or 0.0,
        )

    @property
    def memory(self) -> float:
        """Yearly decay factor for observation weights; high when noise dominates the shocks."""
        shock = self.shock_variance
        noise = self.noise_variance
        if not noise:
            return 0.0
        return 2 * noise / (2 * noise + shock + math.sqrt(shock * (shock + 4 * noise)))

    def project(self, year: int) -> tuple[Column, Column]:
        """Return aggregate expressions for the forecast mean and standard deviation in ``year``.

        Both aggregate over one municipality's rates, weighted by ``age``.
        """
        weight = F.pow(self.memory, "age")
        horizon = year - F.col("ano")

        def weighted_mean(value: Column) -> Column:
            return F.sum(weight * value) / F.sum(weight)

        decay = F.pow(self.persistence, horizon)
        gain_factor = _geometric_sum(self.persistence, horizon)
        expected_rate = weighted_mean(decay * F.col(RATE) + gain_factor * self.gain)
        midpoint_rate = (weighted_mean(F.col(RATE)) + expected_rate) / 2
        shock_variance = F.greatest(
            self.shock_variance
            + self.shock_variance_per_point * (midpoint_rate - self.mean_rate),
            F.lit(self.shock_variance * _MIN_VARIANCE_SHARE),
        )
        variance = (
            shock_variance * weighted_mean(_geometric_sum(self.persistence**2, horizon))
            + self.gain_variance * weighted_mean(gain_factor) ** 2
            + self.noise_variance
            * (1 + weighted_mean(weight * decay * decay) / F.sum(weight))
        )
        return expected_rate, F.sqrt(variance)


def _geometric_sum(ratio: float, num_terms: Column) -> Column:
    return (
        num_terms
        if math.isclose(ratio, 1)
        else (1 - F.pow(ratio, num_terms)) / (1 - ratio)
    )


def _normal_cdf(z: Column) -> Column:
    # Logistic approximation from Bowling et al. (2009), accurate to within 0.00015.
    return 1 / (1 + F.exp(-z * (1.5976 + 0.07056 * z * z)))


def _project_rates(
    rates: DataFrame,
    model: AutoregressiveModel | None,
    year: int,
    feature_exprs: Mapping[str, str],
) -> DataFrame:
    """Return each municipality's forecast for ``year`` and feature means, using prior years."""
    expected_rate, stddev = (
        model.project(year) if model else [F.lit(None).cast("double")] * 2
    )
    age = F.max("ano").over(Window.partitionBy("id_municipio")) - F.col("ano")
    return materialize(
        rates.filter(F.col("ano") < year)
        .withColumn("age", age)
        .groupBy("id_municipio")
        .agg(
            F.max("ano").alias("ultimo_ano"),
            F.max_by(RATE, "ano").alias("ultima_taxa"),
            expected_rate.alias("expected"),
            stddev.alias("spread"),
            *[F.avg(F.expr(expr)).alias(name) for name, expr in feature_exprs.items()],
        )
    )


def _estimate_residual_correction(
    rates: DataFrame, model: AutoregressiveModel, forecasts: DataFrame, year: int
) -> Column:
    """Estimate a zero-mean additive forecast correction, in percentage points, from pupil features.

    The latest observed year is forecast from earlier years, and the residuals are regressed on the
    features. The correction decays with the same persistence as the rate itself.
    """
    latest_year = get_latest_year(rates)
    actuals = rates.filter(F.col("ano") == latest_year).select("id_municipio", RATE)
    backtest = _project_rates(rates, model, latest_year, _PUPIL_FEATURES).join(
        actuals, "id_municipio"
    )
    predictors = ["expected", *_PUPIL_FEATURES]
    backtest_scaler, forecast_scaler = (
        FeatureScaler.measure(df, predictors) for df in (backtest, forecasts)
    )
    if backtest_scaler.rows < _MIN_BACKTEST_ROWS:
        return F.lit(0.0)
    feature_vector = array_to_vector(
        F.array(*map(backtest_scaler.standard, predictors))
    ).alias("features")
    residuals = backtest.select(
        feature_vector, (F.col(RATE) - F.col("expected")).alias("label")
    )
    coefficients = (
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
        .fit(residuals)
        .coefficients
    )
    terms = zip(
        coefficients.toArray().tolist(),
        map(forecast_scaler.standard, predictors),
        strict=True,
    )
    return sum(coef * value for coef, value in terms) * model.persistence ** (
        year - latest_year - 1
    )


def predict_long_term_risk(
    rates: DataFrame,
    targets: DataFrame,
    year: int = FINAL_TARGET_YEAR,
    use_pupils: bool = False,
) -> DataFrame:
    """Forecast the rate, its standard deviation and the probability of missing the target.

    Returns one row per municipality with a valid target for ``year``. With ``use_pupils``,
    ``rates`` must include the columns added by ``with_assessment_stats``. Only earlier years are
    used, so a past ``year`` gives a backtest. All three outputs are null when there is too little
    history to fit the model.
    """
    known_label = F.when(F.col("ano") < year - 1, F.col(NEXT_RATE))
    rates = materialize(
        rates.filter(F.col("ano") < year).withColumn(NEXT_RATE, known_label)
    )
    model = AutoregressiveModel.estimate(rates)
    forecasts = _project_rates(
        rates, model, year, _PUPIL_FEATURES if use_pupils else {}
    )
    if model and use_pupils:
        corrected_rate = F.col("expected") + _estimate_residual_correction(
            rates, model, forecasts, year
        )
        forecasts = forecasts.withColumn("expected", corrected_rate)

    valid_targets = targets.filter(
        (F.col("ano_meta") == year) & is_valid_rate("meta_taxa")
    )
    shortfall = F.col("meta_taxa") - F.col("expected")
    miss_probability = _normal_cdf(F.try_divide(shortfall, "spread"))
    risk = F.round(F.coalesce(miss_probability, (shortfall > 0).cast("double")), 6)
    return forecasts.join(
        get_latest_targets(valid_targets, ["id_municipio"]), "id_municipio"
    ).select(
        "id_municipio",
        "ultimo_ano",
        "ultima_taxa",
        F.col("meta_taxa").alias(f"meta_{year}"),
        F.round(clamp(F.col("expected"), MIN_RATE, MAX_RATE), 6).alias(
            f"taxa_prevista_{year}"
        ),
        F.round("spread", 6).alias("desvio_previsao"),
        risk.alias("risco"),
        (risk > 0.5).alias("perdera_meta"),
    )


def target_2030_risk(spark: SparkSession, location: str) -> DataFrame:
    """Return each municipality's probability of missing its 2030 target and flag likely misses."""
    tables = open_tables(spark, location)
    targets = tables.read("silver.metas_municipio")
    risks = predict_long_term_risk(
        build_observed_features(tables), targets, use_pupils=True
    )
    return with_region(risks, tables.read("silver.dim_municipio"))
