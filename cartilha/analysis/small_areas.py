"""Small area estimation: shrink municipal rates towards the state mean based on their uncertainty.

Uses the Fay-Herriot (1979) model, with its method-of-moments estimator of the between-municipality
variance.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analysis.pupils import (
    PUPILS_AND_MUNICIPALITIES,
    weighted_pupils,
    with_territory,
)
from cartilha.domain import MAX_RATE
from cartilha.functions.measures import literate_weight
from cartilha.functions.numbers import percent
from cartilha.operators.joins import join_null_safe
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.session import materialize

_STATE_YEAR_KEY = ("ano", "sigla_uf")
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 100


def compute_smoothed_rates(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the direct rate by year and municipality, and shrink it towards the state mean.

    The direct rate is weighted by the share of its variance that is not sampling error. The
    between-municipality variance is zero for a state with a single municipality, or in which all or
    no pupils are literate.
    """
    direct_rates = materialize(_compute_direct_rates(pupils, municipalities))
    pooled_rate = percent(F.sum("literate_weight"), F.sum("weight"))
    state_estimates = direct_rates.groupBy(*_STATE_YEAR_KEY).agg(
        (pooled_rate * (MAX_RATE - pooled_rate)).alias("pupil_variance"),
        pooled_rate.alias("media_uf"),
        F.lit(0.0).alias("variancia_entre"),
    )
    for _ in range(_MAX_ITERATIONS):
        state_estimates = materialize(
            _update_variance_estimate(_with_precision(direct_rates, state_estimates))
        )
        if state_estimates.filter("moved").isEmpty():
            break
    direct_weight = F.coalesce(
        F.col("variancia_entre") * F.col("precision"), F.lit(0.0)
    )
    smoothed_rate = F.col("media_uf") + direct_weight * (
        F.col("taxa_direta") - F.col("media_uf")
    )
    return _with_precision(direct_rates, state_estimates).select(
        "ano",
        "id_municipio",
        "sigla_uf",
        "n_efetivo",
        "taxa_direta",
        "media_uf",
        "variancia_entre",
        smoothed_rate.alias("taxa_estabilizada"),
    )


def _compute_direct_rates(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    total_weight = F.sum("peso_aluno")
    sum_squared_weights = F.sum(F.col("peso_aluno") * F.col("peso_aluno"))
    direct_rates = (
        drop_null_rows(weighted_pupils(pupils), "id_municipio")
        .groupBy("ano", "id_municipio")
        .agg(
            total_weight.alias("weight"),
            literate_weight().alias("literate_weight"),
            F.try_divide(total_weight * total_weight, sum_squared_weights).alias(
                "n_efetivo"
            ),
            percent(literate_weight(), total_weight).alias("taxa_direta"),
        )
    )
    return with_territory(direct_rates, municipalities).drop("nome_regiao")


def _with_precision(direct_rates: DataFrame, state_estimates: DataFrame) -> DataFrame:
    """Join the state estimates and add each municipal rate's precision (inverse variance)."""
    variance = F.col("variancia_entre") + F.col("pupil_variance") / F.col("n_efetivo")
    precision = F.when(F.col("pupil_variance") > 0, 1 / variance)
    return join_null_safe(
        direct_rates, state_estimates, _STATE_YEAR_KEY, "inner"
    ).withColumn("precision", precision)


def _update_variance_estimate(direct_rates: DataFrame) -> DataFrame:
    """Step towards the variance at which the weighted sum of squares equals its degrees of freedom.

    Applies one Newton step to the reciprocal of the sum of squares. The reciprocal is concave and
    nearly linear in the variance, so iterating from zero converges quickly without overshooting.
    """
    precision = F.col("precision")
    deviation = F.col("taxa_direta") - F.col("media_uf")
    moments = [F.sum(precision * deviation**power) for power in range(3)]
    sq_precision_moments = [
        F.sum(precision * precision * deviation**power) for power in range(3)
    ]
    mean_shift = moments[1] / moments[0]
    dof = F.count("*") - 1
    sum_squares = moments[2] - mean_shift * moments[1]
    neg_derivative = (
        sq_precision_moments[2]
        - 2 * mean_shift * sq_precision_moments[1]
        + mean_shift * mean_shift * sq_precision_moments[0]
    )
    needs_update = F.coalesce(
        (dof > 0) & (sum_squares > dof * (1 + _TOLERANCE)), F.lit(False)
    )
    step = F.when(
        needs_update,
        F.try_divide(sum_squares * (sum_squares - dof), dof * neg_derivative),
    )
    return direct_rates.groupBy(*_STATE_YEAR_KEY, "pupil_variance").agg(
        (F.max("media_uf") + F.coalesce(mean_shift, F.lit(0.0))).alias("media_uf"),
        (F.max("variancia_entre") + F.coalesce(step, F.lit(0.0))).alias(
            "variancia_entre"
        ),
        needs_update.alias("moved"),
    )


def small_area_rates(spark: SparkSession, location: str) -> DataFrame:
    """Return smoothed pupil-based municipal rates, so sampling noise does not misdirect support."""
    return compute_smoothed_rates(
        *read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES)
    )
