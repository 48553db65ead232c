"""Rate change decomposition and the improvement needed to meet targets, from pupil records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.analysis.pupils import (
    PUPILS_AND_MUNICIPALITIES,
    aggregate_weights,
    weighted_pupils,
    with_territory,
)
from cartilha.domain import LITERACY_CUTOFF, MUNICIPAL_NETWORK, SECOND_GRADE
from cartilha.functions.measures import is_valid_rate
from cartilha.functions.numbers import percent
from cartilha.operators.counts import total
from cartilha.operators.joins import join_lookup
from cartilha.operators.ordered import OrderedGroups, group_sum, sum_before
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.plans.silver import get_latest_targets, filter_due_targets
from cartilha.session import materialize

# Floating-point tolerance, in percentage points, for deciding whether a rate meets its target.
_RATE_TOLERANCE = 1e-7

_MUNICIPALITY_YEAR_KEY = ["id_municipio", "ano"]


def decompose_change(pupils: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Decompose each state's year-over-year rate change into performance and composition effects.

    The performance effect is the change within municipalities tested in both years, each weighted
    by its mean share of the state's pupils (Kitagawa, 1955). The composition effect is the
    remainder, due to changes in the tested population.
    """
    is_previous = F.col("years_back") == 1
    periods = {"before": is_previous, "now": ~is_previous}
    municipal_totals = (
        aggregate_weights(pupils)
        .withColumn("years_back", F.explode(F.lit([0, 1])))
        .groupBy(F.try_add("ano", "years_back").alias("ano"), "id_municipio")
        .agg(
            *[
                F.sum(F.when(in_period, F.col(column))).alias(f"{column}_{period}")
                for period, in_period in periods.items()
                for column in ("weight", "literate_weight")
            ]
        )
    )
    previous_municipal_rate, municipal_rate = (
        percent(f"literate_weight_{p}", f"weight_{p}") for p in periods
    )
    previous_state_rate, state_rate = (
        percent(F.sum(f"literate_weight_{p}"), F.sum(f"weight_{p}")) for p in periods
    )
    effect_at_previous_shares, effect_at_current_shares = (
        total((municipal_rate - previous_municipal_rate) * F.col(f"weight_{p}"))
        / F.sum(f"weight_{p}")
        for p in periods
    )
    performance_effect = (effect_at_previous_shares + effect_at_current_shares) / 2
    state_effects = (
        with_territory(municipal_totals, municipalities)
        .groupBy("ano", "sigla_uf")
        .agg(
            previous_state_rate.alias("taxa_anterior"),
            state_rate.alias("taxa"),
            performance_effect.alias("efeito_desempenho"),
            (state_rate - previous_state_rate - performance_effect).alias(
                "efeito_composicao"
            ),
        )
    )
    return drop_null_rows(state_effects, "taxa_anterior", "taxa")


def compute_effort_to_target(pupils: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the improvement needed to meet each valid target, by year and municipal network.

    Second graders below the cutoff are selected by descending score, then descending weight, until
    raising them to the cutoff would meet the target. ``alunos_a_recuperar`` is the number selected,
    and ``pontos_necessarios`` is the last selected pupil's score gap to the cutoff. Both are zero
    if the target is already met.
    """
    valid_targets = filter_due_targets(targets, pupils).filter(
        is_valid_rate("meta_taxa")
    )
    effective_targets = (
        get_latest_targets(valid_targets, ["id_municipio"])
        .drop("ano_base")
        .toDF(*_MUNICIPALITY_YEAR_KEY, "meta")
    )
    # Literate pupils all have a zero score gap, so they aggregate to one row per municipality.
    score_gap = F.greatest(LITERACY_CUTOFF - F.col("proficiencia"), F.lit(0.0))
    pupil_weight = F.when(score_gap > 0, F.col("peso_aluno")).alias("each")
    pupil_groups = materialize(
        weighted_pupils(pupils)
        .filter((F.col("serie") == SECOND_GRADE) & (F.col("rede") == MUNICIPAL_NETWORK))
        .groupBy(*_MUNICIPALITY_YEAR_KEY, score_gap.alias("lacking"), pupil_weight)
        .agg(F.count("*").alias("pupils"), F.sum("peso_aluno").alias("weight"))
    )
    marginal_scores = materialize(
        _find_marginal_scores(pupil_groups, effective_targets)
    )
    return marginal_scores.join(
        _count_marginal_pupils_needed(pupil_groups, marginal_scores),
        _MUNICIPALITY_YEAR_KEY,
        "left",
    ).select(
        "ano",
        "id_municipio",
        "meta",
        "alunos",
        "taxa",
        F.coalesce(F.col("earlier") + F.col("tied"), F.lit(0)).alias(
            "alunos_a_recuperar"
        ),
        F.coalesce("lacking", F.lit(0.0)).alias("pontos_necessarios"),
    )


def _find_marginal_scores(
    pupil_groups: DataFrame, effective_targets: DataFrame
) -> DataFrame:
    """Find each network's lowest selected score, pupils selected above it and weight shortfall."""
    sums = [F.sum(column).alias(column) for column in ("pupils", "weight")]
    scores = pupil_groups.groupBy(*_MUNICIPALITY_YEAR_KEY, "lacking").agg(*sums)
    cumulative_weights = OrderedGroups(
        pupil_groups, _MUNICIPALITY_YEAR_KEY, "lacking"
    ).scan(scores, ahead=sum_before("weight"), whole=group_sum("weight"))
    is_literate = F.col("lacking") == 0
    weight_shortfall = (F.col("meta") - _RATE_TOLERANCE) / 100 * F.col("whole") - F.col(
        "ahead"
    )
    is_selected = ~is_literate & (weight_shortfall > 0)
    selected_gap = F.when(is_selected, F.col("lacking"))
    selected_count = F.sum(F.when(is_selected, F.col("pupils")))
    return (
        join_lookup(
            cumulative_weights, effective_targets, _MUNICIPALITY_YEAR_KEY, "inner"
        )
        .groupBy(*_MUNICIPALITY_YEAR_KEY, "meta")
        .agg(
            F.sum("pupils").alias("alunos"),
            percent(total(F.when(is_literate, F.col("weight"))), F.sum("weight")).alias(
                "taxa"
            ),
            F.max(selected_gap).alias("lacking"),
            (selected_count - F.max_by("pupils", selected_gap)).alias("earlier"),
            F.max_by(weight_shortfall, selected_gap).alias("missing"),
        )
    )


def _count_marginal_pupils_needed(
    pupil_groups: DataFrame, marginal_scores: DataFrame
) -> DataFrame:
    """Count how many pupils tied at the marginal score are needed to cover the weight shortfall."""
    shortfalls = drop_null_rows(marginal_scores, "lacking").select(
        *_MUNICIPALITY_YEAR_KEY, "lacking", "missing"
    )
    ties = join_lookup(
        pupil_groups, shortfalls, [*_MUNICIPALITY_YEAR_KEY, "lacking"], "inner"
    )
    ties = materialize(ties.withColumn("lightness", -F.col("each")))
    cumulative_weights = OrderedGroups(ties, _MUNICIPALITY_YEAR_KEY, "lightness").scan(
        ties, ahead=sum_before("weight")
    )
    pupils_needed = F.greatest(
        (F.col("missing") - F.col("ahead")) / F.col("each"), F.lit(0)
    )
    return cumulative_weights.groupBy(*_MUNICIPALITY_YEAR_KEY).agg(
        F.sum(F.ceil(F.least(pupils_needed, "pupils"))).alias("tied")
    )


def rate_change_decomposition(spark: SparkSession, location: str) -> DataFrame:
    """Return each state's rate change split into municipal performance and composition effects."""
    return decompose_change(*read_tables(spark, location, *PUPILS_AND_MUNICIPALITIES))


def pupils_to_target(spark: SparkSession, location: str) -> DataFrame:
    """Return each municipal target gap in pupils and score points, so schools can act on it."""
    input_tables = ("bronze.alunos", "silver.metas_municipio")
    return compute_effort_to_target(*read_tables(spark, location, *input_tables))
