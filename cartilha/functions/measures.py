"""Column expressions for literacy indicator metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import LITERACY_CUTOFF, MAX_RATE, MIN_RATE
from cartilha.functions.numbers import percent


def is_valid_rate(column: str) -> Column:
    """Check whether a rate or target is between 0 and 100. Returns null for null input."""
    return F.col(column).between(MIN_RATE, MAX_RATE)


def percentage_point_diff(value_col: str, baseline_col: str) -> Column:
    """Return the percentage point difference, rounded to two decimals (ties away from zero)."""
    return F.round(F.col(value_col) - F.col(baseline_col), 2)


def literate_weight(
    score_col: str = "proficiencia",
    weight_col: str = "peso_aluno",
    cutoff: float = LITERACY_CUTOFF,
) -> Column:
    """Sum the weights of students scoring at or above the cutoff, or return zero if none do."""
    return F.coalesce(
        F.sum(F.when(F.col(score_col) >= cutoff, F.col(weight_col))), F.lit(0.0)
    )


def weighted_literacy_rate(
    score_col: str = "proficiencia",
    weight_col: str = "peso_aluno",
    cutoff: float = LITERACY_CUTOFF,
) -> Column:
    """Aggregate to the weighted percentage of scored students at or above the cutoff."""
    scored_weight = F.sum(F.when(F.col(score_col).isNotNull(), F.col(weight_col)))
    return percent(literate_weight(score_col, weight_col, cutoff), scored_weight)
