"""Calibrate the weights of scored pupils to enrolment totals by raking.

The factor for each cell (year, municipality, network) is the product of a municipality multiplier
and a network multiplier. Given a year's four network multipliers, the municipality multipliers have
a closed form, so Newton's method solves for only those four, with one aggregation per iteration.
"""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartilha.domain import SCHOOL_NETWORKS
from cartilha.operators.counts import total
from cartilha.operators.joins import broadcast_if_small
from cartilha.operators.reshape import create_literal_df
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.session import materialize

TOLERANCE = 1e-9
MAX_ITERATIONS = 100

_NETWORKS = range(len(SCHOOL_NETWORKS))
_NETWORK_PAIRS = list(combinations(_NETWORKS, 2))


def calibrate_weights(pupils: DataFrame) -> DataFrame:
    """Compute per-cell factors that scale weights to enrolment by municipality and by network."""
    municipal_totals = materialize(_aggregate_enrolment_and_weights(pupils))
    log_multipliers: dict[int, np.ndarray] = {}
    for _ in range(MAX_ITERATIONS):
        fitted = _fit_municipalities(municipal_totals, log_multipliers)
        steps = {
            row.ano: _compute_newton_step(row)
            for row in _compute_network_margins(fitted).collect()
        }
        if not any(step.any() for step in steps.values()):
            return _compute_cell_factors(fitted)
        log_multipliers = {
            year: log_multipliers.get(year, 0.0) + step for year, step in steps.items()
        }
    raise ArithmeticError(f"The weights did not settle in {MAX_ITERATIONS} steps.")


def _aggregate_enrolment_and_weights(pupils: DataFrame) -> DataFrame:
    """Aggregate by year and municipality into per-network arrays, with 0 for excluded cells."""
    is_valid = F.isnotnull("proficiencia") & (F.col("peso_aluno") > 0)
    cells = (
        drop_null_rows(pupils, "ano", "id_municipio", "id_aluno")
        .filter(F.col("rede").isin(*SCHOOL_NETWORKS))
        .groupBy("ano", "id_municipio", "rede")
        .agg(
            F.count("*").alias("enrolled"),
            F.sum(F.when(is_valid, F.col("peso_aluno"))).alias("weight"),
        )
    )
    network_filters = [F.col("rede") == code for code in SCHOOL_NETWORKS]
    network_aggs = [
        F.array(
            *[total(F.when(condition, F.col(column))) for condition in network_filters]
        ).alias(column)
        for column in ("enrolled", "weight")
    ]
    return (
        drop_null_rows(cells, "weight")
        .groupBy("ano", "id_municipio")
        .agg(*network_aggs)
    )


def _fit_municipalities(
    municipal_totals: DataFrame, log_multipliers: dict[int, np.ndarray]
) -> DataFrame:
    """Add each municipality's total enrolment and each network's ``share`` of its scaled weight."""
    rows = [(year, np.exp(values).tolist()) for year, values in log_multipliers.items()]
    multipliers = create_literal_df(
        municipal_totals.sparkSession, rows, "ano bigint, multiplier array<double>"
    )
    scaled_weights = [
        F.col("weight")[n] * F.coalesce(F.col("multiplier")[n], F.lit(1))
        for n in _NETWORKS
    ]
    total_weight = sum(scaled_weights)
    return municipal_totals.join(
        broadcast_if_small(multipliers, len(rows)), "ano", "left"
    ).withColumns(
        {
            "pupils": sum(F.col("enrolled")[n] for n in _NETWORKS),
            "share": F.array(*[weight / total_weight for weight in scaled_weights]),
        }
    )


def _compute_network_margins(fitted: DataFrame) -> DataFrame:
    """Compute target and fitted network totals and pairwise network overlap for each test year."""
    enrolment = F.col("pupils")
    shares = [F.col("share")[n] for n in _NETWORKS]
    return fitted.groupBy("ano").agg(
        F.array(*[F.sum(F.col("enrolled")[n]) for n in _NETWORKS]).alias("wanted"),
        F.array(*[F.sum(enrolment * shares[n]) for n in _NETWORKS]).alias("fitted"),
        F.array(
            *[F.sum(enrolment * shares[m] * shares[n]) for m, n in _NETWORK_PAIRS]
        ).alias("overlap"),
    )


def _compute_newton_step(margins: Row) -> np.ndarray:
    """Return the update to a year's log multipliers, or zeros once its network totals converge."""
    target_totals = np.array(margins.wanted, dtype=float)
    residuals = target_totals - np.array(margins.fitted)
    if np.all(np.abs(residuals) <= TOLERANCE * target_totals):
        return np.zeros_like(target_totals)
    overlap = np.zeros((len(target_totals), len(target_totals)))
    for (m, n), value in zip(_NETWORK_PAIRS, margins.overlap, strict=True):
        overlap[m, n] = overlap[n, m] = value
    # Multipliers are only identified up to scale; a small ridge term makes the solution unique.
    hessian = np.diag(overlap.sum(axis=1) + 1e-12 * (target_totals + 1)) - overlap
    step = np.linalg.solve(hessian, residuals)
    # Damp large steps logarithmically so the method converges from any starting point.
    step_range = np.ptp(step[target_totals > 0])
    return step * math.log1p(step_range) / step_range


def _compute_cell_factors(fitted: DataFrame) -> DataFrame:
    networks = F.arrays_zip(F.lit(list(SCHOOL_NETWORKS)), "enrolled", "weight", "share")
    cells = fitted.select(
        "ano",
        "id_municipio",
        "pupils",
        F.inline(networks).alias("rede", "inscritos", "peso_original", "own_share"),
    ).filter(F.col("inscritos") > 0)
    calibrated_weight = F.col("pupils") * F.col("own_share")
    return cells.withColumns(
        {
            "fator": calibrated_weight / F.col("peso_original"),
            "peso_calibrado": calibrated_weight,
        }
    ).drop("pupils", "own_share")


def calibrate_pupil_weights(spark: SparkSession, location: str) -> DataFrame:
    """Adjust pupil weights for absence so they match enrolment by municipality and by network."""
    return calibrate_weights(*read_tables(spark, location, "bronze.alunos"))
