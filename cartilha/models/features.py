"""Build the yearly feature table for municipal school networks and scale it for the models."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.domain import MUNICIPAL_NETWORK, SECOND_GRADE
from cartilha.functions.measures import is_valid_rate
from cartilha.functions.numbers import percent
from cartilha.operators.joins import enrich
from cartilha.operators.rows import drop_null_rows
from cartilha.plans.catalog import TableProvider, open_tables
from cartilha.plans.silver import filter_due_targets, get_unique_territories

RATE = "taxa_alfabetizacao"
NEXT_RATE = "taxa_seguinte"
FEATURE_KEY = ["id_municipio", "ano"]

# Regions are one-hot encoded. Cardinality above this limit means the column holds the wrong data.
MAX_REGIONS = 1000


def _filter_municipal_second_grade(df: DataFrame) -> DataFrame:
    in_scope = (F.col("serie") == SECOND_GRADE) & (F.col("rede") == MUNICIPAL_NETWORK)
    return drop_null_rows(df, *FEATURE_KEY).filter(in_scope)


def build_yearly_rates(raw_results: DataFrame) -> DataFrame:
    """Return each municipal network's yearly literacy rate, with next year's rate as the label."""
    rates = (
        _filter_municipal_second_grade(raw_results)
        .filter(is_valid_rate(RATE))
        .groupBy(*FEATURE_KEY)
        .agg(F.max(RATE).alias(RATE))
    )
    # After aggregation, each window partition has one row per year.
    year_window = Window.partitionBy("id_municipio").orderBy("ano")
    has_next_year = F.lead("ano").over(year_window) - 1 == F.col("ano")
    return rates.withColumn(
        NEXT_RATE, F.when(has_next_year, F.lead(RATE).over(year_window))
    )


def with_assessment_stats(rates: DataFrame, raw_pupils: DataFrame) -> DataFrame:
    """Add each year's number of assessed pupils, mean proficiency and participation rate."""
    assessment_stats = (
        _filter_municipal_second_grade(drop_null_rows(raw_pupils, "id_aluno"))
        .groupBy(*FEATURE_KEY)
        .agg(
            F.count("proficiencia").alias("alunos_avaliados"),
            F.avg("proficiencia").alias("proficiencia_media"),
            percent(F.count("proficiencia"), F.count("*")).alias("participacao"),
        )
    )
    return rates.join(assessment_stats, FEATURE_KEY, "left").fillna(
        {"alunos_avaliados": 0}
    )


def with_known_targets(rates: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the current and next year's targets and the gap to target, as of each row's year.

    Later vintages are excluded: they are set after next year's result and would leak the label.
    """
    year_offsets = {"meta": 0, "meta_seguinte": 1}
    vintage = F.struct("ano_base", "meta_taxa")
    known_targets = (
        filter_due_targets(targets, rates, years_ahead=1)
        .withColumn("ahead", F.explode(F.lit(list(year_offsets.values()))))
        .withColumn("ano", F.col("ano_meta") - F.col("ahead"))
        .filter(F.col("ano_base") <= F.col("ano"))
        .groupBy(*FEATURE_KEY)
        .agg(
            *[
                F.max(F.when(F.col("ahead") == offset, vintage))["meta_taxa"].alias(
                    name
                )
                for name, offset in year_offsets.items()
            ]
        )
    )
    return rates.join(known_targets, FEATURE_KEY, "left").withColumn(
        "gap", F.col(RATE) - F.col("meta")
    )


def with_region(rates: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add each municipality's region."""
    return enrich(
        rates, get_unique_territories(municipalities), "id_municipio", ["nome_regiao"]
    )


def build_observed_features(tables: TableProvider) -> DataFrame:
    """Build the features derived only from results and pupil records."""
    rates = build_yearly_rates(tables.read("bronze.indicador_municipio"))
    return with_assessment_stats(rates, tables.read("bronze.alunos"))


def build_numeric_features(tables: TableProvider) -> DataFrame:
    """Build all features except the region."""
    return with_known_targets(
        build_observed_features(tables), tables.read("silver.metas_municipio")
    )


def municipality_features(spark: SparkSession, location: str) -> DataFrame:
    """Return one feature row per municipal network and year, with next year's rate as the label."""
    tables = open_tables(spark, location)
    return with_region(
        build_numeric_features(tables), tables.read("silver.dim_municipio")
    ).select(
        *FEATURE_KEY,
        "nome_regiao",
        RATE,
        "meta",
        "gap",
        "meta_seguinte",
        "alunos_avaliados",
        "proficiencia_media",
        "participacao",
        NEXT_RATE,
    )


def get_latest_year(features: DataFrame) -> int:
    """Return the latest feature year, or 0 if empty. A literal value enables predicate pushdown."""
    return features.agg(F.max("ano")).first()[0] or 0


@dataclass(frozen=True)
class FeatureScaler:
    """Column means and standard deviations for scaling, and region names for one-hot encoding."""

    rows: int
    moments: dict[str, tuple[float | None, float | None]]
    regions: list[str]

    @classmethod
    def measure(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the column statistics in one pass, and collect the regions if ``df`` has them."""
        moment_exprs = [
            F.struct(F.avg(column), F.stddev_pop(column)) for column in columns
        ]
        row_count, *moments = df.agg(F.count("*"), *moment_exprs).first()
        regions = _collect_regions(df) if "nome_regiao" in df.columns else []
        return cls(
            row_count, dict(zip(columns, map(tuple, moments), strict=True)), regions
        )

    def standard(self, column: str) -> Column:
        """Return the column's z-score, or 0 for constant columns and null values."""
        mean, stddev = self.moments[column]
        if mean is None or is_constant(mean, stddev):
            return F.lit(0.0)
        return F.coalesce((F.col(column) - mean) / stddev, F.lit(0.0))

    def region_flags(self) -> list[Column]:
        """Return a one-hot indicator column for each region."""
        return [
            F.col("nome_regiao").eqNullSafe(name).cast("double")
            for name in self.regions
        ]


def _collect_regions(df: DataFrame) -> list[str]:
    names = (
        drop_null_rows(df.select("nome_regiao"), "nome_regiao")
        .distinct()
        .take(MAX_REGIONS + 1)
    )
    if len(names) > MAX_REGIONS:
        raise ValueError(f"The directory names more than {MAX_REGIONS} regions.")
    return sorted(name for (name,) in names)


def is_constant(mean: float, spread: float) -> bool:
    """Return whether the standard deviation is only floating-point error relative to the mean."""
    return spread <= 1e-12 * abs(mean)
