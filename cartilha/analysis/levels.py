"""Pupil distribution across the nine published reading levels and its year-over-year change."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.operators.rows import latest_per_key, drop_null_rows
from cartilha.plans.catalog import read_tables
from cartilha.plans.silver import RESULT_KEY
from cartilha.sources.schemas import LEVEL_COLUMNS


def compute_level_changes(raw_results: DataFrame) -> DataFrame:
    """Compute the share, cumulative share and its year-over-year change per result and level.

    A negative change means fewer weak readers. Rows with a null in the key or any of the nine
    shares are dropped. Deduplication keeps the row with the largest shares in the lowest levels.
    Each result is compared only with the previous calendar year.
    """
    complete_results = drop_null_rows(raw_results, *RESULT_KEY, *LEVEL_COLUMNS)
    cumulative_shares = F.array(*accumulate(map(F.col, LEVEL_COLUMNS)))
    # After deduplication, each window partition has one row per year.
    window = Window.partitionBy("id_municipio", "serie", "rede").orderBy("ano")
    previous_shares = F.when(
        F.lag("ano").over(window) + 1 == F.col("ano"), F.lag("running").over(window)
    )
    current, previous = (F.get(column, "nivel") for column in ("running", "earlier"))
    return (
        latest_per_key(complete_results, RESULT_KEY, LEVEL_COLUMNS)
        .withColumn("running", cumulative_shares)
        .withColumn("earlier", previous_shares)
        .select("*", F.posexplode(F.array(*LEVEL_COLUMNS)).alias("nivel", "proporcao"))
        .select(
            *RESULT_KEY,
            "nivel",
            "proporcao",
            current.alias("acumulada"),
            previous.alias("acumulada_anterior"),
            F.round(current - previous, 6).alias("variacao_pontos"),
        )
    )


def reading_level_shift(spark: SparkSession, location: str) -> DataFrame:
    """Return each municipality's reading level distribution and its year-over-year change."""
    return compute_level_changes(
        *read_tables(spark, location, "bronze.indicador_municipio")
    )
