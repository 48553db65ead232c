"""Column profiling for new extracts: null, distinct, blank and whitespace-padded value counts."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.text import strip
from cartilha.lake import Lake
from cartilha.operators.reshape import create_literal_df, union_by_name
from cartilha.session import run_concurrently
from cartilha.sources import schemas
from cartilha.sources.folder import read_source


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of exact counts per column of each table, including empty tables.

    Columns of the same type are profiled together, so values are compared without a cast. Each
    column is identified by an integer index, which is much cheaper to group by than its name.
    """
    columns: list[tuple[str, str, bool]] = []
    cells_by_type = defaultdict(list)
    for name, df in tables.items():
        for data_type in dict.fromkeys(dtype for _, dtype in df.dtypes):
            same_type_columns = [
                column for column, dtype in df.dtypes if dtype == data_type
            ]
            quoted = [f"`{column.replace('`', '``')}`" for column in same_type_columns]
            cells = df.select(F.posexplode(F.array(*quoted)).alias("slot", "value"))
            cells_by_type[data_type].append(
                cells.withColumn("slot", F.col("slot") + len(columns))
            )
            columns += [
                (name, column, data_type == "string") for column in same_type_columns
            ]

    counts = union_by_name(
        _count_cells(union_by_name(cells), dtype)
        for dtype, cells in cells_by_type.items()
    )
    column_metadata = create_literal_df(
        counts.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "slot int, tabela string, coluna string, is_text boolean",
    )
    is_text = F.col("is_text")
    text_metrics = {
        name: F.when(is_text, F.col(name)) for name in ("em_branco", "com_margem")
    }
    profile = column_metadata.join(counts, "slot", "left").fillna(0)
    return profile.withColumns(text_metrics).drop("slot", "is_text")


def _count_cells(cells: DataFrame, data_type: str) -> DataFrame:
    """Compute the profile counts for each column.

    Values are pre-aggregated before the shuffle, so each distinct string is inspected once.
    """
    count = F.col("count")
    text = F.col("value") if data_type == "string" else F.lit(None).cast("string")
    stripped = strip(text)
    return (
        cells.groupBy("slot", "value")
        .count()
        .groupBy("slot")
        .agg(
            F.sum(count).alias("linhas"),
            F.sum(F.when(F.isnull("value"), count)).alias("nulos"),
            F.count("value").alias("distintos"),
            F.sum(F.when(stripped == "", count)).alias("em_branco"),
            F.sum(F.when((stripped != "") & (stripped != text), count)).alias(
                "com_margem"
            ),
        )
    )


def source_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of the nine raw sources, including any not in the expected schema."""
    lake = Lake.found_at(spark, location)

    def read_raw_table(name: str) -> tuple[str, DataFrame]:
        return name, (
            lake.read(f"bronze.{name}") if lake else read_source(spark, location, name)
        )

    return profile_columns(
        dict(run_concurrently(spark, read_raw_table, schemas.SOURCE_SCHEMAS))
    )
