"""DataFrame reshaping helpers: projections, unpivots and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.functions.measures import percentage_point_diff
from cartilha.functions.numbers import as_double


def project_columns(df: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Select the given expressions or columns in order, aliased to their keyword names."""
    return df.select(*columns.values()).toDF(*columns)


def unpivot_years(
    df: DataFrame,
    id_columns: Sequence[str],
    yearly_columns: Sequence[str],
    year_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot columns whose names end in a four-digit year into one row per non-null value."""
    return (
        df.unpivot(list(id_columns), list(yearly_columns), year_col, value_col)
        .where(F.isnotnull(value_col))
        .withColumns(
            {
                year_col: F.substring(year_col, -4, 4).try_cast("bigint"),
                value_col: as_double(value_col),
            }
        )
    )


def with_gap(df: DataFrame, actual: str, target: str) -> DataFrame:
    """Add ``gap_pontos`` and ``atingiu_meta``. A shortfall that rounds to 0 is still a miss."""
    return df.withColumns(
        {
            "gap_pontos": percentage_point_diff(actual, target),
            "atingiu_meta": F.col(actual) >= F.col(target),
        }
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str = "nivel") -> DataFrame:
    """Union the DataFrames, adding each row's source name as the first column, ``tag_col``."""
    return union_by_name(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as log entries, without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
