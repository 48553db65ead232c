"""Helpers for building small DataFrames and comparing results."""

import math
import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.reshape import create_literal_df
from cartilha.sources import schemas
from cartilha.statements import load_statements

INPUT_SCHEMAS = schemas.SOURCE_SCHEMAS | schemas.SIDE_INPUT_SCHEMAS
SQL_STATEMENTS = load_statements()


def get_data_folder(name: str) -> str:
    """Return the path to a shared test dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_literal_df(spark, rows, schema)


def create_input_df(
    spark: SparkSession, table_name: str, *records: Mapping
) -> DataFrame:
    """Create an input DataFrame from partial records, filling missing columns with null."""
    columns = schemas.column_names(INPUT_SCHEMAS[table_name])
    assert all(set(record) <= set(columns) for record in records)
    return table(
        spark,
        INPUT_SCHEMAS[table_name],
        *[tuple(map(record.get, columns)) for record in records],
    )


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(
        zip(
            *[
                map(_normalise_value, column.to_pylist())
                for column in arrow_table.columns
            ],
            strict=True,
        )
    )


def _sort_key(row: tuple) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [round(value, 7) for value in row if isinstance(value, float)]
    return [[value is None for value in row], repr(non_floats), rounded_floats]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    ordered=False,
) -> None:
    """Assert that both inputs have the same rows, including duplicates, within float tolerance."""
    sides = [
        collect_rows(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    actual_rows, expected_rows = (
        list(side) if ordered else sorted(side, key=_sort_key) for side in sides
    )
    assert len(actual_rows) == len(expected_rows), (actual_rows[:5], expected_rows[:5])
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(_values_equal(*pair) for pair in pairs), (actual_row, expected_row)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables in ``folder`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(folder) / f"{table_name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), [
            tuple(map(_normalise_value, row)) for row in result.fetchall()
        ]


def run_reference_query(folder: str, query_name: str) -> list[tuple]:
    return run_sql(folder, SQL_STATEMENTS[query_name])[1]


def assert_matches_sql(
    df: DataFrame, folder: str, sql: str, ordered: bool = False
) -> None:
    columns, rows = run_sql(folder, sql)
    assert df.columns == columns
    assert_rows_equal(df, rows, ordered)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_quantiles_within_rank_error(
    values: list, quantiles: Mapping[float, float], tolerance: float
) -> None:
    """Assert that each quantile occurs in ``values`` and is within the rank error tolerance."""
    sorted_values = sorted(values)
    max_rank_error = tolerance * len(values) + 1
    for probability, quantile in quantiles.items():
        if not sorted_values:
            assert quantile is None
            continue
        min_rank = bisect_left(sorted_values, quantile) + 1
        max_rank = bisect_right(sorted_values, quantile)
        assert min_rank <= max_rank
        assert (
            min_rank - max_rank_error
            <= probability * len(sorted_values)
            <= max_rank + max_rank_error
        )
