"""Source folders and landing folders: one Parquet file or dataset ``NAME.parquet`` per table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cartilha.sources import copies, files, schemas

CATALOG_PREFIX = "catalog:"
SAMPLE_ROWS = 50
# Cap rows per file on a rewrite, so landed files are small enough for the archive to copy directly.
LANDED_FILE_ROWS = 1_000_000

# Standard CSV: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(folder: str, table_name: str) -> str:
    """Return a table's path within a source or landing folder."""
    return files.join(folder, f"{table_name}.parquet")


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the tables in a folder."""
    paths = files.glob_paths(spark, table_path(folder, "*"))
    return [path.rpartition("/")[2].removesuffix(".parquet") for path in paths]


def read_with_declared_schema(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    """Read a known input with its declared schema, avoiding a schema inference job."""
    schema = (schemas.SOURCE_SCHEMAS | schemas.SIDE_INPUT_SCHEMAS)[table_name]
    return spark.read.schema(schema).parquet(table_path(folder, table_name))


def read_source(
    spark: SparkSession,
    source: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with its source schema, from a folder or from ``catalog:DATABASE``."""
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}")
    else:
        df = spark.read.parquet(table_path(source, table_name))
    return df.select(*columns) if columns else df


def write_landing(
    df: DataFrame, landing_folder: str, table_name: str, stored_at: str | None = None
) -> DataFrame:
    """Overwrite a table's extract in the landing folder, and return the landed rows.

    If ``df`` was read unmodified from Parquet at ``stored_at``, its files may be copied directly.
    """
    path = table_path(landing_folder, table_name)
    output_df, options = copies.prepare_write(df, stored_at)
    writer = output_df.write.mode("overwrite").option(
        "maxRecordsPerFile", LANDED_FILE_ROWS
    )
    writer.save(path, **options)
    copies.finalize_write(df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_sample(
    df: DataFrame,
    folder: str,
    table_name: str,
    max_rows: int = SAMPLE_ROWS,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Write a sample to a single CSV file for manual inspection, and return the file's rows.

    Row selection is nondeterministic unless ``order_by`` is given.
    """
    path = files.join(folder, f"{table_name}.csv")
    sample_df = (df.orderBy(*order_by) if order_by else df).limit(max_rows)
    sample_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    reader = df.sparkSession.read.schema(df.schema).options(
        **_CSV_OPTIONS, multiLine="true"
    )
    return reader.csv(path)
