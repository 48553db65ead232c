"""Copy a Parquet table without re-encoding its rows, which is most of the cost of a rewrite.

Each file is read as one binary row in a Spark job, so the copy is distributed across executors,
works on any file system, and is committed like any other write.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.sources import files

# Below this size, rewriting a table is faster than validating its files.
MIN_TABLE_BYTES = 2**20
# A task holds a few copies of one file in memory, so a table with a larger file is rewritten.
MAX_FILE_BYTES = 32 * 2**20

# Spark has no raw binary writer. The text writer preserves bytes but appends a line separator to
# each row, so use the magic bytes that end a Parquet file as the separator.
_PARQUET_MAGIC = "PAR1"
_FILE_COPY_OPTIONS = {
    "format": "text",
    "lineSep": _PARQUET_MAGIC,
    "maxRecordsPerFile": 1,
    "compression": "none",
}
_PARQUET_WRITE_OPTIONS = {"format": "parquet"}


def prepare_write(df: DataFrame, stored_at: str | None) -> tuple[DataFrame, dict]:
    """Return the DataFrame and writer options needed to save ``df`` as Parquet.

    ``stored_at`` is the source path if ``df`` was read unmodified, otherwise None. Every column is
    decoded before any file is copied, so a corrupt table fails here without overwriting anything.
    Call ``finalize_write`` after saving.
    """
    if (
        stored_at is None
        or (file_contents_df := _read_whole_files(df, stored_at)) is None
    ):
        return df, _PARQUET_WRITE_OPTIONS
    renamed_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    renamed_df.agg(*map(F.count, renamed_df.columns)).collect()
    return file_contents_df, _FILE_COPY_OPTIONS


def finalize_write(spark: SparkSession, folder: str) -> None:
    """Rename copied ``.txt`` files to ``.parquet`` for other tools. Spark reads them either way."""
    for path in files.glob_paths(spark, files.join(folder, "part-*.txt")):
        files.rename(spark, path, f"{path.removesuffix('.txt')}.parquet")


def _read_whole_files(df: DataFrame, path: str) -> DataFrame | None:
    """Return one row per file, holding its contents without the trailing magic bytes.

    Returns None if the table is small, partitioned, encrypted or has an oversized file.
    """
    spark = df.sparkSession
    table_bytes = files.size_in_bytes(spark, files.glob_paths(spark, path))
    if table_bytes < MIN_TABLE_BYTES or files.glob_paths(
        spark, files.join(path, "*=*")
    ):
        return None
    binary_df = spark.read.format("binaryFile").load(path)
    input_paths = df.inputFiles()
    has_parquet_magic = F.endswith("content", F.lit(_PARQUET_MAGIC.encode()))
    if binary_df.filter(
        (F.col("length") <= MAX_FILE_BYTES) & has_parquet_magic
    ).count() < len(input_paths):
        return None
    # Readers infer the schema from the first file, so keep it first in case file schemas differ.
    is_first = F.col("_metadata.file_name") == min(input_paths).rpartition("/")[2]
    body = (
        F.substring("content", 1, F.col("length") - len(_PARQUET_MAGIC))
        .cast("string")
        .alias("body")
    )
    return (
        binary_df.filter(is_first)
        .select(body)
        .union(binary_df.filter(~is_first).select(body))
    )
