"""Path, listing and success marker utilities for any file system that Spark supports."""

from collections.abc import Iterable, Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Spark writes this file last, so its presence means the write is complete.
SUCCESS_MARKER = "_SUCCESS"


def join(base: str, *parts: str) -> str:
    """Join path segments onto ``base``, which may be a URI."""
    return "/".join([str(base).rstrip("/"), *parts])


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of the given files and folders."""
    resolved_paths = (get_fs_and_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files."""
    return size_in_bytes(df.sparkSession, map(unquote, df.inputFiles()))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, which must not exist yet."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file to ``new_path``, which must not exist yet."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"{path} could not be renamed to {new_path}.")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the success marker to a folder, creating the folder if needed."""
    write_bytes(spark, join(folder, SUCCESS_MARKER), b"")


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits the success marker even if the cluster config disables it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class ParquetReader:
    """Reads Parquet folders, skipping the schema inference job when the schema is cached."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._schemas: dict[str, StructType] = {}

    def remember(self, folder: str, schema: StructType) -> None:
        """Cache the schema of a newly written folder."""
        self._schemas[qualify_path(self._spark, folder)] = schema

    def read(self, folders: Sequence[str]) -> DataFrame:
        """Read folders that share a schema into one DataFrame."""
        schema = self._schemas.get(qualify_path(self._spark, folders[-1]))
        reader = self._spark.read.schema(schema) if schema else self._spark.read
        return reader.parquet(*folders)
