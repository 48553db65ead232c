"""Helpers for running memory-bounded Arrow UDFs and materializing intermediate tables."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.session import new_scratch_path
from cartilha.sources import files

# Target bytes of text per chunk. Vectorized operations need a multiple of their input in memory.
CHUNK_BYTES = 2**21
# Per-row overhead added to the text size when chunking.
_ROW_BYTES = 512

# One array or list per output column, in schema order.
type Columns = Sequence[pa.Array | np.ndarray | Sequence]

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def clean_text(column: str) -> Column:
    """Cast to string, mapping nulls to empty text and invalid UTF-8 to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back.

    The table survives executor loss. Unlike a checkpoint, it supports column pruning and gives
    Spark size statistics for choosing a join strategy.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_file_count(
    spark: SparkSession, total_bytes: int, file_bytes: int | None = None
) -> int:
    """Estimate the number of files for ``total_bytes``, as a multiple of the default parallelism.

    The target file size defaults to ``spark.sql.files.maxPartitionBytes``.
    """
    file_bytes = (
        file_bytes
        or spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * (1 + total_bytes // (parallelism * file_bytes))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices, each of about ``max_bytes`` excluding its first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    splits = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(texts)]))


def with_computed_columns(
    df: DataFrame,
    text_column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from each chunk of texts, without a shuffle.

    Only the text column is sent to Python, with nulls as empty strings. Existing columns with the
    same names are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(func(texts[chunk]), arrow_schema)
            for chunk in iter_chunks(texts, chunk_bytes)
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(map(process_batch, batches))

    ship_library(df.sparkSession)
    # Spark would re-evaluate a deterministic UDF in every filter on one of its output fields.
    udf_result = F.arrow_udf(process_partition, spark_schema).asNondeterministic()(
        clean_text(text_column)
    )
    temp_column = unique_column_name(df, *spark_schema.names)
    new_columns = {name: F.col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, udf_result)
        .withColumns(new_columns)
        .drop(temp_column)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func``, which yields columnar output, to each partition's Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _release_memory_after(
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func``, which yields columnar output, to each Arrow batch independently."""
    return map_partitions(
        df,
        lambda batches: (columns for batch in batches for columns in func(batch)),
        schema,
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func``, which returns columnar output, to each group. Group sizes must be bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    ship_library(groups.session)
    return groups.applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema
    )


def unique_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a temporary column name that is not in ``df`` or ``reserved``."""
    return "_" * (1 + max(map(len, [*df.columns, *reserved])))


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, so that it need not be installed on them."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = files.join(new_scratch_path(spark), f"{package_dir.name}-modules.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def _release_memory_after[T](results: Iterable[T]) -> Iterator[T]:
    """Yield ``results``, then release unused memory, as the worker may idle in later stages."""
    yield from results
    # NumPy and large Python objects share the system allocator.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
