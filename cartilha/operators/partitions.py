"""Shuffle sizing that keeps tasks small enough to sort and aggregate in memory at any scale."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.sources import files

# Target Parquet input size per task. The rows take ten to twenty times as much space in memory.
TASK_BYTES = 16 * 2**20
# Approximate row count at which a key becomes a hot key, too large to shuffle to a single task.
CROWDED_ROWS = 2**18

_SAMPLED_ROWS = 32


def estimate_task_count(df: DataFrame) -> int | None:
    """Estimate tasks from input file size, rounded up to full waves, or None if one is enough."""
    input_bytes = files.input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        cores * math.ceil(input_bytes / (cores * TASK_BYTES))
        if input_bytes > TASK_BYTES
        else None
    )


def summarise_per_key(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(df)``, optimised for per-key aggregations where most keys have few rows.

    Map-side aggregation of such rows saves nothing and spills them all, so they are repartitioned
    first, in one shuffle shared by all aggregations. Only hot keys are aggregated map-side. They
    are detected by sampling, which affects the execution path but never the result.
    """
    if (num_tasks := estimate_task_count(df)) is None:
        return aggregate(df)
    key_hash = F.xxhash64(*keys)
    sample_df = df.select(*keys).sample(_SAMPLED_ROWS / CROWDED_ROWS, seed=0)
    hot_keys_df = (
        sample_df.groupBy(key_hash).count().filter(F.col("count") >= _SAMPLED_ROWS)
    )
    if not (hot_hashes := [value for value, _ in hot_keys_df.collect()]):
        return aggregate(df.repartition(num_tasks, *keys))
    unskewed_df = df.filter(~key_hash.isin(hot_hashes)).repartition(num_tasks, *keys)
    return aggregate(unskewed_df).union(aggregate(df.filter(key_hash.isin(hot_hashes))))
