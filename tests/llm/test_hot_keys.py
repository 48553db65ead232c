from pyspark.sql import functions as F

from cartilha.llm.hot_keys import join_skewed_lookup
from cartilha.llm.tasks import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, settings, table

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
ENTRIES_SCHEMA = "key array<double>, value string, copies bigint"


def test_hot_key_is_spread_evenly_across_partitions(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    input_df = spark.range(30_000).withColumn("key", key)
    key_counts_df = input_df.groupBy("key").agg(F.count("*").alias("copies"))
    lookup_df = materialize(key_counts_df.withColumn("value", F.col("key") * 2))
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = join_skewed_lookup(input_df, F.col("key"), lookup_df, "twice", "id")
        correct_count = F.count_if(F.col("twice") == F.col("key") * 2).alias("right")
        partition_counts_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(correct_count)
        )
        partition_sizes = [
            size for (size,) in collect_rows(partition_counts_df, "right")
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 1.2 * 30_000 / 8


def test_handles_hot_rare_missing_and_null_keys(spark):
    lookup_df = table(
        spark, ENTRIES_SCHEMA, ([0.0], "hot", 10**6), ([0.0, 1.0], "rare", 1)
    )
    rows = [
        (1, [-0.0]),
        (1, [0.0]),
        (None, [0.0]),
        (2, [-0.0, 1.0]),
        (3, [9.0]),
        (4, None),
    ]
    input_df = with_conflicting_columns(
        table(spark, "id bigint, key array<double>", *rows), "value", "copies"
    )
    joined_df = join_skewed_lookup(input_df, F.col("key"), lookup_df, "found", "id")
    assert joined_df.columns == [*input_df.columns, "found"]
    expected = [
        (1, "hot"),
        (1, "hot"),
        (None, "hot"),
        (2, "rare"),
        (3, None),
        (4, None),
    ]
    assert_rows_equal(joined_df.select("id", "found"), expected)


def test_empty_lookup_returns_null_values(spark):
    input_df = table(spark, "id bigint, key array<double>", (1, [1.0]))
    joined_df = join_skewed_lookup(
        input_df, F.col("key"), table(spark, ENTRIES_SCHEMA), "found", "id"
    )
    assert collect_rows(joined_df, "id", "found") == [(1, None)]
