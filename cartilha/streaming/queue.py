"""Consume the message queue in micro-batches, resuming from the last checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.lake import Lake
from cartilha.operators.reshape import project_columns
from cartilha.session import cached
from cartilha.sources import files, schemas
from cartilha.sources.folder import table_path

# Split a large backlog into micro-batches of this size to limit reprocessing after a restart.
MAX_BATCH_BYTES = 64 * 2**30
# Interval at which a polling job merges its staged micro-batches into the target table.
MERGE_SECONDS = 600

type PortionHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Queue:
    """A stream of message deliveries (``id_mensagem``, ``entregue_em``, ``dados``).

    Jobs stop once the backlog is drained, unless ``poll_every`` sets a processing-time trigger
    interval (e.g. "1 minute").
    """

    messages: DataFrame
    poll_every: str | None = None
    merge_seconds: float = MERGE_SECONDS

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        path: str,
        files_per_portion: int | None = None,
        poll_every: str | None = None,
        merge_seconds: float = MERGE_SECONDS,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> Self:
        """Create a queue from a folder of incoming Parquet files, or from a single file."""
        # By default, Spark ignores files more than a week older than the newest one.
        reader = spark.readStream.schema(schemas.MESSAGES_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if files_per_portion:
            reader = reader.option("maxFilesPerTrigger", files_per_portion)
        else:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if files.is_file(spark, path):
            # The file stream source requires a folder or a glob, so wrap a single file in a glob.
            folder, _, file_name = files.qualify_path(spark, path).rpartition("/")
            path = f"{folder}/{{{file_name}}}"
        return cls(reader.parquet(path), poll_every, merge_seconds)

    @classmethod
    def in_source_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Create a queue from the messages stored alongside the source tables."""
        return cls.from_files(spark, table_path(folder, "mensagens_indicador"))

    @classmethod
    def from_kafka(cls, kafka_df: DataFrame, poll_every: str | None = None) -> Self:
        """Create a queue from a Kafka stream, deriving message IDs from partition and offset."""
        messages = project_columns(
            kafka_df,
            id_mensagem=F.shiftleft(F.col("partition").cast("bigint"), 48)
            + F.col("offset"),
            entregue_em="timestamp",
            dados=F.col("value").cast("string"),
        )
        return cls(messages, poll_every)

    def feed(
        self,
        lake: Lake,
        job_name: str,
        handler: PortionHandler,
        aggregate: Callable[[DataFrame], DataFrame] | None = None,
        merge_into: str | None = None,
    ) -> None:
        """Pass each new micro-batch to ``handler``, checkpointing progress in the lake.

        Delivery is at least once: a micro-batch is committed only after ``handler`` returns, so it
        may be replayed on restart. It keeps the same label, which lets the handler write
        idempotently. With ``aggregate``, Spark maintains the aggregation state, and each
        micro-batch contains only the updated result rows.

        Changes that the handler stages for the table ``merge_into`` are merged once the backlog is
        drained, or every ``merge_seconds`` while polling.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch_df, f"{query_id}-{batch_id}")

        def process_stateful_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits state as a side effect of computing a micro-batch, so materialize it
            # even if the handler skips it as already processed.
            with cached(batch_df):
                batch_df.count()
                process_batch(batch_df, batch_id)

        stream_df = aggregate(self.messages) if aggregate else self.messages
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode("update" if aggregate else "append")
            .option("checkpointLocation", lake.path("checkpoints", job_name))
            .trigger(**trigger)
            .foreachBatch(process_stateful_batch if aggregate else process_batch)
            .start()
        )
        try:
            drained = False
            while not drained:
                query.awaitTermination(self.merge_seconds if self.poll_every else None)
                drained = not query.isActive and not query.exception()
                if merge_into:
                    lake.merge_staged(merge_into)
        finally:
            query.stop()
