"""The raw archive: all ingested data, partitioned by day under ``bronze/TABLE/dt=DAY``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.reshape import create_literal_df
from cartilha.sources import copies, files, schemas

# Write null fields and microsecond timestamps so that the archive is lossless.
# The encoding defaults to UTF-8. Setting it explicitly makes the reader create a decoder per line.
_JSON_OPTIONS = {
    "lineSep": "\n",
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Archive:
    """Stores a lake's source table snapshots as Parquet and its events as JSON Lines."""

    def __init__(self, spark: SparkSession, root: str, reader: files.ParquetReader):
        self.spark = spark
        self.root = root
        self._reader = reader

    def _folder(self, table: str) -> str:
        if not table.isidentifier():
            raise ValueError(f"{table!r} is not a table name.")
        return files.join(self.root, "bronze", table)

    def snapshot_path(self, table: str, day: date) -> str:
        """Return the partition path of a table's snapshot for the given day."""
        return files.join(self._folder(table), f"dt={day.isoformat()}")

    def days(self, table: str) -> list[date]:
        """List a table's archived partition dates, oldest first."""
        partition_paths = files.glob_paths(
            self.spark, files.join(self._folder(table), "dt=*")
        )
        return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths]

    def write_snapshot(
        self, df: DataFrame, table: str, day: date, stored_at: str | None = None
    ) -> None:
        """Overwrite the table's partition for ``day`` with ``df``, leaving other days unchanged.

        Dynamic partition overwrite stages files and swaps them in on commit, so an interrupted
        write leaves the partition intact. It is a no-op for empty input, so an empty snapshot is
        written directly. If ``df`` was read unmodified from ``stored_at``, its files may be copied
        without re-encoding.
        """
        partition_path = self.snapshot_path(table, day)
        previous_files = files.glob_paths(self.spark, files.join(partition_path, "*"))
        output_df, options = copies.prepare_write(df, stored_at)
        writer = (
            output_df.withColumn("dt", F.lit(day))
            .write.partitionBy("dt")
            .mode("overwrite")
        )
        writer.option("partitionOverwriteMode", "dynamic").save(
            self._folder(table), **options
        )
        if (
            files.glob_paths(self.spark, files.join(partition_path, "*"))
            == previous_files
        ):
            df.write.mode("overwrite").parquet(partition_path)
        copies.finalize_write(self.spark, partition_path)
        self._reader.remember(partition_path, df.schema)

    def read_snapshot(self, table: str, day: date) -> DataFrame:
        """Read a table's snapshot for the given day, with only the source columns."""
        return self._reader.read([self.snapshot_path(table, day)])

    def write_events(self, events_df: DataFrame, batch_label: str) -> None:
        """Write a micro-batch of bronze events to their date partitions.

        Each micro-batch overwrites its own subpartition, so retries are idempotent.
        """
        writer = events_df.withColumn("lote", F.lit(batch_label)).write.partitionBy(
            "dt", "lote"
        )
        writer = writer.mode("overwrite").options(
            **_JSON_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.json(self._folder("eventos_indicador"))

    def has_events(self, batch_label: str) -> bool:
        """Return whether the archive contains events from the given micro-batch."""
        pattern = files.join(
            self._folder("eventos_indicador"), "dt=*", f"lote={batch_label}"
        )
        return bool(files.glob_paths(self.spark, pattern))

    def read_events(self) -> DataFrame:
        """Read all archived events, including the ``dt`` partition column."""
        if not self.days("eventos_indicador"):
            return create_literal_df(self.spark, [], schemas.EVENTS_SCHEMA)
        reader = self.spark.read.schema(
            f"{schemas.EVENTS_SCHEMA}, lote string"
        ).options(**_JSON_OPTIONS)
        return reader.json(self._folder("eventos_indicador"), mode="FAILFAST").drop(
            "lote"
        )
