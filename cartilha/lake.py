"""Data lake storing ``layer.table`` tables, the raw archive and stream checkpoints under one root.

Every write is atomic. Appends to a table can run concurrently, as can a streaming merge and a
rebuild. Do not append to a table while it is being overwritten.
"""

from collections.abc import Sequence
from datetime import date
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cartilha.operators.reshape import create_literal_df
from cartilha.plans.live_tables import LIVE_TABLES
from cartilha.session import new_scratch_path
from cartilha.sources import files, schemas
from cartilha.sources.archive import Archive
from cartilha.sources.versions import (
    WriteMode,
    VersionStore,
    TableVersion,
    cluster,
    get_active_versions,
    get_latest_version_number,
)

_DEFAULT_LABEL = "batch"


class MissingTableError(LookupError):
    """Raised when a requested table or snapshot does not exist."""


# Exceptions that can be raised when reading a missing or corrupt table.
READ_ERRORS = (MissingTableError, PySparkException, Py4JJavaError)


class Lake:
    """A data lake on any file system. The root defaults to a new shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark)
        self._reader = files.ParquetReader(spark)
        self.archive = Archive(spark, self.root, self._reader)
        self.versions = VersionStore(spark, self.path("tables"))
        self._staging = VersionStore(spark, self.path("staging"))

    @classmethod
    def found_at(cls, spark: SparkSession, location: str) -> Self | None:
        """Return the lake at ``location``, or None if no table has been stored there."""
        return (
            cls(spark, location)
            if files.exists(spark, files.join(location, "tables"))
            else None
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return files.join(self.root, *parts)

    def exists(self, name: str) -> bool:
        """Check whether the table has a committed version."""
        return bool(self.versions.history(name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table. Later overwrites do not affect the result.

        Log and streaming tables are returned as empty DataFrames until their first write.
        """
        return self._rows(name, self.versions.current(name))

    def read_labelled(self, name: str, label: str) -> DataFrame | None:
        """Read the rows appended with ``label``, or return None if no version has that label."""
        folders = [
            version.folder
            for version in self.versions.history(name)
            if version.label == label
        ]
        return self._reader.read(folders) if folders else None

    def replace(self, name: str, df: DataFrame, cluster_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(
            cluster(df, cluster_by),
            self._next_folder(name, WriteMode.FULL, _DEFAULT_LABEL),
        )

    def append(self, name: str, df: DataFrame, label: str | None = None) -> None:
        """Append rows, creating the table if needed. ``label`` is an optional idempotency key."""
        self._add(self.versions, name, df, label)

    def stage(self, name: str, changes: DataFrame, label: str) -> None:
        """Stage changes to one of the ``LIVE_TABLES`` for ``merge_staged``, once per label."""
        self._add(self._staging, name, changes, label)

    def merge_staged(self, name: str) -> None:
        """Rewrite a live table with all changes staged since its last merge.

        If the table is rebuilt concurrently, the merge is retried on top of the rebuilt version.
        """
        table = LIVE_TABLES[name]
        history = self.versions.history(name)
        watermark = _get_compaction_watermark(history)
        pending = [
            version
            for version in self._staging.history(name)
            if version.number > watermark
        ]
        while pending:
            changes = self._reader.read([version.folder for version in pending])
            merged = table.merge(
                self._rows(name, get_active_versions(history)), changes
            )
            base_version = get_latest_version_number(history)
            label = f"{get_latest_version_number(pending):010d}"
            folder = self.versions.new_folder(
                name, base_version, WriteMode.MERGED, label
            )
            self._write(cluster(merged, table.cluster_by), folder)
            if not self.versions.history(name, base_version + 1):
                break
            history = self.versions.history(name)

    def load_snapshot(self, table: str, day: date) -> None:
        """Point a bronze table at an archived snapshot without copying data.

        The table references the snapshot's folder, so retain it until another snapshot is loaded.
        """
        if day not in self.archive.days(table):
            raise MissingTableError(
                f"The archive has no snapshot of {table} for {day}."
            )
        folder = self._next_folder(
            f"bronze.{table}", WriteMode.SNAPSHOT, day.isoformat()
        )
        files.mark_complete(self.spark, folder)

    def compact(self, name: str) -> None:
        """Compact the small files from a table's incremental writes into a few large files."""
        if len(versions := self.versions.current(name)) > 1:
            self.replace(name, self._rows(name, versions).hint("rebalance"))

    def expired_folders(self) -> list[str]:
        """List the folders of superseded versions and already merged staged changes.

        They can be deleted once no reader is using them.
        """
        expired = []
        for name in self.versions.names():
            history = self.versions.history(name)
            for last_merged in self._staging.history(
                name, _get_compaction_watermark(history)
            ):
                expired += self._staging.folders_before(name, last_merged)
            expired += self.versions.folders_before(
                name, get_active_versions(history)[0]
            )
        return expired

    def _rows(self, name: str, versions: list[TableVersion]) -> DataFrame:
        def resolve_folder(version: TableVersion) -> str:
            if version.kind != WriteMode.SNAPSHOT:
                return version.folder
            day = date.fromisoformat(version.label)
            return self.archive.snapshot_path(name.partition(".")[2], day)

        if versions:
            return self._reader.read(list(map(resolve_folder, versions)))
        if name in schemas.INITIALLY_EMPTY_SCHEMAS:
            return create_literal_df(
                self.spark, [], schemas.INITIALLY_EMPTY_SCHEMAS[name]
            )
        raise MissingTableError(f"The lake {self.root} has no table {name}.")

    def _next_folder(self, name: str, mode: WriteMode, label: str) -> str:
        next_version = get_latest_version_number(self.versions.history(name)) + 1
        return self.versions.new_folder(name, next_version, mode, label)

    def _add(
        self, store: VersionStore, name: str, df: DataFrame, label: str | None
    ) -> None:
        history = store.history(name)
        if all(version.label != label for version in history):
            next_version = get_latest_version_number(history) + 1
            self._write(
                df,
                store.new_folder(
                    name, next_version, WriteMode.ADDED, label or _DEFAULT_LABEL
                ),
            )

    def _write(self, df: DataFrame, folder: str) -> None:
        files.writer_with_success_marker(df).parquet(folder)
        self._reader.remember(folder, df.schema)


def _get_compaction_watermark(history: list[TableVersion]) -> int:
    return max(
        (int(version.label) for version in history if version.kind == WriteMode.MERGED),
        default=0,
    )
