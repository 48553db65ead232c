"""Versioned Parquet writes, so that readers never see a partial write.

Spark cannot overwrite a folder while reading it, and an interrupted overwrite loses the table.
Each write therefore goes to a new version folder under ``LAYER/TABLE`` and is committed once it has
Spark's success marker. Nothing is deleted here; that is left to a retention job.
"""

import re
import uuid
from collections.abc import Sequence
from enum import StrEnum, auto
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.operators.partitions import estimate_task_count
from cartilha.sources import files


class WriteMode(StrEnum):
    """How a version relates to earlier versions."""

    FULL = auto()
    """The version's rows replace the entire table."""
    SNAPSHOT = auto()
    """The version points to the archived snapshot for the date in its label."""
    ADDED = auto()
    """The version's rows are appended to the table."""
    MERGED = auto()
    """The version holds the entire table, with staged changes merged up to the number in its label.

    It reuses the number of its base version, so it can never shadow a later write.
    """


class TableVersion(NamedTuple):
    """A table version, identified by its folder name: ``NUMBER.KIND.LABEL.NONCE``."""

    number: int
    kind: WriteMode
    label: str
    folder: str

    @classmethod
    def at(cls, folder: str) -> Self:
        """Parse a version from its folder path."""
        number, kind, label, _ = folder.rpartition("/")[2].split(".")
        return cls(int(number), WriteMode(kind), label, folder)


def get_active_versions(history: list[TableVersion]) -> list[TableVersion]:
    """Return the latest full-table version, if any, and all subsequent appends."""
    base_indices = [
        i for i, version in enumerate(history) if version.kind != WriteMode.ADDED
    ]
    return history[max(base_indices, default=0) :]


def get_latest_version_number(history: list[TableVersion]) -> int:
    """Return the latest version number, or 0 if the history is empty."""
    return history[-1].number if history else 0


class VersionStore:
    """Manages the version folders of all tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def names(self) -> list[str]:
        """List the tables that have at least one committed version."""
        markers = files.glob_paths(
            self._spark, files.join(self._root, "*", "*", "*", files.SUCCESS_MARKER)
        )
        return sorted({".".join(marker.split("/")[-4:-2]) for marker in markers})

    def history(
        self, table_name: str, version_number: int | None = None
    ) -> list[TableVersion]:
        """List a table's committed versions, oldest first, optionally filtered by number."""
        folder_glob = "[0-9]*" if version_number is None else f"{version_number:010d}.*"
        pattern = files.join(
            self._table_folder(table_name), folder_glob, files.SUCCESS_MARKER
        )
        return [
            TableVersion.at(path.rpartition("/")[0])
            for path in files.glob_paths(self._spark, pattern)
        ]

    def current(self, table_name: str) -> list[TableVersion]:
        """Return the versions that make up a table's current state."""
        return get_active_versions(self.history(table_name))

    def new_folder(
        self, table_name: str, version_number: int, kind: WriteMode, label: str
    ) -> str:
        """Return a unique folder path for a new version."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"The label {label!r} may hold only letters, digits and dashes."
            )
        folder_name = f"{version_number:010d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
        return files.join(self._table_folder(table_name), folder_name)

    def folders_before(self, table_name: str, version: TableVersion) -> list[str]:
        """List a table's version folders, committed or not, that precede ``version``."""
        folders = files.glob_paths(
            self._spark, files.join(self._table_folder(table_name), "[0-9]*")
        )
        return [folder for folder in folders if folder < version.folder]

    def _table_folder(self, table_name: str) -> str:
        if not re.fullmatch(r"\w+\.\w+", table_name):
            raise ValueError(f"{table_name!r} is not of the form layer.table.")
        return files.join(self._root, *table_name.split("."))


def cluster(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that each file covers one key range, for data skipping.

    The source partition ID salts the range key, so a skewed key (say, a third of the rows) spans
    many files instead of going to one task. A recomputed partition holds the same rows, so a retry
    sends each row to the same file. Large inputs get more partitions than
    ``spark.sql.shuffle.partitions``, so that each can be sorted in memory.
    """
    if not columns:
        return df
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    num_tasks = estimate_task_count(df) or 1
    partition_args = (
        [num_tasks]
        if num_tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        else []
    )
    partitioned_df = salted_df.repartitionByRange(
        *partition_args, *columns, "_origin"
    ).drop("_origin")
    return partitioned_df.sortWithinPartitions(*columns)
