"""Storage for a tokenized corpus in ORC shards, sorted by document id.

A store is a directory containing ``shards`` (one row per document) and a ``manifest`` (one row per
shard, written last). ORC run-length encodes the ids. Readers split a shard at stripe boundaries,
and skip stripes and row groups using their id ranges and Bloom filters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartilha.llm.shingles import Ragged
from cartilha.llm.tasks import Columns, map_partitions, iter_chunks, clean_text
from cartilha.llm.tokenizing import BATCH_BYTES, TextEncoder
from cartilha.operators.joins import broadcast_if_small
from cartilha.sources import files

_SHARD_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = (
    "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint,"
    " shard_start bigint"
)


@dataclass(frozen=True)
class TokenStore:
    """The location and file layout settings of a token store."""

    spark: SparkSession
    folder: str
    shard_text_bytes: int = 2**27
    stripe_bytes: int = 2**24
    rows_per_index_entry: int = 1000

    def write(self, docs: DataFrame, encoder: TextEncoder, eos_id: int) -> None:
        """Tokenize each ``text`` without truncation, append ``eos_id``, and write a new store.

        A null or empty text produces only ``eos_id``. Null document ids sort first, and rows with
        duplicate ids are all written, ordered by text hash. Only ``doc_id`` and ``text`` are read.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), clean_text("text").alias("text")
        )
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_shards = max(
            1 + total_bytes // self.shard_text_bytes,
            self.spark.sparkContext.defaultParallelism,
        )
        sort_keys = F.col("doc_id"), F.xxhash64("text")
        sorted_texts = texts.repartitionByRange(
            num_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        encoded = map_partitions(
            sorted_texts,
            lambda batches: _encode_shard(batches, encoder, eos_id),
            _SHARD_SCHEMA,
        )
        encoded.write.options(**self._orc_options()).orc(
            files.join(self.folder, "shards")
        )
        self._summarise_shards().write.orc(files.join(self.folder, "manifest"))

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the ORC indexes.
        """
        start = (F.col("shard_start") + F.col("offset")).alias("start")
        manifest = self.manifest()
        joined = self._shards().join(
            broadcast_if_small(manifest, manifest.count()), "shard"
        )
        return joined.select("doc_id", start, "n_tokens", "ids")

    def manifest(self) -> DataFrame:
        """Return each shard's document id range, size and global token offset."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).orc(
            files.join(self.folder, "manifest")
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).orc(
            files.join(self.folder, "shards")
        )

    def _summarise_shards(self) -> DataFrame:
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            self._shards()
            .groupBy("shard")
            .agg(
                F.min("doc_id").alias("first_doc_id"),
                F.max("doc_id").alias("last_doc_id"),
                F.count("*").alias("documents"),
                F.sum("n_tokens").alias("tokens"),
            )
            .withColumn(
                "shard_start",
                F.coalesce(F.sum("tokens").over(preceding_shards), F.lit(0)),
            )
        )

    def _orc_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",  # enables integer run-length encoding v2
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, eos_id: int
) -> Iterator[Columns]:
    """Tokenize one shard, recording each document's token offset within it."""
    shard_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in _rebatch(batches, BATCH_BYTES):
        encoded = encoder.encode(batch["text"])
        with_eos = np.insert(encoded.values, encoded.offsets[1:], eos_id)
        ids = Ragged.of_sizes(with_eos, encoded.sizes + 1)
        yield (
            batch["doc_id"],
            np.full(len(ids.sizes), shard_id),
            token_offset + ids.offsets[:-1],
            ids.sizes,
            pa.ListArray.from_arrays(ids.offsets, ids.values),
        )
        token_offset += len(ids.values)


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``batch_bytes``, regardless of text length."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            buffer.append(batch[chunk])
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes >= batch_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
