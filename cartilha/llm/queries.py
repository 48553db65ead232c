"""Queries that run each operator with default parameters on the full tables of a corpus folder.

A corpus folder holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``, each
as ``NAME.parquet``. Tokenizer files are read from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
"""

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import quality, toxicity, warc
from cartilha.llm.bpe import BytePairCodec
from cartilha.llm.decontamination import Decontaminator
from cartilha.llm.embedding_duplicates import EmbeddingDeduplicator
from cartilha.llm.lexicon import Lexicon
from cartilha.llm.near_duplicates import MinHashDeduplicator
from cartilha.llm.secret_scan import KINDS, PATTERNS, find_secrets
from cartilha.llm.tasks import Columns, map_batches
from cartilha.llm.token_store import TokenStore
from cartilha.llm.tokenizing import TextEncoder
from cartilha.llm.wrappers import extract_main_text
from cartilha.session import new_scratch_path
from cartilha.sources import files
from cartilha.sources.folder import read_source, table_path

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

_FOLDS = 5
_ROW_GROUP_BYTES = 2**27


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret pattern match counts, a digest of the matches, and all spans.

    A pattern's span covers the full match, so an assignment's span includes the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        kind = span["kind"]
        start = span["match_start"]
        end = span["end"]
        rank = F.array_position(F.lit(list(KINDS)), kind)
        return F.struct(
            start, rank, end, F.concat_ws(":", kind, start, end).alias("text")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    return find_secrets(_read_texts(spark, folder)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives and read back each record with its full payload size."""
    archive_path = new_scratch_path(spark)
    warc.write_archives(read_source(spark, folder, "pages"), archive_path)
    records = warc.read_archives(spark, archive_path, with_payloads=False).records
    return warc.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def token_store_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip token ids through ORC shards; return each document's offset, count and checksum."""

    def with_checksums(batch: pa.RecordBatch) -> Iterator[Columns]:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        yield batch["doc_id"], batch["start"], batch["n_tokens"], checksums

    store = TokenStore(spark, new_scratch_path(spark))
    encoder = TextEncoder.from_file(
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    store.write(_read_texts(spark, folder), encoder, END_ID)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(store.read(), with_checksums, schema)


def byte_pair_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded bytes."""
    codec = BytePairCodec.from_file(get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    # to_json writes all ids into one buffer, whereas a cast would allocate a string per id.
    ids_text = F.replace(F.btrim(F.to_json("ids"), F.lit("[]")), F.lit(","), F.lit(" "))
    return codec.encode(_read_texts(spark, folder)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids_text, 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length after boilerplate removal."""
    texts = extract_main_text(read_corpus(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's weakly supervised quality score and whether it is kept."""
    docs = _read_texts(spark, folder)
    meets_threshold = F.col("quality") >= quality.THRESHOLD
    return (
        quality.QualityClassifier.fit(docs)
        .score(docs)
        .select(
            "doc_id", F.col("quality").alias("score"), meets_threshold.alias("kept")
        )
    )


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class of exact and near duplicates and whether it is kept."""
    return MinHashDeduplicator().classes(_read_texts(spark, folder))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether it is kept."""
    return EmbeddingDeduplicator().components(read_source(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    doc_leaks = Decontaminator().find(
        _read_texts(spark, folder), read_source(spark, folder, "benchmark")
    )
    return doc_leaks.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained without the held-out fold."""
    docs = _read_texts(spark, folder)
    return toxicity.score_toxicity(docs, lexicon_from_labels(docs, folder)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def lexicon_from_labels(docs: DataFrame, folder: str) -> Lexicon:
    """Train a lexicon on the folder's labels, holding out one fifth for evaluation."""
    labels = read_source(docs.sparkSession, folder, "labels")
    return toxicity.learn_lexicon(docs, labels.filter(~_is_held_out()))


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning across all cores if it is a single file too small to split."""
    df = read_source(spark, folder, name)
    path = table_path(folder, name)
    if (
        files.is_file(spark, path)
        and files.size_in_bytes(spark, [path]) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the local path of a tokenizer file on the driver."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder, "documents").select("doc_id", "text")
