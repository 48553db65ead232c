"""Write pages to deduplicated WARC archives and read archives that may be corrupt."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.llm import warc_format
from cartilha.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    estimate_file_count,
    map_batches,
    iter_chunks,
    materialize,
)
from cartilha.llm.warc_format import CorruptRange, WarcRecord
from cartilha.operators.joins import prepare_for_skew_join
from cartilha.sources import files

# Estimated header overhead per record, used to size files and chunks.
_HEADER_BYTES = 512
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ILLEGAL_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_SCAN_SCHEMA = (
    "path string, offset bigint, gap_end bigint, reason string, record_type string,"
    " record_id string, refers_to string, page_id bigint, url string, captured_at string,"
    " payload_digest string, payload_bytes bigint, payload binary"
)


class ArchiveReadResult(NamedTuple):
    """Valid records read from the archives, and the corrupt byte ranges that were skipped."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    target_file_bytes: int | None = None,
) -> None:
    """Write each ``page_id``, ``url`` and ``html`` row as a WARC record in its own gzip member.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    (ID, URL) is written as the response and the others as revisit records. Null HTML becomes an
    empty payload; a null ID or URL is omitted from the record and sorts lowest. Duplicate rows
    produce identical records. Other columns are ignored. ``output_dir`` must not already exist.
    Each file holds about ``target_file_bytes`` before compression, which defaults to
    ``spark.sql.files.maxPartitionBytes``.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    page = F.struct(F.col("page_id").cast("bigint").alias("page_id"), url)
    captures = pages.select(
        page.alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        payload.alias("payload"),
    )
    digest_index = materialize(
        captures.select("page", "digest", F.length("payload").alias("bytes"))
    )
    total_bytes = (
        digest_index.agg(F.sum(F.col("bytes") + _HEADER_BYTES)).first()[0] or 0
    )
    num_files = estimate_file_count(pages.sparkSession, total_bytes, target_file_bytes)
    partitioned = captures.repartition(num_files, "page", "digest")
    records = partitioned.join(
        _find_revisits(digest_index, min_revisit_bytes), ["page", "digest"], "left"
    )
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def compress_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch["payload"]):
            yield [
                [
                    _to_gzip_line(_build_record(warc_date, **row))
                    for row in batch[chunk].to_pylist()
                ]
            ]

    lines = map_batches(records, compress_batch, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.text(output_dir, compression="none", lineSep="\0")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> ArchiveReadResult:
    """Read the plain or gzipped WARC files at ``path``, skipping corrupt data.

    ``records`` contains each valid record with its ``path`` and ``offset``. Size and digest are
    computed from the payload as read, and are null for revisit records. ``gaps`` contains the
    ``path``, ``start``, ``end`` and ``reason`` of each quarantined byte range. Both come from a
    single scan, in which a task loads a whole file into memory.
    """

    def parse_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for file_path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            rows, buffered_bytes = [], 0
            for entry in warc_format.recover_records(content.as_py()):
                rows.append((file_path, *_to_scan_row(entry, with_payloads)))
                buffered_bytes += _HEADER_BYTES + len(rows[-1][-1] or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield list(zip(*rows, strict=True))
                    rows, buffered_bytes = [], 0
            if rows:
                yield list(zip(*rows, strict=True))

    archives = spark.read.format("binaryFile").load(files.qualify_path(spark, path))
    parsed = materialize(
        map_batches(archives.select("path", "content"), parse_batch, _SCAN_SCHEMA)
    )
    corrupt_ranges = parsed.filter(F.isnotnull("reason")).select(
        "path", "offset", "gap_end", "reason"
    )
    records = parsed.filter(F.isnull("reason")).drop("gap_end", "reason")
    return ArchiveReadResult(
        records, corrupt_ranges.toDF("path", "start", "end", "reason")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size, digest and ``original_page_id`` from its response.

    These columns stay null if the response is missing. Responses are deduplicated before the join.
    """
    payload_columns = ("payload_digest", "payload_bytes", "payload")
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    originals = (
        non_revisits.select(
            F.col("record_id").alias("refers_to"), "page_id", *payload_columns
        )
        .withColumnRenamed("page_id", "original_page_id")
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = revisits.drop(*payload_columns).join(
        prepare_for_skew_join(originals), "refers_to", "left"
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(digest_index: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page``, ``digest`` and ``original`` for the captures to write as revisit records."""
    eligible = digest_index.filter(F.col("bytes") >= min_bytes)
    duplicate_digests = (
        eligible.groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
    )
    revisits = eligible.join(prepare_for_skew_join(duplicate_digests), "digest").filter(
        F.col("page") != F.col("original")
    )
    return materialize(revisits.select("page", "digest", "original").distinct())


def _build_record(
    warc_date: str, page: dict, digest: bytes, payload: bytes, original: dict | None
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    http_headers = _HTTP_HEAD.format(len(payload)).encode()
    return warc_format.serialize_record(
        fields, http_headers if original else http_headers + payload
    )


def _record_id(page: dict, digest: bytes) -> str:
    """Build a deterministic record ID, so revisit records and task retries can reproduce it."""
    capture_key = f"{page['page_id']} {page['url']!r} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str | None:
    return page["url"] and _ILLEGAL_IN_URI.sub(
        lambda match: quote(match[0]), page["url"]
    )


def _to_gzip_line(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which Spark's text writer adds back.

    The text writer commits whole files on any file system, but appends a separator to every row.
    A gzip member ends with the most significant byte of its uncompressed size; if that byte is
    nonzero, an empty member is appended so the output still ends in zero.
    """
    member = warc_format.gzip_member(record)
    return (member + warc_format.gzip_member(b"") if member[-1] else member)[:-1]


def _to_scan_row(entry: WarcRecord | CorruptRange, with_payload: bool) -> tuple:
    if isinstance(entry, CorruptRange):
        return *entry, *[None] * 9
    get_field = entry.fields.get
    payload = entry.payload
    page_id = get_field("warc-page-id", "")
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    payload_values = None, None, None
    if get_field("warc-type") != "revisit":
        payload_values = (
            warc_format.sha1_base32(payload),
            len(payload),
            payload if with_payload else None,
        )
    return (
        *(entry.offset, None, None),
        *map(get_field, ("warc-type", "warc-record-id", "warc-refers-to")),
        int(page_id) if is_int64 else None,
        *map(get_field, ("warc-target-uri", "warc-date")),
        *payload_values,
    )
