"""Serialize WARC 1.1 records and recover them from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

RECORD_END = b"\r\n\r\n"
# Treat gzip members that decompress beyond this size as corrupt, to avoid running out of memory.
MAX_MEMBER_BYTES = 2**30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_HEADER = re.compile(
    _VERSION_LINE.pattern
    + rb"((?:[\w.-]++:[^\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)++)\r\n"
)
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_STEP = 2**14


class WarcRecord(NamedTuple):
    """A validated WARC record. Header field names are lowercase."""

    offset: int
    fields: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """An unreadable byte range of an archive (end exclusive) and its first validation error."""

    start: int
    end: int
    reason: str


class _CorruptDataError(Exception):
    """Raised when the bytes at an offset fail validation."""


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by WARC, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block digest and content length."""
    all_fields = {**fields, "WARC-Block-Digest": f"sha1:{sha1_base32(block)}"}
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def gzip_member(content: bytes, level: int = 4) -> bytes:
    """Compress ``content`` into a standalone gzip member that a reader can start or resume from."""
    return zlib.compress(content, level, _GZIP_WINDOW)


def recover_records(
    archive: bytes, inflated: bool = False
) -> Iterator[WarcRecord | CorruptRange]:
    """Yield the valid records and corrupt byte ranges of a plain, gzipped or mixed archive.

    After a validation failure, parsing is retried at each subsequent gzip magic number or WARC
    version line until it succeeds. The skipped bytes are reported as a single corrupt range.
    """
    resync_pattern = _VERSION_LINE if inflated else _MEMBER_OR_VERSION_LINE
    offset, corrupt_range = 0, None
    while offset < len(archive):
        is_gzip = not inflated and archive.startswith(_GZIP_MAGIC, offset)
        try:
            entries, end = (_read_member if is_gzip else _read_record)(archive, offset)
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(
                offset, len(archive), str(error)
            )
            candidate = resync_pattern.search(archive, offset + 1)
            offset = candidate.start() if candidate else len(archive)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=offset)
        yield from entries
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def _read_member(
    archive: bytes, start: int
) -> tuple[list[WarcRecord | CorruptRange], int]:
    """Return a gzip member's entries and end offset. Any corrupt range spans the whole member."""
    decompressor, content, end = zlib.decompressobj(_GZIP_WINDOW), bytearray(), start
    while not decompressor.eof:
        chunk = archive[end : end + _INFLATE_STEP]
        if not chunk:
            raise _CorruptDataError("truncated gzip member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise _CorruptDataError("corrupt gzip member") from error
        if len(content) > MAX_MEMBER_BYTES:
            raise _CorruptDataError("oversized gzip member")
        end += len(chunk) - len(decompressor.unused_data)
    entries = [
        (
            entry._replace(offset=start)
            if isinstance(entry, WarcRecord)
            else CorruptRange(start, end, entry.reason)
        )
        for entry in recover_records(bytes(content), inflated=True)
    ]
    return entries, end


def _read_record(archive: bytes, start: int) -> tuple[list[WarcRecord], int]:
    """Parse and validate the uncompressed record at ``start``; return it with its end offset."""
    header = _HEADER.match(archive, start)
    if not header:
        has_version = _VERSION_LINE.match(archive, start)
        raise _CorruptDataError(
            "malformed header" if has_version else "no version line"
        )
    lines = _HEADER_FOLD.sub(" ", header[1].decode(errors="replace")).split("\r\n")[:-1]
    fields = {
        name.lower(): value.strip(" \t")
        for name, value in (x.split(":", 1) for x in lines)
    }
    if not _REQUIRED_FIELDS <= fields.keys():
        raise _CorruptDataError("missing header field")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise _CorruptDataError("malformed header")
    end = header.end() + int(fields["content-length"])
    if not archive.startswith(RECORD_END, end):
        raise _CorruptDataError("wrong content length")

    payload = block = archive[header.end() : end]
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(RECORD_END)[2]
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptDataError("wrong block digest")
    has_full_payload = (
        fields["warc-type"] in ("response", "resource")
        and "warc-truncated" not in fields
    )
    if has_full_payload and not _matches_digest(
        payload, fields.get("warc-payload-digest", "")
    ):
        raise _CorruptDataError("wrong payload digest")
    return [WarcRecord(start, fields, payload)], end + len(RECORD_END)


def _matches_digest(content: bytes, digest_header: str) -> bool:
    """Verify a Base32 or hex digest. Return True if it is missing or uses an unknown algorithm."""
    algorithm, _, expected = digest_header.lower().rstrip("=").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
