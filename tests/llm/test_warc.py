# All archive corruption in this file is synthetic test data.

import gzip
import zlib
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.warc import read_archives, resolve_revisits, write_archives
from cartilha.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    serialize_record,
    gzip_member,
    recover_records,
)
from tests.llm.support import make_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2026-01-01T00:00:00Z",
}
PAYLOADS = [make_text(40, seed).encode() for seed in range(4)]
RECORDS = [serialize_record(WARC_HEADERS, block) for block in PAYLOADS]


def read_payloads_and_gaps(archive: bytes) -> tuple[list[bytes], list[CorruptRange]]:
    items = list(recover_records(archive))
    payloads = [item.payload for item in items if isinstance(item, WarcRecord)]
    return payloads, [item for item in items if isinstance(item, CorruptRange)]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise" * 9, "no version line"),
        (RECORDS[1][:-30], "wrong content length"),
        (RECORDS[1][:-9] + b"#" + RECORDS[1][-8:], "wrong block digest"),
        (RECORDS[1].replace(b"WARC-Date:", b"Other:"), "missing header field"),
        (RECORDS[1].replace(b"Length: ", b"Length: -"), "malformed header"),
        (
            serialize_record(WARC_HEADERS | {"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "wrong payload digest",
        ),
        (gzip_member(RECORDS[1])[:-6] + b"\xff" * 6, "corrupt gzip member"),
        (gzip_member(b"no record"), "no version line"),
    ],
)
@pytest.mark.parametrize("pack", [bytes, gzip_member])
def test_recovers_later_records_and_reports_exact_corrupt_range(pack, damaged, reason):
    first, last = pack(RECORDS[0]), pack(RECORDS[2])
    gap = CorruptRange(len(first), len(first) + len(damaged), reason)
    assert read_payloads_and_gaps(first + damaged + last) == (
        [PAYLOADS[0], PAYLOADS[2]],
        [gap],
    )


def test_truncated_archive_reports_trailing_corrupt_range():
    first = gzip_member(RECORDS[0])
    gap = CorruptRange(len(first), len(first) + 50, "truncated gzip member")
    assert read_payloads_and_gaps(first + gzip_member(RECORDS[1])[:50]) == (
        [PAYLOADS[0]],
        [gap],
    )


def test_reads_multi_record_gzip_member_and_keeps_nested_archive_as_payload():
    nested = serialize_record(WARC_HEADERS, RECORDS[0])
    assert read_payloads_and_gaps(gzip_member(b"".join(RECORDS) + nested)) == (
        [*PAYLOADS, RECORDS[0]],
        [],
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([bytes, gzip_member]), st.binary(max_size=40))
def test_corruption_does_not_affect_other_records(data, pack, noise):
    parts = [pack(record) for record in RECORDS]
    start = data.draw(st.integers(0, len(parts[1]) - 10))
    end = data.draw(st.integers(start, len(parts[1]) - 10))
    parts[1] = parts[1][:start] + noise + parts[1][end:]
    payloads, gaps = read_payloads_and_gaps(b"".join(parts))
    assert payloads == PAYLOADS or (payloads == [PAYLOADS[0], *PAYLOADS[2:]] and gaps)


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path):
    adversarial_html = "é\r\n\r\nWARC/1.1\r\n\0"
    large_html = "long " * 3_500_000
    rows = [
        (1, "http://a/1", adversarial_html),
        (9, "http://a/9\r\nWARC-Type: evil", adversarial_html),
        (None, "http://a/none", adversarial_html),
        (2, None, None),
        (3, "http://a/3", ""),
        (3, "http://a/3", ""),
        (4, "http://a/4", large_html),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, *rows), "page", "digest", "payload", "original"
    )
    write_archives(pages_df, str(tmp_path / "warc"))
    records_df, gaps_df = read_archives(spark, str(tmp_path / "warc"))
    columns = "page_id", "record_type", "original_page_id", "payload"
    assert_rows_equal(
        resolve_revisits(records_df).select(*columns),
        [
            (1, "revisit", 9, adversarial_html.encode()),
            (9, "response", None, adversarial_html.encode()),
            (None, "revisit", 9, adversarial_html.encode()),
            (2, "revisit", 3, b""),
            *[(3, "response", None, b"")] * 2,
            (4, "response", None, large_html.encode()),
        ],
    )
    assert gaps_df.isEmpty()
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/part-*")
    )
    assert decompressed.count(adversarial_html.encode()) == 1


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
    )
    write_archives(pages_df, str(tmp_path / "warc"), min_revisit_bytes=3)
    records_df = read_archives(spark, str(tmp_path / "warc")).records
    assert collect_rows(records_df.filter("record_type = 'revisit'"), "page_id") == [
        (3,)
    ]


def test_reports_corrupt_ranges_by_file_and_offsets_point_to_gzip_members(
    spark, tmp_path
):
    first = gzip_member(RECORDS[0])
    archive = first + b"\0" * 7 + gzip_member(RECORDS[1])
    Path(tmp_path, "damaged.warc.gz").write_bytes(archive)
    records_df, gaps_df = read_archives(spark, str(tmp_path))
    ((path, *gap),) = collect_rows(gaps_df)
    assert path.endswith("damaged.warc.gz")
    assert gap == [len(first), len(first) + 7, "no version line"]
    offsets = [
        offset for (offset,) in collect_rows(records_df.orderBy("offset"), "offset")
    ]
    assert [
        zlib.decompressobj(31).decompress(archive[offset:]) for offset in offsets
    ] == RECORDS[:2]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA), str(tmp_path / "warc"))
    assert resolve_revisits(
        read_archives(spark, str(tmp_path / "warc")).records
    ).isEmpty()
