"""Tests for WARC round trips and corruption reporting. All pages and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib

from beatbook.llm import warc
from tests.helpers import bag, create_df
from tests.llm.helpers import EDGE_CASE_TEXTS, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"


def record(block: bytes, **headers) -> bytes:
    fields = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        fields.encode(),
        len(block),
        block,
    )


def build_segmented_records(
    record_id: str, block: bytes, total_length: int | None = None
) -> list[bytes]:
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(block[:10], Type="response", Record_ID=record_id, Segment_Number=1),
        record(block[10:50], Segment_Number=2, **continuation_headers),
        record(
            block[50:],
            Segment_Number=3,
            Segment_Total_Length=total_length or len(block),
            **continuation_headers,
        ),
    ]


def test_edge_case_long_and_duplicate_pages_round_trip_across_segmented_files(
    spark, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "0\r\n\r\nWARC/1.1\r\n",
        "é😀" * 20_000,
        "copy",
        "copy",
        "copy",
    ]
    rows = [
        (page_id, None if page_id % 2 else "http://a.test/é\r\n", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [rows[-4], (None, None, "no id")]
    archive_dir = tmp_path / "archives"
    warc.write_archives(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)),
        str(archive_dir),
        segment_bytes=999,
        file_bytes=30_000,
    )

    def build_expected_row(page_id, _, html) -> tuple:
        payload = (html or "").encode()
        response_page_id = max(
            other_id for other_id, _, text in rows if (text or "") == (html or "")
        )
        type_and_reference = (
            ("response", None)
            if response_page_id == page_id
            else ("revisit", response_page_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_reference,
            None,
        )

    assert bag(
        warc.build_archive_index(spark, str(archive_dir)).drop("url", "segments")
    ) == bag(build_expected_row(*row) for row in rows)
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("part-*")
    ]
    assert sum(b"WARC-Type: continuation" in content for content in file_contents) > 1


def test_reassembles_segments_in_order_and_reports_each_corruption_type(
    spark, tmp_path
):
    block = (
        CHUNKED_HTTP_HEADER
        + b"5;note=1\r\nhello\r\n6\r\n world\r\n0\r\nTrailer: x\r\n\r\n"
    )
    valid_segments = build_segmented_records("sound", block)
    corrupt_segments = [
        *build_segmented_records("gap", block)[::2],
        *build_segmented_records("short", block, 999),
        *build_segmented_records("framing", CHUNKED_HTTP_HEADER + b"9\r\nhello"),
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join([valid_segments[2], *corrupt_segments, valid_segments[0]])
    )
    (tmp_path / "two.warc").write_bytes(
        valid_segments[1] + valid_segments[1] + record(block, Type="response")[:-20]
    )

    assert bag(
        warc.read_responses(spark, str(tmp_path)).selectExpr(
            "record_id", "string(payload)", "problem"
        )
    ) == bag(
        [
            ("sound", "hello world", None),
            ("gap", None, "missing or conflicting segment"),
            ("short", None, "wrong total length"),
            ("framing", None, "broken chunk framing"),
            (None, None, "damaged file: a record is shorter than its stated length"),
        ]
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "archives"))
    assert warc.build_archive_index(spark, str(tmp_path / "archives")).collect() == []
