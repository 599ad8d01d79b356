"""Write web pages to WARC 1.1 archives (ISO 28500) and read them back.

Each page is stored as an HTTP response with chunked transfer encoding. A response larger than ``segment_bytes`` is
split into a first record and continuation records, which may end up in different files. Pages with identical payloads
are deduplicated: one is stored and the others become revisit records. Each record is a separate gzip member, as in a
``.warc.gz`` file.

All file I/O goes through Spark, so the directory can be on any storage that Spark supports, and failed tasks leave
no partial output.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    nullif,
    regexp_extract,
    sequence,
    sha1,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatbook.llm.corpus import working_steps
from beatbook.operators.joins import join_lookup
from beatbook.runtime.scratch import materialise

SEGMENT_BYTES = 16 << 10
FILE_BYTES = 32 << 20

_CHUNK_BYTES = 4096
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PRINTABLE_ASCII = bytes(range(0x21, 0x7F))

# Maps each record column to its source WARC header and Arrow type.
_HEADER_COLUMNS = {
    "record_id": ("warc-record-id", pa.string()),
    "record_type": ("warc-type", pa.string()),
    "page_id": ("page-id", pa.int64()),
    "url": ("warc-target-uri", pa.string()),
    "date": ("warc-date", pa.string()),
    "refers_to_record": ("warc-refers-to", pa.string()),
    "stated_digest": ("warc-payload-digest", pa.string()),
    "origin_id": ("warc-segment-origin-id", pa.string()),
    "segment": ("warc-segment-number", pa.int64()),
    "total_length": ("warc-segment-total-length", pa.int64()),
}
_RECORD_SCHEMA = pa.schema(
    [
        *((name, dtype) for name, (_, dtype) in _HEADER_COLUMNS.items()),
        ("block", pa.binary()),
        ("problem", pa.string()),
    ]
)
_METADATA_COLUMNS = (
    "record_type",
    "page_id",
    "url",
    "date",
    "refers_to_record",
    "stated_digest",
)
_BODY_SCHEMA = pa.schema(
    [
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
        ("problem", pa.string()),
    ]
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id, url, html`` rows to WARC archives in a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as
    the response and the others as revisits. The blocks in a file total at most ``file_bytes``, regardless of page size.

    A null html is written as an empty payload. A null id or url omits the corresponding header; a page without an id
    is always written as a response. URL characters that are not valid in a header are percent-encoded. Duplicate rows
    are written as duplicate records. Empty input produces a directory with no records.
    """
    if not 0 < segment_bytes <= file_bytes:
        raise ValueError("A segment needs a size above zero that fits into a file")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                record
                for page in batch.to_pylist()
                for record in _build_page_records(page, date, segment_bytes)
            )
            yield pa.record_batch(
                {"member": pa.array(map(_unterminated_member, records), pa.binary())}
            )

    payload = coalesce("html", lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("sha1"),
    )
    with working_steps(pages.sparkSession) as scratch:
        digests = scratch.materialise(
            rows.where(F.length("payload") >= min_revisit_bytes).drop("payload")
        )
        revisits = scratch.materialise(_find_revisits(digests))
        members = rows.join(revisits, ["page_id", "sha1"], "left").mapInArrow(
            encode, "member binary"
        )
        # The text writer copies bytes verbatim and appends a line separator, which supplies each gzip member's last byte.
        writer = members.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", file_bytes // segment_bytes).text(
            path, compression="none", lineSep="\0"
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all archives in a directory, compressed or not, and reassemble segmented records.

    Segments are grouped by the id of their first record and concatenated in segment number order. Unsegmented records
    are not shuffled. A corrupt record is returned with ``problem`` set: a missing or conflicting segment, a total
    length that differs from the declared one, or a truncated file. Duplicate records are preserved.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    unsegmented = _parse_files(files, segmented=False).select(
        "record_id", *_METADATA_COLUMNS, "block", "problem"
    )
    return unsegmented.withColumn("segments", lit(1)).unionByName(
        _reassemble_segments(_parse_files(files, segmented=True))
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read records as in :func:`read_records`, with each response's decoded ``payload`` and its ``payload_digest``.

    Malformed chunked encoding or a digest mismatch is reported in ``problem``. Other record types have no payload.
    """

    @arrow_udf(from_arrow_schema(_BODY_SCHEMA))
    def decode(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_http_body(block) for block in blocks.to_pylist()],
            pa.struct(_BODY_SCHEMA),
        )

    is_valid_response = (col("record_type") == "response") & col("problem").isNull()
    records = read_records(spark, path).withColumn(
        "body", decode(when(is_valid_response, col("block")))
    )
    expected_digest = nullif(
        regexp_extract("stated_digest", "^sha1:([A-Z2-7]{32})$", 1), lit("")
    )
    problem = coalesce(
        "problem",
        "body.problem",
        when(expected_digest != col("body.payload_digest"), "wrong digest"),
    )
    return records.select(
        "record_id",
        *_METADATA_COLUMNS,
        "segments",
        "body.payload",
        "body.payload_digest",
        problem.alias("problem"),
    )


def build_archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Build an index with one row per record, computing ``payload_bytes`` and ``payload_digest`` from the archives.

    A revisit inherits both values from its response, and ``refers_to`` holds that response's page id. A missing
    response is reported in ``problem``.
    """
    with working_steps(spark):
        records = read_responses(spark, path).withColumn(
            "payload_bytes", F.length("payload").cast("bigint")
        )
        index = materialise(records.drop("payload", "stated_digest"))
    response = struct("page_id", "payload_bytes", "payload_digest")
    responses = index.where("record_type = 'response' AND problem IS NULL").groupBy(
        col("record_id").alias("source_id")
    )
    keyed_index = index.withColumn(
        "source_id", coalesce("refers_to_record", "record_id")
    )
    resolved = join_lookup(
        keyed_index,
        responses.agg(F.max(response).alias("response")),
        ["source_id"],
        "left",
    )
    is_revisit = col("record_type") == "revisit"
    return resolved.select(
        *(
            "page_id",
            "response.payload_bytes",
            "response.payload_digest",
            "record_type",
        ),
        when(is_revisit, col("response.page_id")).alias("refers_to"),
        *("url", "segments"),
        coalesce(
            "problem", when(is_revisit & col("response").isNull(), "response absent")
        ).alias("problem"),
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the ``page_id, sha1`` of each revisit, with the page id and url of the ``response`` it refers to."""
    digest_groups = digests.groupBy("sha1").agg(
        F.max(struct("page_id", "url")).alias("response"), count("*").alias("n")
    )
    revisits = join_lookup(digests, digest_groups.where("n > 1"), ["sha1"]).where(
        "page_id < response.page_id"
    )
    return revisits.select("page_id", "sha1", "response").distinct()


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per first segment, with the full block. Each group is one record, so it is the size of one page."""
    is_first = col("origin_id").isNull()
    deduplicated = segments.groupBy(
        coalesce("origin_id", "record_id").alias("record_id"), "segment", "block"
    ).agg(
        F.max(when(is_first, struct(*_METADATA_COLUMNS))).alias("first"),
        count_if(is_first).alias("times"),
        F.max("total_length").alias("total_length"),
    )
    groups = deduplicated.groupBy("record_id").agg(
        sort_array(collect_list(struct("segment", "block"))).alias("parts"),
        *[F.max(name).alias(name) for name in ("first", "times", "total_length")],
    )
    block = array_join(col("parts.block").cast("array<string>"), "").cast("binary")
    is_contiguous = col("parts.segment") == sequence(lit(1), F.size("parts")).cast(
        "array<bigint>"
    )
    problem = when(
        ~is_contiguous | col("total_length").isNull(), "missing or conflicting segment"
    ).when(F.length("block") != col("total_length"), "wrong total length")
    exploded = groups.withColumn("block", block).withColumn(
        "time", explode(_non_empty_sequence(col("times")))
    )
    return exploded.select(
        "record_id",
        "first.*",
        "block",
        problem.alias("problem"),
        F.size("parts").alias("segments"),
    )


def _non_empty_sequence(length: Column) -> Column:
    return sequence(lit(1), greatest(length, lit(1)))


def _parse_files(files: DataFrame, *, segmented: bool) -> DataFrame:
    """Parse WARC files, returning only segment records if ``segmented`` is true and only the others if not."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch.column(0)):
            for record in _read_file_records(content.as_py()):
                if (record.get("segment") is not None) == segmented:
                    buffer.append(record)
                    buffered_bytes += len(record.get("block", b"")) + 512
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return files.mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))


def _read_file_records(content: bytes) -> Iterator[dict]:
    """Yield the records of one file. If it is corrupt, yield the records before the error, then a ``problem`` record."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(line, stream)
    except (ValueError, EOFError, OSError, zlib.error) as error:
        yield {"problem": f"damaged file: {error}"}


def _read_record(version: bytes, stream: io.BufferedIOBase) -> dict:
    if not version.startswith(b"WARC/"):
        raise ValueError("a record does not start with its version")
    headers, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t":
            headers[name] = f"{headers.get(name, '')} {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip()
    length = _parse_header_int(headers.get("content-length", ""))
    record = {"block": stream.read(length)}
    if len(record["block"]) != length:
        raise ValueError("a record is shorter than its stated length")
    for column, (header, dtype) in _HEADER_COLUMNS.items():
        if header in headers:
            record[column] = (
                _parse_header_int(headers[header])
                if dtype == pa.int64()
                else headers[header]
            )
    return record


def _parse_header_int(text: str) -> int:
    number = int(text)
    if not -(2**63) <= number < 2**63:
        raise ValueError("a number in a header is out of range")
    return number


def _parse_http_body(message: bytes | None) -> dict:
    if message is None:
        return {}
    head, has_body, body = message.partition(b"\r\n\r\n")
    if not has_body:
        return {"problem": "no HTTP header"}
    fields = (line.partition(b":") for line in head.lower().split(b"\r\n"))
    try:
        if any(
            name == b"transfer-encoding" and value.rstrip().endswith(b"chunked")
            for name, _, value in fields
        ):
            body = _decode_chunked(body)
    except ValueError:
        return {"problem": "broken chunk framing"}
    return {
        "payload": body,
        "payload_digest": base64.b32encode(hashlib.sha1(body).digest()).decode(),
    }


def _decode_chunked(body: bytes) -> bytes:
    """Decode a body with chunked transfer encoding. Chunk extensions and trailers are skipped."""
    chunks, offset = [], 0
    while True:
        start = body.index(b"\r\n", offset) + 2
        size = int(body[offset:start].partition(b";")[0], 16)
        if size == 0:
            return b"".join(chunks)
        offset = start + size + 2
        if size < 0 or body[offset - 2 : offset] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        chunks.append(body[start : offset - 2])


def _build_page_records(
    page: Mapping, date: str, segment_bytes: int
) -> Iterator[bytes]:
    url = page["url"] and quote(page["url"], _PRINTABLE_ASCII)
    record_id = _record_id(page["page_id"], page["url"], page["sha1"])
    capture_headers = {"WARC-Date": date, "WARC-Target-URI": url}
    first_headers = {
        "WARC-Type": "revisit" if page["response"] else "response",
        "WARC-Record-ID": record_id,
        **capture_headers,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if response := page["response"]:
        refers_to = _record_id(response["page_id"], response["url"], page["sha1"])
        yield _record(
            {
                **first_headers,
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": refers_to,
            },
            _HTTP_HEAD,
        )
        return

    chunks = (
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in _split_bytes(page["payload"], _CHUNK_BYTES)
    )
    block = b"".join((_HTTP_HEAD, *chunks, b"0\r\n\r\n"))
    first_segment, *remaining_segments = _split_bytes(block, segment_bytes)
    yield _record(
        {**first_headers, "WARC-Segment-Number": 1 if remaining_segments else None},
        first_segment,
    )
    for segment_number, segment in enumerate(remaining_segments, 2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **capture_headers,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number > len(remaining_segments) else None
            ),
        }
        yield _record(continuation_headers, segment)


def _record(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        fields.encode(),
        len(block),
        block,
    )


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so that task retries and revisits in other tasks derive the same value."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _split_bytes(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(0, len(data), size)]


def _unterminated_member(record: bytes) -> bytes:
    """Compress a record to a gzip member and strip the trailing zero byte.

    The last byte is zero for records under 16 MiB. For larger ones, an empty member is appended to supply it.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
