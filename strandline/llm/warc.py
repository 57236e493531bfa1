"""Write and read web pages as WARC 1.1 archives with one gzip member per record."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    date_format,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from strandline.llm.corpus import text_or_empty
from strandline.plans.ordering import top_n_per_group
from strandline.plans.skew import lookup_join, salted_join
from strandline.sources.files import HadoopFolder

# Smaller payloads are not deduplicated, because a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000
# An archive is read as a single value, so its size must stay well below executor memory.
ARCHIVE_BYTES = 32 << 20
UNKNOWN_URL = "about:invalid"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 14
_ROWS_PER_BATCH = 500
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of (page_id, url, html, optional captured_at) to the new directory `path`.

    Identical payloads of at least `MIN_REVISIT_BYTES` are deduplicated: rows with the largest page_id become
    response records and the rest become revisit records; null ids sort lowest. A null html is an empty payload,
    and an unknown URL or timestamp is written as `UNKNOWN_URL` or `UNKNOWN_DATE`. Each `.warc.gz` file
    starts with a warcinfo record and rolls over after the record that brings it to `ARCHIVE_BYTES`.
    """
    captured_at = col("captured_at") if "captured_at" in pages.columns else lit(None)
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(coalesce("url", lit(UNKNOWN_URL))).alias("url"),
        coalesce(
            _format_utc_date(captured_at.try_cast("timestamp")), lit(UNKNOWN_DATE)
        ).alias("date"),
    )
    captures = pages.select(
        capture.alias("capture"), text_or_empty("html").cast("binary").alias("payload")
    )
    captures = captures.withColumn("content", sha2("payload", 256))
    dedup_candidates = captures.where(F.length("payload") >= MIN_REVISIT_BYTES)
    originals = dedup_candidates.groupBy("content").agg(
        F.max("capture").alias("original"), count("*").alias("copies")
    )
    is_revisit = ~col("capture.page_id").eqNullSafe(col("original.page_id"))
    records = lookup_join(
        captures,
        originals.where("copies > 1"),
        ["content"],
        spread_by=["capture"],
        how="left",
    ).select("capture", "payload", when(is_revisit, col("original")).alias("original"))
    # The text writer copies bytes unchanged to any file system and commits only successful output.
    # Its line separator restores the trailing zero byte that `_build_archives` strips.
    archives = records.mapInArrow(
        partial(_build_archives, limit=ARCHIVE_BYTES), "archive binary"
    )
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(path, compression="none", lineSep="\0")
    folder = HadoopFolder(pages.sparkSession, path)
    folder.concatenate(
        {
            f"{part.removesuffix('.txt')}.warc.gz": [part]
            for part in folder.glob("part-*.txt")
        }
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the response and revisit records from the archives under `path`.

    Columns: archive, offset and length of the record's gzip member, record_type, page_id, url, date,
    payload_bytes and payload_digest (hex SHA-1) of the full payload, refers_to, and payload (responses
    only). A truncated archive or a payload digest mismatch fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_archives, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload in `read_archives` output from a response with the same digest, or null if none."""
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    payloads = top_n_per_group(
        responses, ["payload_digest"], ["archive", "offset"]
    ).select("payload_digest", "payload")
    resolved = salted_join(
        revisits.drop("payload"),
        payloads,
        ["payload_digest"],
        ["archive", "offset"],
        "left",
    )
    return responses.unionByName(resolved)


def _format_utc_date(timestamp: Column) -> Column:
    return date_format(
        convert_timezone(None, lit("UTC"), timestamp), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join(
            line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
        ).encode()
        + _BLANK_LINE
    )


def _record_id(capture: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([*map(str, capture.values()), digest])).urn}>"


def _build_record(capture: dict, payload: bytes, original: dict | None) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": capture["url"],
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": digest,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _build_warcinfo_record() -> bytes:
    block = b"software: strandline\r\nformat: WARC File Format 1.1\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _compress_record(record: bytes) -> bytes:
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def _build_archives(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield complete archives, each with its trailing zero byte stripped.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
    If the last member is larger, an empty member is appended.
    """
    slices = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    members = (
        _compress_record(_build_record(**row))
        for rows in slices
        for row in rows.to_pylist()
    )
    for first_member in members:
        archive = bytearray(_compress_record(_build_warcinfo_record()) + first_member)
        while len(archive) < limit and (member := next(members, None)):
            archive += member
        if archive[-1]:
            archive += _compress_record(b"")
        yield pa.record_batch(
            {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
        )


def _iter_gzip_members(
    archive: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    position = 0
    while position < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        offset = position
        while not decompressor.eof:
            chunk = content[position : position + _READ_BYTES]
            if not chunk:
                raise ValueError(f"{archive} ends inside the record at byte {offset}")
            parts.append(decompressor.decompress(chunk))
            position += len(chunk) - len(decompressor.unused_data)
        yield offset, position - offset, b"".join(parts)


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _iter_captures(archive: str, content: memoryview) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(archive, content):
        fields, body = _split_header(record)
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http_fields, payload = _split_header(body[: int(fields["content-length"])])
        algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        expected_digest = (
            base64.b32decode(expected_digest).hex() if algorithm == "sha1" else None
        )
        if fields["warc-type"] == "revisit":
            payload = None
            size = _parse_int(http_fields.get("content-length"))
            digest = expected_digest
        else:
            size = len(payload)
            digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload at byte {offset} of {archive} does not match its digest"
            )
        yield {
            "archive": archive,
            "offset": offset,
            "length": length,
            "record_type": fields["warc-type"],
            "page_id": _parse_int(fields.get("warc-page-id")),
            "url": fields.get("warc-target-uri", UNKNOWN_URL),
            "date": fields.get("warc-date", UNKNOWN_DATE),
            "payload_bytes": size,
            "payload_digest": digest,
            "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
            "payload": payload,
        }


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for rows in batched(
                _iter_captures(path, memoryview(content.as_buffer())), _ROWS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(rows), _RECORD_SCHEMA)
