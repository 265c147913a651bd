"""Read and write the response and revisit records of WARC files."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from intentloop import files
from intentloop.functions.times import as_utc
from intentloop.llm.arrays import SLICE_BYTES, split_batches

# Maps each column to its WARC header field. The page id is an extension field.
_HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "original_record_id": "WARC-Refers-To",
    "original_url": "WARC-Refers-To-Target-URI",
    "original_date": "WARC-Refers-To-Date",
}
_COLUMNS = dict.fromkeys(_HEADER_FIELDS, pa.string()) | {
    "page_id": pa.int64(),
    "payload_bytes": pa.int64(),
    "archive": pa.string(),
}
_CONTENT_COLUMNS = {"http_head": pa.binary(), "payload": pa.binary()}

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n|\Z")
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def format_warc_date(timestamp: datetime) -> str:
    """Format a timestamp as a WARC header date (ISO 8601, UTC)."""
    return f"{as_utc(timestamp):%Y-%m-%dT%H:%M:%SZ}"


def write_records(records_df: DataFrame, path: str, compression_level: int = 1) -> None:
    """Write one `.warc.gz` file per partition to a new directory, with one gzip member per record.

    Expects the schema returned by `read_records`. Null header values are omitted, and spaces and
    control characters in header values are percent-encoded.
    """
    written_at = format_warc_date(datetime.now(UTC))

    def compress_records(records: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "line": [
                    _gzip_for_text_writer(record, compression_level)
                    for record in records
                ]
            }
        )

    def serialise_partition(batches):
        partition_id = TaskContext.get().partitionId()
        pending_warcinfo = [_build_warcinfo(f"{path}/{partition_id}", written_at)]
        for batch in split_batches(batches, "payload"):
            yield compress_records(
                pending_warcinfo + [_serialise_record(row) for row in batch.to_pylist()]
            )
            pending_warcinfo = []
        # Spark writes a file for the first partition even if it is empty.
        if pending_warcinfo and partition_id == 0:
            yield compress_records(pending_warcinfo)

    lines_df = records_df.select(*_HEADER_FIELDS, *_CONTENT_COLUMNS).mapInArrow(
        serialise_partition, "line binary"
    )
    lines_df.selectExpr("string(line)").write.text(
        path, compression="none", lineSep="\0"
    )
    for part_path in files.matching(records_df.sparkSession, f"{path}/part-*.txt"):
        files.rename(
            records_df.sparkSession,
            part_path,
            part_path.removesuffix(".txt") + ".warc.gz",
        )


def read_records(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """Read response and revisit records from all `.warc` and `.warc.gz` files under `path`.

    For responses, `payload_digest` (hex SHA-1) and `payload_bytes` are computed from the payload;
    revisits have their declared digest and a null size. If `content` is true, `http_head` and
    `payload` are included. A truncated file or a digest mismatch raises an error. Each task loads
    one raw file at a time, which must be under 2 GB, and decompresses it record by record.
    """
    schema = pa.schema(_COLUMNS | (_CONTENT_COLUMNS if content else {}))

    def parse_partition(batches):
        for batch in batches:
            for archive_path, data in zip(batch["path"].to_pylist(), batch["content"]):
                rows, buffered_bytes = [], 0
                for row in parse_archive(data.as_buffer(), archive_path):
                    rows.append(row)
                    buffered_bytes += (
                        len(row["http_head"]) + len(row["payload"] or b"") + 256
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.{warc,warc.gz}"}
    archives_df = spark.read.format("binaryFile").options(**options).load(path)
    return archives_df.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def parse_archive(data: bytes | pa.Buffer, archive_path: str) -> Iterator[dict]:
    """Yield the response and revisit records of one plain or gzipped WARC file."""
    stream = pa.BufferReader(data)
    if bytes(data[:2]) == b"\x1f\x8b":
        stream = pa.CompressedInputStream(stream, "gzip")
    stream = io.BufferedReader(stream, 1 << 16)
    for record_number in count(1):
        try:
            if (fields := _read_fields(stream)) is None:
                return
            block = stream.read(length := int(fields["content-length"]))
            if len(block) != length:
                raise ValueError("it is cut short")
            if fields["warc-type"] in ("response", "revisit"):
                yield _parse_record(fields, block) | {"archive": archive_path}
        except (KeyError, OSError, ValueError) as error:
            raise ValueError(
                f"record {record_number} of {archive_path} is damaged: {error}"
            ) from error


def _read_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Read the next record's header fields, keyed by lowercase name. Return None at EOF."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError("it does not begin with a version")
    fields, name = {}, ""
    while line := stream.readline().rstrip(b"\r\n"):
        if line[0] in b" \t":
            fields[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            fields[name] = value.strip()
    return {
        name.decode().lower(): value.decode(errors="replace")
        for name, value in fields.items()
    }


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    row = {
        column: fields.get(field.lower()) for column, field in _HEADER_FIELDS.items()
    }
    is_http = fields.get("content-type", "").startswith("application/http")
    payload_start = _END_OF_HTTP_HEAD.search(block).end() if is_http else 0
    declared_digest = _hex_sha1(row["payload_digest"] or "")
    row |= {
        "http_head": block[:payload_start],
        "payload": None,
        "payload_digest": declared_digest,
    }
    row["page_id"] = int(row["page_id"]) if row["page_id"] else None
    if row["record_type"] == "revisit":
        return row
    digest = hashlib.sha1(payload := block[payload_start:]).hexdigest()
    if declared_digest not in (None, digest) and "warc-truncated" not in fields:
        raise ValueError("its payload does not have the declared digest")
    return row | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _hex_sha1(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _serialise_record(row: dict) -> bytes:
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    fields = {field: row[column] for column, field in _HEADER_FIELDS.items()} | {
        "WARC-Payload-Digest": digest,
        "WARC-Profile": (
            _IDENTICAL_PAYLOAD_PROFILE if row["record_type"] == "revisit" else None
        ),
        "Content-Type": (
            "application/http;msgtype=response" if row["http_head"] else None
        ),
    }
    return _frame_record(fields, (row["http_head"] or b"") + (row["payload"] or b""))


def _build_warcinfo(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _frame_record(
        fields, b"software: intentloop\r\nformat: WARC File Format 1.1\r\n"
    )


def _frame_record(fields: dict, block: bytes) -> bytes:
    lines = [
        f"{name}: {_INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in (fields | {"Content-Length": len(block)}).items()
        if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _gzip_for_text_writer(record: bytes, compression_level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the text writer restores as `lineSep`.

    Using Spark's text writer gives atomic commits on any file system. The last byte is the most
    significant byte of the uncompressed size, which is nonzero for records of 16 MiB or more, so
    those are followed by an empty gzip member.
    """
    member = zlib.compress(record, compression_level, wbits=31)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
