"""Read, write and parse WARC records (ISO 28500) and the HTTP responses they contain."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairsift.sources import files
from pairsift.sources.publish import publishing

RECORD_END = b"\r\n\r\n"
# Default limit on decompressed size; a larger body is treated as a decompression bomb.
MAX_INFLATED_BYTES = 2**28

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_HEADER = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_RECORDS_PER_BATCH = 256
_BYTES_PER_READ = 2**24
# Maps each compression codec to its file extension and the trailing bytes of every stored record.
_FILE_FORMATS = {"none": (".warc", RECORD_END), "gzip": (".warc.gz", b"\0")}


class Message(NamedTuple):
    """A WARC record or HTTP response: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Split header and body at the first blank line, unfolding headers and skipping lines without a colon."""
        header, *body = _BLANK_LINE.split(data, 1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        pairs = (line.split(":", 1) for line in lines if ":" in line)
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, value in pairs],
            b"".join(body),
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, with its content block as the body. Raise `ValueError` if the record is invalid."""
    record = Message.parse(data)
    content_length = record.by_name().get("content-length", "")
    if not record.first_line.startswith("WARC/"):
        raise ValueError("not a WARC record")
    if not content_length.isdecimal() or int(content_length) > len(record.body):
        raise ValueError(
            "the content is shorter than its stated length, or that is missing"
        )
    return record._replace(body=record.body[: int(content_length)])


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting fields set to None and adding `Content-Length`."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return (
        "\r\n".join(
            ["WARC/1.1", *escaped_lines, f"Content-Length: {len(block)}\r\n\r\n"]
        ).encode()
        + block
        + RECORD_END
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, expected_digest: str | None) -> bool | None:
    """Check the data against a Base32 or hex digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value.lower() == actual.hex() or value.upper().rstrip(
        "="
    ) == base64.b32encode(actual).decode().rstrip("=")


def decode_chunked_body(response: Message) -> bytes:
    """Decode a chunked body, or return it as is if that fails, since crawlers often dechunk it but keep the header."""
    body, chunks, offset = response.body, [], 0
    if "chunked" not in response.by_name().get("transfer-encoding", "").lower():
        return body
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        offset = chunk_header.end() + int(chunk_header[1], 16)
        if offset == chunk_header.end():
            return b"".join(chunks)
        if offset > len(body):
            break
        chunks.append(body[chunk_header.end() : offset])
    return body


def decompress_payload(
    payload: bytes, content_encoding: str, max_bytes: int | None
) -> bytes:
    """Decompress a payload. Raise `ValueError` if it cannot be decoded or inflates beyond `max_bytes`."""
    if content_encoding.lower() in ("", "identity"):
        return payload
    if content_encoding.lower() not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unknown content coding {content_encoding}")
    # Try a gzip or zlib header first, then the raw deflate stream that some servers send.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            content = decompressor.decompress(
                payload, 0 if max_bytes is None else max_bytes + 1
            )
        except zlib.error:
            continue
        if max_bytes is not None and len(content) > max_bytes:
            raise ValueError(
                f"the compressed payload inflates beyond {max_bytes} bytes"
            )
        if decompressor.eof:
            return content
    raise ValueError("the compressed payload is damaged")


def read_warc(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files into one (file, record, damage) row per record.

    Each file is read by a single task and can be up to 2 GB on disk. If `strict`, a corrupt file fails the job.
    Otherwise it yields the records before the corruption, then one row with a null `record` and the error in `damage`.
    """

    def parse_file(content: pa.Buffer) -> Iterator[tuple[bytes | None, str | None]]:
        stream = io.BufferedReader(pa.BufferReader(content))
        try:
            for record in _iter_records(
                gzip.open(stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
            ):
                yield record, None
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if strict:
                raise
            yield None, str(error)

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for rows in batched(
                    parse_file(content.as_buffer()), _RECORDS_PER_BATCH
                ):
                    records, errors = zip(*rows)
                    columns = {
                        "record": pa.array(records, pa.binary()),
                        "damage": pa.array(errors, pa.string()),
                    }
                    yield pa.record_batch(
                        {"file": pa.repeat(file_path, len(rows)), **columns}
                    )

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        split_into_records, "file STRING, record BINARY, damage STRING"
    )


def write_warc(
    records_df: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write the non-null values of the `record` column to a new directory, one WARC file per partition.

    `compression` is `none` or `gzip`. With `gzip`, each record is a separate gzip member, as the
    standard recommends, so archive tools can index the files and read a record from its offset.
    """
    if compression not in _FILE_FORMATS:
        raise ValueError(
            f"the compression must be one of {list(_FILE_FORMATS)}, not {compression!r}"
        )
    spark, (extension, terminator) = records_df.sparkSession, _FILE_FORMATS[compression]
    output_df = records_df.filter("record IS NOT NULL").select("record")
    if compression == "gzip":
        output_df = output_df.mapInArrow(_gzip_members, output_df.schema)
    # The text sink writes arbitrary bytes unchanged and restores each record's terminator as the line separator.
    lines_df = output_df.selectExpr(
        f"string(substring(record, 1, length(record) - {len(terminator)}))"
    )
    with publishing(spark, output_dir) as staging_dir:
        lines_df.write.mode("append").text(
            staging_dir, compression="none", lineSep=terminator.decode()
        )
        for name in files.list_names(spark, staging_dir):
            if name.endswith(".txt"):
                files.rename(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{staging_dir}/{name.removesuffix('.txt')}{extension}",
                )


def _gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as a separate gzip member, ensuring that the result ends with a zero byte.

    A member ends with the most significant byte of its uncompressed size. That byte can be nonzero
    for records of 16 MiB or more, in which case an empty member is appended.
    """
    empty_member = gzip.compress(b"", mtime=0)
    for batch in batches:
        members = (
            gzip.compress(record.as_py(), 6, mtime=0) for record in batch["record"]
        )
        zero_terminated = (
            member + empty_member if member[-1] else member for member in members
        )
        yield pa.record_batch({"record": pa.array(zero_terminated, pa.binary())})


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    header_buffer = bytearray()
    for line in stream:
        if line.strip():
            header_buffer += line
        elif header_buffer:
            header = bytes(header_buffer + line)
            content_length = Message.parse(header).by_name().get("content-length", "")
            record = b"".join(
                [
                    header,
                    *_read_in_chunks(
                        stream, int(content_length) if content_length.isdecimal() else 0
                    ),
                ]
            )
            parse_record(record)
            yield record + RECORD_END
            header_buffer.clear()
    if header_buffer:
        raise ValueError("the file ends within a record's header")


def _read_in_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Yield up to `length` bytes in bounded chunks, so that an invalid length cannot cause a huge allocation."""
    while chunk := stream.read(min(length, _BYTES_PER_READ)):
        length -= len(chunk)
        yield chunk
