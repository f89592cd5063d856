"""Derive metadata and plain-text WARC records from web crawl responses.

Both record types reference their response through `WARC-Refers-To`. The metadata record is JSON with
the response's WARC and HTTP headers in order, its digests and their verification results, and the page's
title and links. The conversion record is the page's text in UTF-8. Record ids are derived from the
response id, so a retried task writes identical bytes. No shuffle is required.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from pairsift.llm.arrays import iter_bounded_slices
from pairsift.llm.batches import (
    SLICE_BYTES,
    ResultLayout,
    map_batches,
    estimate_row_sizes,
)
from pairsift.llm.html_text import Page, decode_page, parse_html
from pairsift.llm.warc import (
    MAX_INFLATED_BYTES,
    Message,
    decode_chunked_body,
    digest,
    format_record,
    decompress_payload,
    matches_digest,
    parse_record,
)

HTML_TYPES = ("", "text/html", "application/xhtml+xml")

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_RESULT_SCHEMA = (
    "warc_type STRING, record_id STRING, refers_to STRING, target_uri STRING, source_digest STRING,"
    " block_digest STRING, problem STRING, record BINARY"
)


class _DerivedRecord(NamedTuple):
    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    source_digest: str | None = None
    block_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def derive_records(
    records: DataFrame, max_inflated_bytes: int | None = MAX_INFLATED_BYTES
) -> DataFrame:
    """Emit a `metadata` row per response in the binary `record` column, plus a `conversion` row if it is text.

    Each row has the new `record`, ready for `write_warc`, with its `warc_type`, `record_id`, `refers_to`,
    `target_uri` and `block_digest`, the response's payload digest as `source_digest`, and a `problem`
    if a digest does not match or the payload is unreadable. These overwrite input columns with the same
    names; other columns pass through.

    Non-response records are skipped. A null or malformed record produces a single row with only `problem`
    set. An empty page produces empty text, duplicate responses produce duplicate rows, and empty input
    gives empty output. Pages are never truncated. To guard against decompression bombs, a page that
    inflates beyond `max_inflated_bytes` gets only a metadata row with a `problem`; None disables the limit.
    """
    layout = ResultLayout(records.schema, _RESULT_SCHEMA)

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(
                estimate_row_sizes(batch["record"]), SLICE_BYTES
            ):
                sources = batch[row_slice]
                indexed_records = enumerate(sources["record"].to_pylist())
                derived = [
                    (i, row)
                    for i, data in indexed_records
                    for row in _derive_from_response(data, max_inflated_bytes)
                ]
                if derived:
                    source_indices, rows = zip(*derived)
                    yield layout.attach(
                        sources.take(list(source_indices)),
                        dict(zip(_DerivedRecord._fields, map(list, zip(*rows)))),
                    )

    return map_batches(records, derive_batches, layout.schema)


def _derive_from_response(
    data: bytes | None, max_inflated_bytes: int | None
) -> list[_DerivedRecord]:
    try:
        source = parse_record(data or b"")
    except ValueError as error:
        return [_DerivedRecord(problem=str(error))]
    warc_headers = source.by_name()
    if warc_headers.get("warc-type") != "response":
        return []
    if "warc-record-id" not in warc_headers:
        return [_DerivedRecord(problem="the response has no id to refer to")]

    response = (
        Message.parse(source.body)
        if source.body.startswith(b"HTTP/")
        else Message("", [], source.body)
    )
    payload = decode_chunked_body(response)
    declared_digest = warc_headers.get("warc-payload-digest")
    # Some crawlers compute the digest over the raw payload, including chunk headers.
    digest_checks = {
        "block_matches": matches_digest(
            source.body, warc_headers.get("warc-block-digest")
        ),
        "payload_matches": matches_digest(payload, declared_digest)
        or matches_digest(response.body, declared_digest),
    }
    problem = "a digest does not match" if False in digest_checks.values() else None
    try:
        page = _parse_payload(
            payload,
            response.by_name() if response.first_line else warc_headers,
            max_inflated_bytes,
        )
    except ValueError as error:
        page, problem = None, str(error)

    digests = {
        "block": warc_headers.get("warc-block-digest") or digest(source.body),
        "payload": declared_digest or digest(payload),
    }
    metadata = {
        "warc_headers": source.fields,
        "status_line": response.first_line,
        "http_headers": response.fields,
        "payload_length": len(payload),
        "digests": digests | digest_checks,
        **({"title": page.title, "links": page.links} if page else {}),
    }
    blocks = {
        "metadata": json.dumps(metadata, ensure_ascii=False),
        **({"conversion": page.text} if page else {}),
    }
    return [
        _build_derived_record(
            warc_type, text.encode(), warc_headers, digests["payload"], problem
        )
        for warc_type, text in blocks.items()
    ]


def _parse_payload(
    payload: bytes, headers: dict[str, str], max_inflated_bytes: int | None
) -> Page | None:
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None
    content = decode_page(
        decompress_payload(
            payload, headers.get("content-encoding", ""), max_inflated_bytes
        ),
        content_type,
    )
    return parse_html(content) if media_type in HTML_TYPES else Page(None, content, [])


def _build_derived_record(
    warc_type: str,
    block: bytes,
    source_headers: dict[str, str],
    source_digest: str,
    problem: str | None,
) -> _DerivedRecord:
    refers_to = source_headers["warc-record-id"]
    target_uri = source_headers.get("warc-target-uri")
    block_digest = digest(block)
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to}#{warc_type}').urn}>"
    headers = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source_headers.get("warc-date"),
        "WARC-Target-URI": target_uri,
        "WARC-Refers-To": refers_to,
        "WARC-Source-Payload-Digest": source_digest,
        "WARC-Block-Digest": block_digest,
        "Content-Type": _CONTENT_TYPES[warc_type],
    }
    record = format_record(headers, block)
    return _DerivedRecord(
        warc_type,
        record_id,
        refers_to,
        target_uri,
        source_digest,
        block_digest,
        problem,
        record,
    )
