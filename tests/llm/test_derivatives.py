"""Tests that derived WARC records reference their source responses and survive a write/read round trip.

All URLs and pages are synthetic, and some are intentionally corrupt.
"""

import base64
import gzip
import hashlib
import json
import time
import zlib
from html.parser import HTMLParser

import pytest

from pairsift.llm.derivatives import derive_records
from pairsift.llm.html_text import decode_page, parse_html
from pairsift.llm.warc import parse_record, read_warc, write_warc
from pairsift.sources.tables import create_small_df
from tests.llm.corpus import read_parquet_rows
from tests.support import to_multiset, get_physical_plan

PAGE_HTML = """<!DOCTYPE html><html><head><title>Tea &amp;\n cake</title><style>p{}</style><script>x="</p>"</script></head>
<body><!-- <p>hidden</p> --><h1>Caf&eacute;</h1><P class="a>b">One <b>bo</b>ld
 line<br/>1 < 2 &lt;p&gt;<a title='href=no' HREF='/x?a=1&amp;b'> next</a><img src=i.png></body>"""
PAGE_TEXT = "Café\nOne bold line\n1 < 2 <p> next"


def sha1_digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_warc_response(name, body, *http_headers, kind="response", payload_digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_headers = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{name}>",
        "WARC-Date: 2024-05-06T07:08:09Z",
        f"WARC-Target-URI: http://example.org/{name}",
        f"WARC-Payload-Digest: {payload_digest or sha1_digest(body)}",
        f"Content-Length: {len(block)}",
    ]
    return name, "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


GZIPPED_BODY = gzip.compress("<p>Grüße</p>".encode("latin-1"))
CHUNKED_BODY = b"5;x=y\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
    GZIPPED_BODY[:5],
    len(GZIPPED_BODY) - 5,
    GZIPPED_BODY[5:],
)
ENCODING_HEADERS = (
    "Transfer-Encoding: chunked",
    "Content-Encoding: gzip",
    "content-type: text/html;\r\n charset=ISO-8859-1",
)
WELL_FORMED_RECORDS = [
    make_warc_response(
        "page",
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
    ),
    make_warc_response(
        "coded",
        CHUNKED_BODY,
        *ENCODING_HEADERS,
        payload_digest=sha1_digest(GZIPPED_BODY),
    ),
    make_warc_response(
        "plain",
        b"<b>as is\r\n\r\nWARC/1.0\r\n",
        "Content-Type: text/plain; charset=nonsense",
    ),
    make_warc_response("image", bytes(range(256)), "Content-Type: image/png"),
    make_warc_response("empty", b""),
    make_warc_response("long", b"<p>word</p>" * 100_000),
    make_warc_response("altered", b"text", payload_digest=sha1_digest(b"other")),
    make_warc_response("torn", GZIPPED_BODY[:-9], "Content-Encoding: gzip"),
    make_warc_response("request", b"", kind="request"),
    *[make_warc_response("twice", b"again")] * 2,
]
MALFORMED_RECORDS = [
    ("null", None),
    ("junk", b"\xff\0"),
    ("short", make_warc_response("short", b"0123456789")[1][:-9]),
]


@pytest.fixture(scope="module")
def derived(spark):
    records_df = create_small_df(
        spark, WELL_FORMED_RECORDS + MALFORMED_RECORDS, "name STRING, record BINARY"
    )
    return derive_records(records_df.selectExpr("*", "7 AS problem", "8 AS size"))


@pytest.fixture(scope="module")
def rows(derived):
    return {(row.name, row.warc_type): row for row in derived.collect()}


def test_parse_html_extracts_title_text_and_links():
    links = [{"element": "a", "url": "/x?a=1&b"}, {"element": "img", "url": "i.png"}]
    assert parse_html(PAGE_HTML) == ("Tea & cake", PAGE_TEXT, links)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>before</p><svg><title/></svg><p>the whole article</p>",
            "before\nthe whole article",
        ),
        (
            '<head><script src="a.js"/></head><p>kept</p><script>lost()</script>too',
            "kept\ntoo",
        ),
        ('<script src="a.js"/>lost()</script><style>a{}</style>kept', "kept"),
        (
            "a  b<PRE>\r\n  if x &lt; 1:\r\n\n\t<b>go</b>()\n</pre>c\n d",
            "a b\n  if x < 1:\n\n\tgo()\nc d",
        ),
    ],
)
def test_preserves_text_after_self_closing_tags_and_whitespace_in_pre(html, text):
    assert parse_html(html).text == text


def test_meta_charset_is_detected_anywhere_in_head_and_ignored_in_body():
    late_charset_page = (
        b'<!-- <meta charset="utf-16"> %b --><meta charset="windows-1252"><body>caf\xe9'
        % (b"x" * 5000)
    )
    assert decode_page(late_charset_page, "text/html").endswith("café")
    assert decode_page('<body><meta charset="windows-1252">café'.encode(), "").endswith(
        "café"
    )


def test_sample_page_text_matches_stdlib_parser(data_root):
    class ReferenceParser(HTMLParser):
        text, is_hidden = "", False

        def handle_starttag(self, tag, attrs):
            self.handle_endtag(tag)
            self.is_hidden = tag in ("script", "style", "title")

        def handle_endtag(self, tag):
            self.is_hidden = False
            self.text += "\0" * (
                tag not in ("a", "b", "em", "i", "img", "script", "span", "strong")
            )

        def handle_data(self, data):
            self.text += "" if self.is_hidden else data

    for (html,) in [
        *read_parquet_rows(data_root / "sf0.01", "pages", "html"),
        (PAGE_HTML,),
    ]:
        parser = ReferenceParser()
        parser.feed(html)
        parser.close()
        lines = (" ".join(block.split()) for block in parser.text.split("\0"))
        assert parse_html(html).text == "\n".join(filter(None, lines))


def test_max_inflated_bytes_can_be_set_or_disabled(spark):
    records_df = create_small_df(
        spark, [WELL_FORMED_RECORDS[1]], "name STRING, record BINARY"
    )
    (rejected_row,) = derive_records(records_df, max_inflated_bytes=11).collect()
    assert (
        rejected_row.warc_type == "metadata"
        and "beyond 11 bytes" in rejected_row.problem
    )
    assert [
        derive_records(records_df, limit).filter("problem IS NULL").count()
        for limit in (12, None)
    ] == [2, 2]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<!--",
        "<script>",
        '<a b="',
        "<a b='\">",
        "<title",
        "</script ",
        "<style/>",
        "<pre> ",
    ],
)
def test_malformed_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    assert parse_html("start" + piece * 100_000).text.startswith("start")
    assert time.process_time() - start_time < 10


def test_derives_expected_rows_for_each_input_type(derived, rows):
    texts = {
        name: parse_record(row.record).body.decode()
        for (name, warc_type), row in rows.items()
        if warc_type == "conversion"
    }
    assert texts == {
        "page": PAGE_TEXT,
        "coded": "Grüße",
        "plain": "<b>as is\r\n\r\nWARC/1.0\r\n",
        "empty": "",
        "long": "\n".join(["word"] * 100_000),
        "altered": "text",
        "twice": "again",
    }
    assert {name for name, warc_type in rows if warc_type == "metadata"} == {
        *texts,
        "image",
        "torn",
    }
    assert {name for (name, _), row in rows.items() if row.problem} == {
        "altered",
        "torn",
        "null",
        "junk",
        "short",
    }
    assert set(to_multiset(derived.filter("name = 'twice' AND size = 8")).values()) == {
        2
    }
    assert "Exchange" not in get_physical_plan(derived)


def test_derived_records_reference_source_response_and_have_valid_digests(rows):
    source_headers_by_name = {
        name: parse_record(record).by_name() for name, record in WELL_FORMED_RECORDS
    }
    derived_rows = [row for row in rows.values() if row.record]
    assert len({row.record_id for row in derived_rows}) == len(derived_rows)
    for row in derived_rows:
        record, source_headers = (
            parse_record(row.record),
            source_headers_by_name[row.name],
        )
        headers = record.by_name()
        assert (
            headers["warc-refers-to"]
            == row.refers_to
            == source_headers["warc-record-id"]
        )
        assert (
            headers["warc-source-payload-digest"]
            == row.source_digest
            == source_headers["warc-payload-digest"]
        )
        assert (
            headers["warc-block-digest"] == row.block_digest == sha1_digest(record.body)
        )
        assert all(
            headers[name] == source_headers[name]
            for name in ("warc-date", "warc-target-uri")
        )


def test_metadata_preserves_all_headers_in_order(rows):
    metadata = json.loads(parse_record(rows["page", "metadata"].record).body)
    assert metadata["warc_headers"] == [
        list(field) for field in parse_record(WELL_FORMED_RECORDS[0][1]).fields
    ]
    assert metadata["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]
    assert (metadata["title"], metadata["digests"]["payload_matches"]) == (
        "Tea & cake",
        True,
    )


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_warc_round_trip_preserves_bytes(spark, derived, tmp_path, compression):
    source_df = create_small_df(
        spark, WELL_FORMED_RECORDS, "name STRING, record BINARY"
    )
    records_df = derived.select("record").union(source_df.select("record"))
    write_warc(records_df, str(tmp_path / "out"), compression)
    assert to_multiset(
        read_warc(spark, str(tmp_path / "out")).select("record")
    ) == to_multiset(records_df.dropna())


def test_reads_multi_member_gzip_and_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        b"".join(gzip.compress(record) for _, record in WELL_FORMED_RECORDS)
    )
    (tmp_path / "cut.warc").write_bytes(WELL_FORMED_RECORDS[0][1][:-30])
    actual_rows = read_warc(spark, f"{tmp_path}/*.gz").collect()
    assert [row.record for row in actual_rows] == [
        record for _, record in WELL_FORMED_RECORDS
    ]
    with pytest.raises(Exception, match="shorter than its stated length"):
        read_warc(spark, f"{tmp_path}/cut.warc").collect()


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    records = [
        WELL_FORMED_RECORDS[0][1],
        make_warc_response("huge", b"x" * 2**24)[1],
        WELL_FORMED_RECORDS[1][1],
    ]
    records_df = create_small_df(
        spark, [(record,) for record in records], "record BINARY"
    )
    write_warc(records_df.coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = part_file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [sha1_digest(member) for member in members if member] == [
        sha1_digest(record) for record in records
    ]
    with pytest.raises(FileExistsError):
        write_warc(records_df, str(tmp_path / "out"))


def test_non_strict_read_keeps_records_before_corruption(spark, tmp_path):
    first = WELL_FORMED_RECORDS[0][1]
    second = WELL_FORMED_RECORDS[1][1]
    corrupt_files = {
        "cut.warc": first + second[:-30],
        "cut.warc.gz": gzip.compress(first) + gzip.compress(second)[:40],
        "junk.warc.gz": gzip.compress(first) + b"no gzip member",
        "boast.warc": first
        + b"WARC/1.1\r\nContent-Length: 99999999999999999999\r\n\r\nshort",
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    records_df = read_warc(spark, str(tmp_path), strict=False)
    actual_df = records_df.selectExpr(
        "substring_index(file, '/', -1)", "record", "damage IS NOT NULL"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (name, *row)
            for name in corrupt_files
            for row in ((first, False), (None, True))
        ]
    )
    assert derive_records(records_df).filter("problem IS NOT NULL").count() == len(
        corrupt_files
    )


def test_empty_table(spark):
    assert derive_records(create_small_df(spark, [], "record BINARY")).collect() == []
