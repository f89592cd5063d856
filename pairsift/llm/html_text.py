"""Extract the visible text, title and links of a web page in linear time, even if the HTML is malformed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import chain
from typing import NamedTuple

# Elements that browsers render on their own line.
_BLOCK_ELEMENTS = (
    "address|article|aside|blockquote|body|br|caption|dd|details|div|dl|dt|fieldset|figcaption|figure|footer|form"
    "|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|summary|table|td|th|tr|ul"
)
_TAG_NAME_END = r"(?![^\s/>])"
_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>?"""
# A self-closing tag (as in SVG and XHTML) has no content, unless the next tag with the same name is an end tag.
_SELF_CLOSED = rf"(?<=/>)(?!(?:(?!</?\1{_TAG_NAME_END}).)*+</)"
_HIDDEN_CONTENT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title){_TAG_NAME_END}(?>{_REST_OF_TAG})"
    rf"(?:{_SELF_CLOSED}|(.*?)(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_BLOCK_TAG = re.compile(rf"<(/?)({_BLOCK_ELEMENTS}){_TAG_NAME_END}", re.IGNORECASE)
_TAG = re.compile(rf"(<[a-zA-Z/!?]{_REST_OF_TAG})")
_ATTRIBUTE = re.compile(
    r"""([^\s=/>]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?"""
)
_CHARSET = re.compile(r"""(?:charset|encoding)\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_HEAD_TOKEN = re.compile(
    rb"<!--.*?(?:-->|\Z)|(<(?:meta|\?xml)\s[^>]*+)|(</head\s*>|<body\b)",
    re.IGNORECASE | re.DOTALL,
)
_LEADING_BLANK_LINES = re.compile(r"\A\s*\n")
# Sentinels for the start and whitespace mode of a text block. NUL is stripped from the input to keep them unambiguous.
_NEW_BLOCK = "\0"
_FLOWING = "\1"
_PREFORMATTED = "\2"


class Page(NamedTuple):
    """A parsed web page. `text` has one line per block, and each link holds its element name and unresolved URL."""

    title: str | None
    text: str
    links: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Strip comments, scripts, styles and tags, resolve character references and collapse whitespace outside `pre`."""
    titles = []

    def strip_and_capture_title(match: re.Match) -> str:
        if match[2] is not None and match[1].lower() == "title":
            titles.append(" ".join(unescape(match[2]).split()))
        return ""

    parts = _TAG.split(
        _HIDDEN_CONTENT.sub(strip_and_capture_title, html.replace(_NEW_BLOCK, ""))
    )
    links = [link for tag in parts[1::2] if "=" in tag for link in _extract_links(tag)]
    parts[1::2] = _iter_block_markers(parts[1::2])
    blocks = unescape("".join([_FLOWING, *parts])).split(_NEW_BLOCK)
    return Page(
        titles[0] if titles else None,
        "\n".join(filter(None, map(_normalise_block_whitespace, blocks))),
        links,
    )


def decode_page(content: bytes, content_type: str) -> str:
    """Decode a page using the Content-Type charset, falling back to one declared in its head and then to UTF-8."""
    for declaration in chain([content_type], _iter_head_declarations(content)):
        if charset := _CHARSET.search(declaration):
            try:
                return (
                    content.decode(charset[1], "replace")
                    .encode(errors="replace")
                    .decode("utf-8-sig")
                )
            except (LookupError, UnicodeError):
                continue
    return content.decode("utf-8-sig", "replace")


def _iter_head_declarations(content: bytes) -> Iterator[str]:
    for match in _HEAD_TOKEN.finditer(content):
        if match[2]:
            return
        if match[1]:
            yield match[1].decode("latin-1")


def _iter_block_markers(tags: list[str]) -> Iterator[str]:
    pre_depth = 0
    for block_tag in map(_BLOCK_TAG.match, tags):
        if block_tag and block_tag[2].lower() == "pre":
            pre_depth = max(0, pre_depth - 1) if block_tag[1] else pre_depth + 1
        yield (
            _NEW_BLOCK + (_PREFORMATTED if pre_depth else _FLOWING) if block_tag else ""
        )


def _normalise_block_whitespace(block: str) -> str:
    if block[0] == _FLOWING:
        return " ".join(block[1:].split())
    return _LEADING_BLANK_LINES.sub("", block[1:].replace("\r\n", "\n").rstrip())


def _extract_links(tag: str) -> list[dict[str, str]]:
    (element, *_), *attributes = _ATTRIBUTE.findall(tag)
    urls = (
        "".join(value) for name, *value in attributes if name.lower() in ("href", "src")
    )
    return [{"element": element[1:].lower(), "url": unescape(url)} for url in urls]
