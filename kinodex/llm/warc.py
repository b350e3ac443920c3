"""Derive metadata and plain-text records from WARC response records.

Each response yields a ``metadata`` record, with the source's status, headers and
digests as WARC fields, and a ``conversion`` record with the page as plain text.
Both name the response in ``WARC-Refers-To``. Record ids follow from the response's
id, so a rerun writes the same records.
"""

from __future__ import annotations

import codecs
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame

from kinodex.session import ship_package

# A tag without an end runs to the end of the page. Every pattern takes it whole, so no part of a page is read twice.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b[^>]*(?:>|\Z).*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|title|blockquote|pre)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*(?:>|\Z)")
TITLE = re.compile(r"<title[^>]*(?:>|\Z)(.*?)(</title|\Z)", re.S | re.I)

MARKUP = re.compile(r"text/html|application/xhtml\+xml", re.I)
TEXT = re.compile(r"text/|application/(?:[\w.+-]*\+)?(?:xml|json)\b|application/(?:javascript|ecmascript)\b", re.I)
HEADER_CHARSET = re.compile(r"""^content-type[ \t]*:.*?\bcharset\s*=\s*["']?([^\s"';,]+)""", re.M | re.I)
META = re.compile(rb"<!--.*?(?:-->|\Z)|<meta\b[^>]*", re.S | re.I)
META_CHARSET = re.compile(rb"""\bcharset\s*=\s*["']?\s*([^\s"'/;,]+)""", re.I)
MARKS = {codecs.BOM_UTF8: "utf-8-sig", codecs.BOM_UTF16_LE: "utf-16", codecs.BOM_UTF16_BE: "utf-16"}
#: Charsets that pages name when they use a larger one, as browsers read them.
WIDER = {
    "ascii": "cp1252", "iso8859-1": "cp1252", "iso8859-9": "cp1254", "iso8859-11": "cp874", "tis-620": "cp874",
    "shift_jis": "cp932", "euc_kr": "cp949", "gb2312": "gb18030", "gbk": "gb18030", "big5": "big5hkscs",
}
#: Python's codecs for text that aren't charsets of pages.
NOT_CHARSETS = {"idna", "punycode", "raw-unicode-escape", "undefined", "unicode-escape", "utf-7"}

DERIVED = (
    "record_id string, refers_to string, warc_type string, target_uri string, content_type string, "
    "source_digest string, block_digest string, block string, record binary"
)


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def plain_text(html: str) -> str:
    """Visible text of a page: one line per block element, no empty lines."""
    text = unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", html))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def codec(label: str) -> str | None:
    """Python's codec for a charset as pages name it; null if there is none."""
    label = re.sub(r"^windows-(\d+)$", r"cp\1", label.lower().removeprefix("x-").removesuffix("-i"))
    try:
        name = codecs.lookup(label).name
        b"x".decode(name, "replace")  # fails for codecs that don't make text
    except (LookupError, UnicodeError, ValueError):
        return None
    return None if name in NOT_CHARSETS else WIDER.get(name, name)


def decoded(body: bytes, headers: str) -> str:
    """A page's text, by its byte order mark, the Content-Type header, its meta tag, or else as UTF-8."""
    for mark, name in MARKS.items():
        if body.startswith(mark):
            return body.decode(name, "replace")
    sent = HEADER_CHARSET.search(headers)
    name = codec(sent[1]) if sent else None
    if not name:
        stated = (META_CHARSET.search(tag[0]) for tag in META.finditer(body) if not tag[0].startswith(b"<!"))
        name = next((codec(found[1].decode("latin-1")) for found in stated if found), None)
        if name and name.startswith(("utf-16", "utf-32")):  # such a tag couldn't be read as single bytes
            name = None
    return body.decode(name or "utf-8", "replace")


def header(headers: str, name: str) -> str:
    """The value of a header line, or empty text."""
    found = re.search(rf"^{name}[ \t]*:[ \t]*([^\r\n]*)", headers, re.M | re.I)
    return found[1].strip() if found else ""


def unchunked(body: bytes) -> bytes:
    """A body without its transfer chunks; as it is if it doesn't consist of such."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts and at >= len(body) else body


def unpacked(body: bytes, headers: str) -> bytes | None:
    """A body without chunks and compression; null if it has a coding that isn't known here.

    Some archives keep the headers but store bodies unpacked; these stay as they are.
    """
    if "chunked" in header(headers, "transfer-encoding").lower():
        body = unchunked(body)
    for coding in reversed(re.findall(r"[\w-]+", header(headers, "content-encoding").lower())):
        if coding in ("gzip", "x-gzip", "deflate"):
            for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS) if coding == "deflate" else (zlib.MAX_WBITS | 16,):
                try:
                    body = zlib.decompressobj(window).decompress(body)
                    break
                except zlib.error:
                    pass
        elif coding != "identity":
            return None
    return body


def page_text(body: bytes, headers: str) -> str | None:
    """The text of a response, decoded; null if it holds none, as images do."""
    kind = header(headers, "content-type")
    plain = unpacked(body, headers) if not kind or TEXT.match(kind) else None
    return None if plain is None else decoded(plain, headers)


def one_line(value: str) -> str:
    return " ".join(value.split())


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A whole WARC/1.1 record; fields without a value are left out."""
    lines = [f"{name}: {one_line(value)}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of each record in uncompressed WARC bytes."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def derive(record_id: str | None, uri: str | None, date: str | None, headers: str | None, body: bytes | None, payload_digest: str | None = None) -> list[tuple]:
    """The metadata record of one response and, if it holds text, the conversion record."""
    body, headers = body or b"", headers or ""
    status, *rest = [line for line in headers.splitlines() if line.strip()] or [""]
    source = payload_digest or digest(body)
    text = page_text(body, headers)
    markup = text is not None and (not (kind := header(headers, "content-type")) or MARKUP.match(kind))
    title = TITLE.search(text) if markup else None
    known = [("source-status", status), *(("source-header", line) for line in rest), ("source-payload-digest", source)]
    if title and title[2]:
        known.append(("title", unescape(title[1])))
    blocks = {"metadata": ("application/warc-fields", "".join(f"{name}: {one_line(value)}\r\n" for name, value in known if value))}
    if text is not None:
        blocks["conversion"] = ("text/plain; charset=utf-8", plain_text(text) if markup else text)
    out = []
    for kind, (content, block) in blocks.items():
        data = block.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{record_id or uri or source} {kind}')}>"
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": own,
            "WARC-Refers-To": record_id,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest(data),
            "Content-Type": content,
        }
        out.append((own, record_id, kind, uri, content, source, digest(data), block, warc_record(fields, data)))
    return out


def derived_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response ``(record_id, target_uri, date, http_headers, body)``.

    ``date`` is text in WARC form and ``http_headers`` the status line and header
    lines as received. Nulls are left out of the records; a null body counts as
    empty. Bodies are decoded by the charset they are sent with or name themselves,
    else as UTF-8; bytes outside it are replaced in the text, not in the digests.
    Chunked, gzip and deflate bodies are unpacked first. Images and other bodies without
    text, and those in other codings, get no conversion record. A column
    ``payload_digest`` is passed on as the source's digest; it is computed where null or missing.
    Repeated rows give repeated records. ``record`` holds each record ready to be
    written to a WARC file.
    """
    ship_package(responses.sparkSession)
    columns = [name.split()[0] for name in DERIVED.split(", ")]
    given = ["record_id", "target_uri", "date", "http_headers", "body", *(["payload_digest"] if "payload_digest" in responses.columns else [])]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(*(batch[c] for c in given))
            yield pd.DataFrame([record for row in rows for record in derive(*(None if value is None else value for value in row))], columns=columns)

    return responses.select(*given).mapInPandas(build, DERIVED)
