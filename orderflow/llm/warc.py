"""Build WARC derivatives: linked metadata and plain-text conversion records.

Every response record gives two new ones.  Both name it in WARC-Refers-To and
keep its target URI, date and payload digest.  The metadata record lists what
the server said of the page and what the page says of itself; the conversion
record is the page's visible text.  Each new record has a digest of its block,
and an identifier that depends on its source and type alone, so a repeated run
gives the same records.

Edge cases: other records than responses, nulls and broken records give nothing;
a response without a payload gives an empty text; missing headers stay out and
repeated ones are all listed; equal responses give equal derivatives; a payload that
isn't encoded as its headers say, as some crawlers store it, is read as it is.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)|<head\b(?:(?!<head\b).)*?</head\s*>", re.S | re.I)
BREAKS = re.compile(r"<(?:/?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|pre|blockquote))\b[^>]*>", re.I)
TAGS = re.compile(r"<[a-z/!?][^>]*>", re.I)
TITLE = re.compile(r"<title\b[^<>]*>((?:(?!<title\b).)*?)</title", re.S | re.I)
LANGUAGE = re.compile(r"<html\b[^<>]*\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINKS = re.compile(r"<a\b[^<>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)
CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
#: Headers that derivatives take over from their source.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address")
FIELDS = "record_id string, warc_type string, refers_to string, target_uri string, content string, record binary"


def header_fields(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The first line, the headers in order and what follows them; names are in lower case."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip().lower(), value.strip()) for name, _, value in pairs], rest


def headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Like ``header_fields``, for headers that occur once."""
    first, fields, rest = header_fields(block)
    return first, dict(fields), rest


def unchunked(data: bytes) -> bytes:
    """Join the chunks of a payload, as far as it goes."""
    out, at = [], 0
    while size := CHUNK.match(data, at):
        length = int(size[1], 16)
        out.append(data[size.end() : size.end() + length])
        at = size.end() + length + 2
        if not length:
            break
    return b"".join(out) if out else data


def inflated(data: bytes, window: int) -> bytes:
    """Undo gzip or deflate, as far as the data goes; ``window`` tells zlib the format."""
    out, at, stream = bytearray(), 0, zlib.decompressobj(window)
    try:
        while at < len(data):
            block = data[at : at + (1 << 16)]
            out += stream.decompress(block)
            at += len(block) - len(stream.unused_data)
            if stream.eof:
                stream = zlib.decompressobj(window)
    except zlib.error:
        pass
    return bytes(out)


def decoded(payload: bytes, fields: list[tuple[str, str]]) -> bytes:
    """The payload without the encodings that its HTTP headers name, last one first."""
    codings = [
        coding.strip().lower()
        for kind in ("content-encoding", "transfer-encoding")
        for name, value in fields
        if name == kind
        for coding in value.split(",")
    ]
    for coding in reversed(codings):
        if coding == "chunked":
            payload = unchunked(payload)
        elif coding in ("gzip", "x-gzip"):
            payload = inflated(payload, 31) or payload
        elif coding == "deflate":
            payload = inflated(payload, 15) or inflated(payload, -15) or payload
        elif coding in ("br", "zstd"):
            try:
                kind = "brotli" if coding == "br" else coding
                payload = pa.CompressedInputStream(pa.BufferReader(payload), kind).read()
            except OSError:
                pass
    return payload


def visible_text(page: str) -> str:
    """What a reader sees, a line for each block."""
    # No tag starts after the last one's end; looking for one there would take long in broken pages.
    tagged, end, rest = HIDDEN.sub(" ", page).rpartition(">")
    text = html.unescape(TAGS.sub("", BREAKS.sub("\n", tagged + end)) + rest)
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derivative(kind: str, source: dict[str, str], content_type: str, content: str) -> dict:
    """A record of type ``kind``, as a row of FIELDS."""
    block = content.encode()
    refers_to = source.get("warc-record-id", "")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": refers_to}
    named |= {name: source[name.lower()] for name in KEPT if name.lower() in source}
    named |= {"WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in named.items())
    return {
        "record_id": record_id,
        "warc_type": kind,
        "refers_to": refers_to,
        "target_uri": source.get("warc-target-uri"),
        "content": content,
        "record": head.encode() + b"\r\n" + block + b"\r\n\r\n",
    }


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of a response record, or nothing."""
    version, source, block = headers(record or b"")
    if not version.startswith("WARC/") or source.get("warc-type") != "response":
        return []
    length = source.get("content-length", "")
    status, fields, payload = header_fields(block[: int(length)] if length.isdecimal() else block)
    source.setdefault("warc-payload-digest", digest(payload))
    http, payload = dict(fields), decoded(payload, fields)
    charset = CHARSET.search(http.get("content-type", "")) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    text = visible_text(page)
    title, language = TITLE.search(page), LANGUAGE.search(page)
    about = [
        ("http-status", status.partition(" ")[2]),
        *((f"http-{name}", value) for name, value in fields),
        ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
        ("language", language[1] if language else ""),
        ("text-length", str(len(text))),
        *(("outlink", html.unescape(link)) for link in dict.fromkeys(LINKS.findall(page))),
    ]
    listed = "".join(f"{name}: {value}\r\n" for name, value in about if value)
    return [
        derivative("metadata", source, "application/warc-fields", listed),
        derivative("conversion", source, "text/plain; charset=utf-8", text),
    ]


def derivatives(responses: DataFrame) -> DataFrame:
    """The derived records of the WARC records in the binary column ``record``; other columns stay beside them."""
    kind = pa.list_(
        pa.struct({x.split()[0]: pa.binary() if x.endswith("binary") else pa.string() for x in FIELDS.split(", ")})
    )

    @F.arrow_udf(f"array<struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>>")
    def convert(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for records in parts:
            yield pa.array([derive(x.as_py()) for x in records], kind)

    others = [c for c in responses.columns if c not in {"record", *(x.split()[0] for x in FIELDS.split(", "))}]
    return responses.select(*others, F.inline(convert("record")))
