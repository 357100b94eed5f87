"""WARC 1.1 record serialization and index lines. Each record is gzipped separately so it can be read by offset."""

import base64
import json
import re
import uuid
import zlib
from urllib.parse import quote, unquote

from tallydock.llm.zip_archives import InvalidArchiveError

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, date string, payload_digest string, "
    "refers_to_record string, http_head string, payload binary"
)

# Constants from the WARC standard, and the extension header that holds the source page id.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"
_PAGE_ID_HEADER = "WARC-Page-ID"

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3


def _make_record_id(key: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{key}').urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit if it has an ``original``. Null headers are omitted."""
    original = page["original"]
    digest = page["digest"]
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_head.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["key"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        _PAGE_ID_HEADER: page["id"] and quote(page["id"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _make_record_id(original["key"], digest),
        "WARC-Refers-To-Target-URI": original and _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": original and date,
        "Content-Type": _HTTP_RESPONSE,
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1" + header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _GZIP_LEVEL,
        _GZIP,
    )


def _normalize_digest(digest: str | None) -> str | None:
    """Convert a SHA-1 digest to unprefixed hex. Return any other digest unchanged."""
    if match := re.fullmatch(
        r"sha1:(?:([A-Z2-7]{32})|([0-9a-f]{40}))", digest or "", re.IGNORECASE
    ):
        return (
            base64.b32decode(match[1], casefold=True).hex()
            if match[1]
            else match[2].lower()
        )
    return digest


def parse_record(content: bytes) -> tuple:
    """Parse an optionally gzipped record into ``RECORD_SCHEMA`` fields. The payload is the raw bytes after any HTTP headers."""
    try:
        content = (
            zlib.decompress(content, _GZIP)
            if content.startswith(_GZIP_MAGIC)
            else content
        )
    except zlib.error as error:
        raise InvalidArchiveError(f"a record is damaged: {error}") from error
    header_bytes, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not (
        version.startswith("WARC/") and length.isdecimal() and int(length) <= len(body)
    ):
        raise InvalidArchiveError("a record is cut short or is not WARC")
    http_head = None
    payload = body[: int(length)]
    page_id = headers.get(_PAGE_ID_HEADER.lower())
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_BLANK_LINE)
    return (
        headers.get("warc-record-id"),
        headers.get("warc-type"),
        page_id and unquote(page_id),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        _normalize_digest(headers.get("warc-payload-digest")),
        headers.get("warc-refers-to"),
        http_head and http_head.decode("latin-1"),
        payload,
    )


def format_index_line(
    page: dict, date: str, file_name: str, offset: int, length: int
) -> str:
    """Format a record's CDXJ index line, which sorts by reversed host and then by path."""
    url = _escape_header_url(page["url"]) or ""
    host, path = re.match(
        r"(?:\w+://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    mime = "warc/revisit" if page["original"] else "text/html"
    record_fields = {
        "digest": f"sha1:{page['digest']}",
        "length": length,
        "offset": offset,
        "filename": file_name,
    }
    json_block = json.dumps({"url": url, "mime": mime, "status": "200"} | record_fields)
    return f"{','.join(reversed(host.split('.')))}){path or '/'} {re.sub(r'[^0-9]', '', date)} {json_block}\n"
