"""Encode and decode WARC 1.1 records, one gzip member each to allow byte-range reads."""

import gzip
from base64 import b32encode
from hashlib import sha1
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
# Records are only a few kilobytes each, so higher compression levels gain little.
_GZIP_LEVEL = 1


class Page(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str


class WarcRecord(NamedTuple):
    """A decoded record. Revisits carry the payload's length and digest but not the payload."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(
    page: Page, payload: bytes, warc_date: str, original: Page | None = None
) -> bytes:
    """Encode ``payload`` as a response record, or as a revisit of ``original`` if one is given."""
    digest = _payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original.page_id,
        }
    warc_headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_headers("WARC/1.1", warc_headers) + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        mtime=0,
    )


def decode_record(gzip_member: bytes) -> WarcRecord:
    """Decode one gzip member, raising ValueError on a length or digest mismatch."""
    warc_headers, body = _split_headers_and_body(gzip.decompress(gzip_member))
    block_length = int(warc_headers["Content-Length"])
    http_headers, payload = _split_headers_and_body(body[:block_length])
    expected = int(http_headers["Content-Length"]), warc_headers[
        "WARC-Payload-Digest"
    ].removeprefix("sha1:")
    is_response = warc_headers["WARC-Type"] == RESPONSE
    if body[block_length:] != _HEADER_TERMINATOR or (
        is_response and expected != (len(payload), _payload_digest(payload))
    ):
        raise ValueError(f"The record {warc_headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    record_type = warc_headers["WARC-Type"]
    url = warc_headers["WARC-Target-URI"]
    return WarcRecord(
        page_id,
        url,
        record_type,
        refers_to,
        *expected,
        payload if is_response else None,
    )


def _payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _target_uri(page: Page) -> str:
    return quote(page.url, safe=punctuation)


def _record_id(page: Page, digest: str, warc_date: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page.url} {page.page_id} {warc_date} {digest}').urn}>"


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
