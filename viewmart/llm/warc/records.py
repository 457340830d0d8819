"""Serialize and parse WARC records (ISO 28500): version line, headers, block and two CRLFs."""

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

_DOUBLE_CRLF = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")

# Required header fields and the patterns their values must match.
_MANDATORY_FIELD_PATTERNS = {
    "warc-type": re.compile(r"[\w-]+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": re.compile("[0-9]{1,18}"),
}


class InvalidRecord(ValueError):
    """Raised when the input is not exactly one complete, valid WARC record."""


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercased and repeated headers are comma-joined."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body if the block is an HTTP message, otherwise the entire block."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_DOUBLE_CRLF)[2]
        return self.block


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = {**headers, "Content-Length": len(block)}
    lines = [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def parse_record(content: bytes) -> Record:
    """Check the version, the mandatory fields, the declared length and any digests."""
    header_bytes, separator, remainder = content.partition(_DOUBLE_CRLF)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS or not separator:
        raise InvalidRecord("no WARC header")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise InvalidRecord("a header line has no colon")
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _MANDATORY_FIELD_PATTERNS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise InvalidRecord(f"{name} is missing or malformed")
    if len(remainder) != int(headers["content-length"]) + len(
        _DOUBLE_CRLF
    ) or not remainder.endswith(_DOUBLE_CRLF):
        raise InvalidRecord("the block does not have the declared length")

    record = Record(headers, remainder[: -len(_DOUBLE_CRLF)])
    _check_digest(headers.get("warc-block-digest"), record.block)
    if headers["warc-type"] != "revisit" and "warc-segment-number" not in headers:
        _check_digest(headers.get("warc-payload-digest"), record.payload)
    return record


def _check_digest(expected_digest: str | None, content: bytes) -> None:
    """Verify a hex or Base32 digest. Digests with an unsupported algorithm are skipped."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex():
            if value.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise InvalidRecord("a digest does not match")
