"""Read and write individual WARC 1.1 records and decode the HTTP responses they contain."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
# Guard against decompression bombs: a body that inflates beyond this size is reported as undecodable.
MAX_INFLATED_BYTES = 128 << 20

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


class RecordError(ValueError):
    """Raised when a record or its payload cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP message, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        """Parse a message, splitting header from body at the first blank line and unfolding continuation lines."""
        if not (separator := _HEADER_END.search(data)):
            raise RecordError("the header does not end")
        first_line, *lines = _HEADER_FOLD.sub(
            " ", data[: separator.start()].decode(errors="replace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(first_line.strip(), fields, data[separator.end() :])

    @cached_property
    def _by_name(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str, default: str | None = None) -> str | None:
        """Return the value of the first header field matching ``name`` (case-insensitive), or ``default``."""
        return self._by_name.get(name.lower(), default)


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``content`` in the WARC ``algorithm:base32`` format."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Check a base32 or hex digest against ``content``. Return None if it is missing or its algorithm unsupported."""
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        actual.hex(),
        base64.b32encode(actual).decode().lower().rstrip("="),
    )


def build_record(fields: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty fields and adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), RECORD_END, block, RECORD_END])


def parse_record(data: bytes | None) -> Message:
    """Parse a WARC record, trimming the body to its ``Content-Length``."""
    if not data or not data.startswith(b"WARC/"):
        raise RecordError("not a WARC record")
    record = Message.parse(data)
    if (length := _content_length(record)) > len(record.body):
        raise RecordError("the block is shorter than its Content-Length")
    return Message(record.first_line, record.fields, record.body[:length])


def _content_length(record: Message) -> int:
    if not re.fullmatch("[0-9]{1,10}", length := record.get("Content-Length", "")):
        raise RecordError("no readable Content-Length")
    return int(length)


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield records from an uncompressed archive. Invalid data up to a blank line is yielded as a malformed record."""
    header_lines = []
    for line in stream:
        if line.strip():
            header_lines.append(line)
        elif header_lines:
            header = b"".join([*header_lines, line])
            header_lines = []
            try:
                block = stream.read(length := _content_length(Message.parse(header)))
                yield header + block + (RECORD_END if len(block) == length else b"")
            except RecordError:
                yield header
    if header_lines:
        yield b"".join(header_lines)


def decode_body(response: Message) -> bytes:
    """Return the HTTP body after decoding any chunked transfer encoding and gzip or zlib compression."""
    body = response.body
    encoding = response.get("Content-Encoding", "").lower()
    if encoding not in ("", "identity", "deflate", "gzip", "x-gzip"):
        raise RecordError(f"unsupported content encoding {encoding}")
    try:
        if "chunked" in response.get("Transfer-Encoding", "").lower():
            body = b"".join(_iter_chunks(io.BytesIO(body)))
        return body if encoding in ("", "identity") else _inflate(body)
    except (ValueError, OverflowError, zlib.error) as error:
        raise RecordError("the body cannot be decoded") from error


def _inflate(body: bytes) -> bytes:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
    if not decompressor.eof:
        raise RecordError("the compressed body is cut off or too large")
    return decompressed


def _iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while size := int(stream.readline().partition(b";")[0], 16):
        yield stream.read(size)
        stream.readline()


def decode_text(body: bytes, content_type: str) -> str:
    """Decode using the charset in ``content_type`` or else in the body's first 1024 bytes, falling back to UTF-8."""
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        ).removeprefix("\ufeff")
    except (LookupError, ValueError):
        return body.decode(errors="replace")
