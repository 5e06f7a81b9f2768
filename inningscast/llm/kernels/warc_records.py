"""Read and write WARC (ISO 28500) records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

OK, BAD_DIGEST = "ok", "bad_digest"
BAD_GZIP = "bad_gzip"
BAD_HEADER = "bad_header"
BAD_LENGTH = "bad_length"
TRUNCATED = "truncated"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_INFLATE_BYTES = 2**20
_MAX_HEADER_BYTES = 2**26
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x1f\x7f]")
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    """Compress ``data`` into a single gzip member with no filename or timestamp."""
    compressor = zlib.compressobj(wbits=_GZIP_FRAMING)
    return compressor.compress(data) + compressor.flush()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting None fields and percent-encoding header control characters."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (
        _UNSAFE_IN_FIELD.sub(lambda match: f"%{ord(match[0]):02X}", f"{name}: {value}")
        for name, value in fields.items()
        if value is not None
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's records in order, holding only one in memory at a time.

    Each corrupt byte range is reported as one record with only ``offset`` and ``status``.
    Reading resumes at the next readable gzip member.
    """
    reader = _GzipMemberReader(stream)
    recovering = False
    while (offset := reader.open_member()) is not None:
        try:
            while reader.has_more():
                yield {"offset": offset, **_read_record(reader)}
                recovering = False
        except _CorruptMemberError as error:
            if not recovering:
                yield {"offset": offset, "status": error.args[0]}
            recovering = True
            reader.find_member(offset + 1)


class _CorruptMemberError(Exception):
    """Raised when the current gzip member is unreadable. The argument is the status to report."""


class _GzipMemberReader:
    """Streaming reader that decompresses consecutive gzip members on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.compressed = stream, b""

    def open_member(self) -> int | None:
        """Open the next member and return its offset, or None at the end of the stream."""
        self.compressed = self.compressed or self.stream.read(_READ_BYTES)
        self.inflater, self.inflated = zlib.decompressobj(_GZIP_FRAMING), bytearray()
        return self.stream.tell() - len(self.compressed) if self.compressed else None

    def find_member(self, offset: int) -> None:
        """Seek to the first gzip magic number at or after ``offset``."""
        self.stream.seek(offset)
        buffer, self.compressed = b"", b""
        while not self.compressed and (chunk := self.stream.read(_READ_BYTES)):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            self.compressed = b"".join(buffer.partition(_GZIP_MAGIC)[1:])

    def has_more(self) -> bool:
        """Return whether the member has unread bytes. If not, zlib has verified its checksum."""
        return bool(self.inflated) or self._inflate()

    def read(self, size: int) -> bytes:
        """Read exactly ``size`` decompressed bytes."""
        while len(self.inflated) < size:
            if not self._inflate():
                raise _CorruptMemberError(BAD_LENGTH)
        data = bytes(memoryview(self.inflated)[:size])
        del self.inflated[:size]
        return data

    def read_header(self) -> bytes:
        """Read up to and including the next blank line."""
        search_start = 0
        while (end := self.inflated.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(len(self.inflated) - len(_BLANK_LINE), 0)
            if search_start > _MAX_HEADER_BYTES or not self._inflate():
                raise _CorruptMemberError(BAD_HEADER)
        return self.read(end + len(_BLANK_LINE))

    def _inflate(self) -> bool:
        while not self.inflater.eof:
            compressed = self.compressed or self.stream.read(_READ_BYTES)
            try:
                data = self.inflater.decompress(compressed, _INFLATE_BYTES)
            except zlib.error as error:
                raise _CorruptMemberError(BAD_GZIP) from error
            self.compressed = self.inflater.unused_data or self.inflater.unconsumed_tail
            if data:
                self.inflated += data
                return True
            if not compressed:
                raise _CorruptMemberError(TRUNCATED)
        return False


def _read_record(reader: _GzipMemberReader) -> dict:
    header = reader.read_header()
    fields = _parse_header_fields(header)
    length = fields.get("content-length", "")
    if not header.startswith(b"WARC/") or not re.fullmatch("[0-9]{1,18}", length):
        raise _CorruptMemberError(BAD_HEADER)
    block = reader.read(int(length))
    if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptMemberError(BAD_LENGTH)
    reader.has_more()

    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    has_payload = fields.get("warc-type") != "revisit"
    digests_valid = _digest_matches(fields.get("warc-block-digest"), block) and (
        not has_payload or _digest_matches(fields.get("warc-payload-digest"), payload)
    )
    return {
        "status": OK if digests_valid else BAD_DIGEST,
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "headers": fields,
        "http_headers": _parse_header_fields(http_header),
        "payload": payload if has_payload else None,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse fields after the first line, lowercasing names and keeping the last value of each."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    parts = (line.partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in parts}


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Verify a base32 or hex digest. Return True if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in _DIGESTS:
        return True
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))
