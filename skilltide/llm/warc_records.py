"""Serialize and parse WARC records (ISO 28500), uncompressed or as one gzip member each."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER = re.compile(_MAGIC.pattern + rb"((?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*+)\r\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t]*\r$")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_INTEGER = re.compile(r"-?[0-9]{1,19}")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 16 * 1024


def serialize_record(page: dict, date: str, compress: bool) -> bytes:
    """Serialize a page as a response record, or as a revisit if it ``refers_to`` another page.

    Three fields extend the standard: the page id, the referenced page id and the full payload size.
    """
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block = (header % len(payload)).encode() + (b"" if is_revisit else payload)
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = _target_uri(page["url"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], uri, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Payload-Length": len(payload),
    }
    if is_revisit:
        original_uri = _target_uri(page["refers_to_url"])
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"], original_uri, digest, date),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": page["refers_to"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def parse(record: bytes) -> dict | None:
    """Parse a complete, uncompressed record into column values; return None if it is malformed."""
    header = _HEADER.match(record)
    size = _record_size(record, 0)
    if size != len(record) or not record.endswith(_BLANK_LINE):
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n"))
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    payload = record[header.end() : -len(_BLANK_LINE)]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    length = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if fields.get("warc-type") == "revisit":
        payload = None
        length = _parse_integer(fields.get("warc-payload-length"))
        digest_match = re.fullmatch(
            r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
        )
        digest = digest_match and base64.b32decode(digest_match[1]).hex()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_integer(fields.get("warc-page-id")),
        "refers_to": _parse_integer(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }


class ByteRange:
    """Buffer an archive from ``start`` to ``stop``, reading further when a record requires it."""

    def __init__(
        self, archive: pa.NativeFile, start: int, stop: int, is_compressed: bool
    ):
        self._archive = archive
        self._is_compressed = is_compressed
        self._start, self._stop = start, stop
        self._data = bytearray()
        self._read_more(stop - start + _READ_BYTES)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset of each possible record start, along with its successor's offset."""
        magic = _GZIP_MAGIC if self._is_compressed else _MAGIC
        length = self._stop - self._start
        starts = [
            match.start()
            for match in magic.finditer(self._data)
            if match.start() < length
        ]
        for pos in starts:
            size = (
                self._inflate(pos)[1] if self._is_compressed else self._plain_size(pos)
            )
            if size and self._start + pos + size <= self._archive.size():
                yield self._start + pos, self._start + pos + size

    def record_at(self, offset: int) -> tuple[bytes, int]:
        """Return the uncompressed candidate record at ``offset`` and its successor's offset."""
        pos = offset - self._start
        if self._is_compressed:
            record, size = self._inflate(pos)
            return record, offset + size
        size = self._plain_size(pos)
        return bytes(self._data[pos : pos + size]), offset + size

    def _read_more(self, size: int) -> bool:
        offset = self._start + len(self._data)
        size = min(size, self._archive.size() - offset)
        if size > 0:
            self._data += self._archive.read_at(size, offset)
        return size > 0

    def _plain_size(self, pos: int) -> int | None:
        while self._data.rfind(_BLANK_LINE, pos) < 0 and self._read_more(
            len(self._data) - pos
        ):
            pass
        return _record_size(self._data, pos)

    def _inflate(self, pos: int) -> tuple[bytes, int | None]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        end = pos
        while not decompressor.eof:
            if end == len(self._data) and not self._read_more(end - pos + _READ_BYTES):
                return b"", None
            chunk = self._data[end : end + _READ_BYTES]
            end += len(chunk)
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error:
                return b"", None
        return b"".join(parts), end - len(decompressor.unused_data) - pos


def _record_size(data: bytes, pos: int) -> int | None:
    header = _HEADER.match(data, pos)
    length_match = header and _CONTENT_LENGTH.search(header[1])
    return length_match and header.end() - pos + int(length_match[1]) + len(_BLANK_LINE)


def _target_uri(url: str | None) -> str:
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _parse_integer(text: str | None) -> int | None:
    is_int64 = text and _INTEGER.fullmatch(text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_int64 else None
