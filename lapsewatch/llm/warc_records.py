"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 14
COMPRESSION_LEVEL = 4

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
# Large enough to cover a gzip member's header, its first Huffman tables and a few bytes of content.
_PROBE_BYTES = 1 << 12
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A WARC record and its byte offset in the file. Field names are lowercase; ``problem`` holds any error."""

    offset: int
    fields: dict[str, str]
    payload: bytes | None
    problem: str | None


def sha1_base32(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest of ``data``."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and gzip one record, adding its content length and block digest and omitting ``None`` fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        COMPRESSION_LEVEL,
        _GZIP,
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decompress and parse each gzip member, keeping one record in memory at a time.

    Oversized records are reported without being fully buffered. Corrupt gzip members are also reported, and reading
    resumes at the next member with a WARC prefix. The stream only needs to be seekable for this recovery.
    """
    pending, position = b"", 0
    while pending := pending or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        offset = position
        chunks = []
        record_bytes = 0
        with suppress(zlib.error):
            while not decompressor.eof and (
                pending := pending or stream.read(READ_BYTES)
            ):
                chunk = decompressor.decompress(pending)
                position += len(pending) - len(decompressor.unused_data)
                pending, record_bytes = decompressor.unused_data, record_bytes + len(
                    chunk
                )
                if record_bytes <= max_record_bytes:
                    chunks.append(chunk)
        if not decompressor.eof:
            yield Record(
                offset,
                {},
                None,
                "damaged gzip member" if pending else "truncated gzip member",
            )
            pending = b""
            position = stream.seek(_find_next_record(stream, offset + 1))
        elif record_bytes > max_record_bytes:
            yield Record(offset, {}, None, "too long")
        else:
            yield _parse_record(offset, b"".join(chunks))


def _find_next_record(stream: BinaryIO, position: int) -> int:
    """Return the offset of the first gzip member with a WARC prefix at or after ``position``, or the EOF offset."""
    while True:
        stream.seek(position)
        window = stream.read(READ_BYTES + _PROBE_BYTES)
        for match in _GZIP_MAGIC.finditer(window):
            probe = window[match.start() : match.start() + _PROBE_BYTES]
            with suppress(zlib.error):
                if (
                    zlib.decompressobj(_GZIP).decompress(probe, len(b"WARC/"))
                    == b"WARC/"
                ):
                    return position + match.start()
        if len(window) <= READ_BYTES:
            return position + len(window)
        position += READ_BYTES


def _parse_record(offset: int, raw_record: bytes) -> Record:
    header, _, body = raw_record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if not version.startswith("WARC/"):
        return Record(offset, {}, None, "not a WARC record")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = fields.get("content-length", "")
    if (
        not re.fullmatch("[0-9]{1,18}", content_length)
        or body[int(content_length) :] != _BLANK_LINE
    ):
        return Record(offset, fields, None, "wrong content length")

    block = body[: int(content_length)]
    if not _matches_digest(block, fields.get("warc-block-digest")):
        return Record(offset, fields, None, "wrong block digest")
    if fields.get("warc-type") == "revisit":
        return Record(offset, fields, None, None)
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _matches_digest(payload, fields.get("warc-payload-digest")):
        return Record(offset, fields, None, "wrong payload digest")
    return Record(offset, fields, payload, None)


def _matches_digest(data: bytes, declared_digest: str | None) -> bool:
    """Check ``data`` against a base32 or hex digest. A missing digest passes; an unsupported algorithm fails."""
    if declared_digest is None:
        return True
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
