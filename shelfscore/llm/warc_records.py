"""Low-level WARC 1.1 (ISO 28500) support: serialize single records and read a file's records sequentially."""

import base64
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
# Chunk size for decompressing gzip members, and also the maximum size of a record's headers.
_CHUNK_BYTES = 1 << 20
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


@dataclass(frozen=True)
class Record:
    """A WARC record read from the gzip member at byte ``offset``. Header names are lowercased.

    ``status`` is ``ok`` or the first error found: ``bad_gzip`` (corrupt or truncated), ``bad_header``,
    ``bad_length``, ``bad_block_digest`` or ``bad_payload_digest``.
    """

    offset: int
    status: str
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def gzip_member(content: bytes) -> bytes:
    """Compress ``content`` into a single gzip member."""
    return zlib.compress(content, wbits=_GZIP_WBITS)


def labelled_sha1(content: bytes) -> str:
    """Return the SHA-1 digest in the WARC header format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize an uncompressed record, adding the block's length and digest to the headers."""
    fields = headers | {
        "WARC-Block-Digest": labelled_sha1(block),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield records from a seekable file, holding at most one in memory.

    Each corrupt byte range yields one ``bad_gzip`` record, and reading resumes at the next valid gzip member.
    """
    buffer, in_corrupt_range = b"", False
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        try:
            content, buffer = _inflate_member(buffer, file)
        except (zlib.error, EOFError):
            if not in_corrupt_range:
                yield Record(offset, "bad_gzip")
            buffer, in_corrupt_range = _seek_next_gzip_magic(file, offset + 1), True
        else:
            in_corrupt_range = False
            if content:
                yield _parse_record(offset, content)


def _inflate_member(compressed: bytes, file: BinaryIO) -> tuple[bytes, bytes]:
    """Decompress the gzip member that starts in ``compressed`` and continues in ``file``.

    Return its content and any bytes read past its end. Data more than one chunk beyond the record's declared end
    is validated but discarded, so a small malformed member cannot exhaust memory.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content, declared_end = bytearray(), None
    while not decompressor.eof:
        compressed = compressed or file.read(_READ_BYTES)
        chunk = decompressor.decompress(compressed, _CHUNK_BYTES)
        if not (compressed or chunk or decompressor.eof):
            raise EOFError
        compressed = decompressor.unconsumed_tail
        if declared_end is None and len(content) >= _CHUNK_BYTES:
            frame = _parse_frame(content)
            declared_end = frame.end + len(_BLANK_LINE) if frame else 0
        if declared_end is None or len(content) <= declared_end:
            content += chunk
    return bytes(content), decompressor.unused_data


def _seek_next_gzip_magic(file: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` for the gzip magic number and return the buffer starting there, or empty bytes at EOF."""
    file.seek(offset)
    window = b""
    while chunk := file.read(_READ_BYTES):
        window = window[-len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""


class _Frame(NamedTuple):
    """A record's headers and the declared start and end offsets of its content block."""

    headers: dict[str, str]
    start: int
    end: int


def _parse_frame(content: bytes | bytearray) -> _Frame | None:
    """Parse the headers and block offsets, or return None if ``content`` does not start with a valid WARC header."""
    header_bytes, blank_line, _ = content[:_CHUNK_BYTES].partition(_BLANK_LINE)
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = headers.get("content-length", "")
    if not (
        blank_line
        and version.startswith("WARC/")
        and length.isdecimal()
        and len(length) < 20
    ):
        return None
    start = len(header_bytes) + len(blank_line)
    return _Frame(headers, start, start + int(length))


def _parse_record(offset: int, content: bytes) -> Record:
    if not (frame := _parse_frame(content)):
        return Record(offset, "bad_header")
    headers = frame.headers
    block = content[frame.start : frame.end]
    if content[frame.end :] != _BLANK_LINE:
        return Record(offset, "bad_length", headers)

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if not _verify_digest(block, headers.get("warc-block-digest", "")):
        return Record(offset, "bad_block_digest", headers, payload)
    # Skip revisit records: their payload digest describes the record they refer to.
    if headers.get("warc-type") != "revisit" and not _verify_digest(
        payload, headers.get("warc-payload-digest", "")
    ):
        return Record(offset, "bad_payload_digest", headers, payload)
    return Record(offset, "ok", headers, payload)


def _verify_digest(content: bytes, digest_header: str) -> bool:
    """Check ``content`` against a base32 or hex digest. Missing digests and unknown algorithms pass unchecked."""
    label, _, expected = digest_header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
