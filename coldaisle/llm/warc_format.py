"""Low-level encoding and decoding of Zstandard-compressed WARC 1.1 archives.

An archive may start with a skippable frame containing a raw or compressed dictionary.
Each record is then stored in its own frame. Other skippable frames may appear between records.
"""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers from the Zstandard format (RFC 8878) and its use in WARC files.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
EMPTY_SKIPPABLE_FRAME = struct.pack("<II", SKIPPABLE_MAGICS[0], 0)

DICTIONARY_BYTES = 64 << 10
DICTIONARY_SAMPLE_BYTES = 2 << 20
MAX_DICTIONARY_BYTES = 32 << 20

# Headers the WARC standard requires for all records and for specific record types.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_HEADER_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_BLANK_LINE = b"\r\n\r\n"


class ArchiveError(ValueError):
    """Raised when archive data is malformed or exceeds a size limit."""


@dataclass(frozen=True)
class Record:
    """A parsed record and its byte offset in the archive, or the read error at that offset."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_head: bytes | None = None
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting ``None`` headers and percent-encoding header control characters."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (
        re.sub(r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    return (
        "\r\n".join([_SUPPORTED_VERSIONS[-1], *escaped]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def compress_archive(records: Iterable[bytes], level: int = 3) -> Iterator[bytes]:
    """Yield the frames of one archive, compressed with a dictionary trained on its first records.

    If there is too little data to train on, the optional dictionary frame is omitted.
    """
    records = iter(records)
    buffered = []
    buffered_bytes = 0
    while buffered_bytes < DICTIONARY_SAMPLE_BYTES and (record := next(records, None)):
        buffered.append(record)
        buffered_bytes += len(record)
    try:
        samples = [record[:DICTIONARY_BYTES] for record in buffered]
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        yield struct.pack(
            "<II", DICTIONARY_FRAME_MAGIC, len(compressed_dict)
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(buffered, records))


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream an archive's records, holding only one in memory at a time.

    A corrupt record yields a ``Record`` with ``error`` set and does not affect other records.
    If frame boundaries can no longer be determined, reading stops after that error record.
    """
    decompressor = zstandard.ZstdDecompressor()
    while magic_bytes := stream.read(4):
        offset = stream.tell() - len(magic_bytes)
        magic = int.from_bytes(magic_bytes, "little")
        try:
            if magic in SKIPPABLE_MAGICS:
                size = int.from_bytes(_read_exact(stream, 4), "little")
                if magic != DICTIONARY_FRAME_MAGIC:
                    _skip_bytes(stream, size)
                elif size > MAX_DICTIONARY_BYTES:
                    raise ArchiveError("oversized dictionary")
                else:
                    decompressor = _build_decompressor(_read_exact(stream, size))
                continue
            if magic != FRAME_MAGIC:
                raise ArchiveError("not a Zstandard frame")
            frame = _concat_with_limit(
                _iter_frame_chunks(stream, magic_bytes), max_record_bytes
            )
        except (ArchiveError, zstandard.ZstdError) as exc:
            yield Record(offset, error=f"unreadable from here on: {exc}")
            return
        try:
            yield _parse_record(
                offset, _decompress(decompressor, frame, max_record_bytes)
            )
        except (ArchiveError, zstandard.ZstdError) as exc:
            yield Record(offset, error=str(exc))


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ArchiveError("truncated frame")
    return data


def _skip_bytes(stream: BinaryIO, size: int) -> None:
    for skipped in range(0, size, io.DEFAULT_BUFFER_SIZE):
        _read_exact(stream, min(size - skipped, io.DEFAULT_BUFFER_SIZE))


def _iter_frame_chunks(stream: BinaryIO, magic_bytes: bytes) -> Iterator[bytes]:
    """Yield a frame's raw chunks, using block headers to find its end without decompressing."""
    header = magic_bytes + _read_exact(stream, 1)
    header += _read_exact(stream, zstandard.frame_header_size(header) - len(header))
    yield header
    is_last_block = False
    while not is_last_block:
        block_header = _read_exact(stream, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last_block = header_bits & 1
        is_rle_block = (header_bits >> 1) & 3 == 1
        yield block_header + _read_exact(
            stream, 1 if is_rle_block else header_bits >> 3
        )
    yield _read_exact(stream, 4 * zstandard.get_frame_parameters(header).has_checksum)


def _concat_with_limit(chunks: Iterator[bytes], limit: int) -> bytearray:
    """Consume all chunks, but stop buffering them once ``limit`` is exceeded."""
    frame = bytearray()
    for chunk in chunks:
        if len(frame) <= limit:
            frame += chunk
    return frame


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    if max(len(frame), zstandard.frame_content_size(frame)) > limit:
        raise ArchiveError(f"frame of more than {limit} bytes")
    return decompressor.decompress(frame, max_output_size=limit)


def _build_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dict_bytes[:4], "little") == FRAME_MAGIC:
        dict_bytes = _decompress(
            zstandard.ZstdDecompressor(), dict_bytes, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def _parse_record(offset: int, data: bytes) -> Record:
    header_bytes, _, body = data.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = int(headers["content-length"])
    if body[length:] != _BLANK_LINE:
        raise ArchiveError("Content-Length does not match the frame")
    block = payload = body[:length]
    http_head = None
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] == "revisit":
        return Record(offset, headers, http_head)
    _check_digest(headers, "warc-payload-digest", payload)
    return Record(
        offset, headers, http_head, payload, base32(hashlib.sha1(payload).digest())
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse and validate WARC headers into a dict keyed by lowercase name.

    Only ``WARC-Concurrent-To`` may repeat; its values are joined with commas.
    """
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise ArchiveError("no WARC version line")
    headers = {}
    for line in lines:
        if not (match := _HEADER_PATTERN.fullmatch(line)):
            raise ArchiveError("malformed header line")
        name = match[1].lower()
        value = match[2].strip(" \t")
        if name in headers and name != "warc-concurrent-to":
            raise ArchiveError(f"repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in _REQUIRED_HEADERS + _REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if name not in headers:
            raise ArchiveError(f"missing header {name}")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise ArchiveError("malformed content-length")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise ArchiveError("malformed warc-date") from None
    return headers


def _check_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm.lower(), data).digest()
        if expected.upper().rstrip("=") not in (
            base32(digest).rstrip("="),
            digest.hex().upper(),
        ):
            raise ArchiveError(f"{header_name} does not match")
