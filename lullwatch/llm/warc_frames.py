"""Binary format of Zstandard WARC files: a dictionary in a leading skippable frame, then one frame per record.

The layout follows "Zstandard Compression for WARC Files 1.0" and WARC 1.1 (ISO 28500).
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for the skippable dictionary frame, the first of the 16 skippable frame types, and data frames.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_FRAME_MAGIC = 0x184D2A50
DATA_FRAME_MAGIC = 0xFD2FB528

# Headers required on every record, and the record types that also require a target URI.
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TARGET_URI_RECORD_TYPES = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_RUN_LENGTH_BLOCK = 1
_MAX_DICTIONARY_BYTES = 16 << 20


class WarcFormatError(ValueError):
    """Raised when the input does not conform to the Zstandard WARC format."""


class Record(NamedTuple):
    """The record at byte ``offset``, with ``headers`` keyed by lowercase name and a ``block`` or an ``error``."""

    offset: int
    headers: dict[str, str]
    block: bytes | None = None
    error: str | None = None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """A whole record, uncompressed. ``Content-Length`` is added to the headers."""
    lines = [
        _VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def skippable_header(magic: int, size: int) -> bytes:
    """Return the header for a skippable frame with ``size`` bytes of content."""
    return struct.pack("<II", magic, size)


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield the records of a file, keeping only one in memory at a time.

    A corrupt or oversized record is yielded with an ``error`` and reading continues. If the next frame
    cannot be located or the dictionary is corrupt, a final error record is yielded and reading stops.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            frame_type = int.from_bytes(magic, "little")
            if frame_type == DATA_FRAME_MAGIC:
                yield _decode_record(
                    decompressor,
                    offset,
                    _read_rest_of_frame(stream, magic),
                    max_record_bytes,
                )
            elif frame_type & ~0xF == SKIPPABLE_FRAME_MAGIC:
                content = _read_exact(
                    stream,
                    int.from_bytes(_read_exact(stream, 4), "little"),
                    _MAX_DICTIONARY_BYTES,
                )
                if frame_type == DICTIONARY_FRAME_MAGIC:
                    decompressor = _create_decompressor(content)
            else:
                raise WarcFormatError("no frame starts here")
            offset = stream.tell()
    except (WarcFormatError, zstandard.ZstdError) as exc:
        yield Record(offset, {}, error=str(exc))


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == DATA_FRAME_MAGIC:
        dictionary = _decompress(
            zstandard.ZstdDecompressor(), dictionary, _MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _read_rest_of_frame(stream: BinaryIO, magic: bytes) -> bytes:
    """Read a full frame using its block sizes, which locate the end even if the block contents are corrupt."""
    frame = bytearray(magic + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(bytes(frame)) - len(frame))
    checksum_bytes = 4 * zstandard.get_frame_parameters(bytes(frame)).has_checksum
    is_last_block = False
    while not is_last_block:
        header = _read_exact(stream, 3)
        header_bits = int.from_bytes(header, "little")
        is_last_block = header_bits & 1
        block_type = header_bits >> 1 & 3
        block_size = header_bits >> 3
        frame += header + _read_exact(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else block_size
        )
    return bytes(frame + _read_exact(stream, checksum_bytes))


def _read_exact(
    stream: BinaryIO, size: int, max_bytes: int = zstandard.BLOCKSIZE_MAX
) -> bytes:
    if size > max_bytes:
        raise WarcFormatError(f"a frame claims {size} bytes in one piece")
    data = stream.read(size)
    if len(data) < size:
        raise WarcFormatError("the file ends inside a frame")
    return data


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise WarcFormatError(f"a frame holds more than {max_bytes} bytes")
    return bytes(content)


def _decode_record(
    decompressor: zstandard.ZstdDecompressor, offset: int, frame: bytes, max_bytes: int
) -> Record:
    headers = {}
    try:
        raw_headers, separator, body = _decompress(
            decompressor, frame, max_bytes
        ).partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
        ).split("\r\n")
        if not separator or version not in _VERSIONS:
            raise WarcFormatError("the frame does not start with a WARC header")
        for field in map(_HEADER_FIELD_PATTERN.fullmatch, lines):
            if not field:
                raise WarcFormatError("a header line is not a named field")
            headers.setdefault(field[1].lower(), field[2].strip(" \t"))
        required = _REQUIRED_HEADERS + ("warc-target-uri",) * (
            headers.get("warc-type") in _TARGET_URI_RECORD_TYPES
        )
        if missing := [name for name in required if not headers.get(name)]:
            raise WarcFormatError(f"the header lacks {', '.join(missing)}")
        length = headers["content-length"]
        if not body.endswith(_BLANK_LINE) or length.lstrip("0") != str(
            len(body) - len(_BLANK_LINE)
        ).lstrip("0"):
            raise WarcFormatError("the frame does not end where Content-Length says")
    except (WarcFormatError, zstandard.ZstdError) as exc:
        return Record(offset, headers, error=str(exc))
    return Record(offset, headers, body[: -len(_BLANK_LINE)])
