"""WARC serialization and parsing, following the IIPC's "Zstandard Compression for WARC Files".

An archive may start with a skippable frame containing an optionally compressed dictionary. Each
subsequent frame holds one record, which allows random access by offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

# Magic numbers for the dictionary frame, skippable frames in general, and the dictionary itself.
_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"

_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 64 << 10
_SAMPLE_BYTES = 1 << 20
_LARGEST_DICTIONARY = 16 << 20
_READ_BYTES = 16 << 10


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


@dataclass(frozen=True)
class Record:
    """A parsed WARC record with lowercase header names. ``http_headers`` is empty for non-HTTP blocks."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def compute_digest(data: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def format_header_block(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a header block, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    return (
        format_header_block("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def compress_archive(records: Sequence[bytes]) -> Iterator[bytes]:
    """Yield an archive's compressed frames, omitting the dictionary if there are too few records to train one."""
    stride = sum(map(len, records)) // _SAMPLE_BYTES + 1
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(records[::stride]), k=256, d=8
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        yield struct.pack(
            "<II", _DICTIONARY_FRAME, len(compressed_dict)
        ) + compressed_dict
    yield from map(
        zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress,
        records,
    )


def _parse_header_block(header_block: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the first line, the fields, and whether all field lines are valid. Repeated fields are comma-joined."""
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_block.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields, all(":" in line for line in lines)


def _check_digest(header_name: str, headers: Mapping[str, str], data: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise CorruptArchiveError(f"{header_name} does not match")


def parse_record(content: bytes) -> Record:
    """Parse the record in a frame, validating its version, required headers, length, terminator and digests."""
    header_block, _, rest = content.partition(_BLANK_LINE)
    version, headers, is_well_formed = _parse_header_block(header_block)
    if version not in ("WARC/1.0", "WARC/1.1") or not is_well_formed:
        raise CorruptArchiveError("not a WARC header")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"no {missing[0]}")
    if not re.fullmatch(
        r"\d{4}(-\d\d){0,2}(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?", headers["warc-date"]
    ):
        raise CorruptArchiveError("warc-date is not a time in UTC")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise CorruptArchiveError("content-length does not match the frame")
    _check_digest("warc-block-digest", headers, block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, payload = block.partition(_BLANK_LINE)
        _, http_headers, _ = _parse_header_block(http_header_block)
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        ("warc-truncated", "warc-segment-number")
    ):
        _check_digest("warc-payload-digest", headers, payload)
    return Record(headers, http_headers, payload)


class FrameReader:
    """Streams decompressed frames one at a time. ``offset`` is the byte offset of the current frame."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._pending = b""
        self._taken = 0
        self._decompressor = zstandard.ZstdDecompressor()
        self.offset = 0

    def __iter__(self) -> Iterator[bytes]:
        try:
            while magic := self._take(4):
                self.offset = self._taken - len(magic)
                if (
                    frame_type := int.from_bytes(magic, "little")
                ) not in _SKIPPABLE_FRAMES:
                    yield self._decompress(magic)
                elif frame_type == _DICTIONARY_FRAME:
                    self._load_dictionary(self._skippable())
                else:
                    self._skippable()
        except zstandard.ZstdError as error:
            raise CorruptArchiveError(str(error)) from error

    def _take(self, size: int) -> bytes:
        if len(self._pending) < size:
            self._pending += self._stream.read(size - len(self._pending))
        data, self._pending = self._pending[:size], self._pending[size:]
        self._taken += len(data)
        return data

    def _skippable(self) -> bytes:
        size = int.from_bytes(size_field := self._take(4), "little")
        if (
            len(size_field) < 4
            or size > _LARGEST_DICTIONARY
            or len(content := self._take(size)) < size
        ):
            raise CorruptArchiveError("a skippable frame is cut short or too large")
        return content

    def _load_dictionary(self, content: bytes) -> None:
        if content.startswith(zstandard.FRAME_HEADER):
            content = (
                zstandard.ZstdDecompressor()
                .stream_reader(content)
                .read(_LARGEST_DICTIONARY + 1)
            )
        if (
            not content.startswith(_DICTIONARY_MAGIC)
            or len(content) > _LARGEST_DICTIONARY
        ):
            raise CorruptArchiveError("the dictionary frame holds no usable dictionary")
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(content)
        )

    def _decompress(self, magic: bytes) -> bytes:
        decoder = self._decompressor.decompressobj()
        chunks = [decoder.decompress(magic)]
        while not decoder.eof:
            if not (data := self._take(_READ_BYTES)):
                raise CorruptArchiveError("the archive ends inside a frame")
            chunks.append(decoder.decompress(data))
        self._pending = decoder.unused_data + self._pending
        self._taken -= len(decoder.unused_data)
        return b"".join(chunks)
