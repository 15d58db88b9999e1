"""Encode and decode WARC 1.1 records in the Zstandard container format specified by the IIPC.

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each
record follows in its own frame, which allows random access by offset. Other skippable frames are
extensions and are ignored by readers.
"""

import base64
import hashlib
import os
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 2**30

# Magic numbers for data frames, the first of the 16 skippable frame types, and dictionary frames.
_DATA_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_RLE_BLOCK_TYPE = 1
_MAX_FRAME_HEADER_BYTES = 18
_DICTIONARY_BYTES = 2**15
_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_FIELD_NAME = re.compile(r"[-!#$%&'*+.^_`|~0-9A-Za-z]+")
# Headers required on every record, with the patterns their values must match.
_MANDATORY_HEADERS = {
    "warc-record-id": re.compile(r"<[^<>\s]+>"),
    "warc-type": _FIELD_NAME,
    "warc-date": re.compile(r"[0-9]{4}(-[0-9]{2}){0,2}(T[0-9:.]+Z)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
# Additional headers required for specific record types.
_MANDATORY_HEADERS_BY_TYPE = {
    "response": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "request": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
    "conversion": ["warc-target-uri"],
    "continuation": [
        "warc-target-uri",
        "warc-segment-origin-id",
        "warc-segment-number",
    ],
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A frame's offset and length in its archive, with either the parsed record or an error."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    """Keyed by lowercase name. Values of repeated headers are joined with commas."""
    http_head: bytes | None = None
    payload: bytes | None = None
    error: str | None = None


class FrameRange(NamedTuple):
    """A byte range of complete frames, with the offset of the dictionary active at its start."""

    start: int
    stop: int
    dictionary_at: int | None = None


class FileBytes:
    """A bytes-like view of a seekable file that reads only the requested slices into memory."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, os.SEEK_END)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        self._file.seek(part.start)
        return self._file.read(part.stop - part.start)


Archive = bytes | memoryview | FileBytes


def split_frames(archive: Archive, split_bytes: int) -> Iterator[FrameRange]:
    """Yield independently decodable ranges of about ``split_bytes``, reading only headers."""
    split = FrameRange(0, len(archive))
    offset = 0
    dictionary_offset = None
    while split.start + split_bytes < len(archive) and offset < len(archive):
        if offset - split.start >= split_bytes:
            yield split._replace(stop=offset)
            split = FrameRange(offset, len(archive), dictionary_offset)
        try:
            magic, length = _scan_frame(archive, offset)
        except (ArchiveError, zstandard.ZstdError):
            # Leave the corrupt data in the last split so that its reader reports the error.
            break
        dictionary_offset = offset if magic == _DICTIONARY_MAGIC else dictionary_offset
        offset += length
    yield split


def read_records(
    archive: Archive,
    max_record_bytes: int = MAX_RECORD_BYTES,
    frames: FrameRange | None = None,
) -> Iterator[Record]:
    """Decode the records in ``frames``, or in the whole archive by default.

    An invalid record yields an error and decoding continues. Corrupt framing yields a single error
    for the rest of the range.
    """
    offset, stop, dictionary_offset = frames or FrameRange(0, len(archive))
    decoder = None
    while offset < stop:
        try:
            magic, length = _scan_frame(archive, offset)
            if magic == _DICTIONARY_MAGIC:
                dictionary_offset, decoder = offset, None
            decoder = decoder or _create_decoder(
                archive, dictionary_offset, max_record_bytes
            )
        except (ArchiveError, zstandard.ZstdError) as error:
            yield Record(offset, stop - offset, error=str(error))
            return
        if magic == _DATA_MAGIC:
            frame = archive[offset : offset + length]
            try:
                yield Record(
                    offset,
                    length,
                    *_parse_record(_decompress_frame(frame, decoder, max_record_bytes)),
                )
            except (ArchiveError, zstandard.ZstdError) as error:
                yield Record(offset, length, error=str(error))
        offset += length


def format_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to ``None`` and adding ``Content-Length``."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    head = "\r\n".join([_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), _BLANK_LINE, block, _BLANK_LINE])


def train_encoder(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary and return the archive's leading frame and a matching compressor.

    If there are too few samples, the frame is empty and the compressor uses no dictionary.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = struct.pack("<II", _DICTIONARY_MAGIC, len(content)) + content
    return frame, zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def skippable_frame_header(size: int) -> bytes:
    """Return a frame header that makes readers skip the next ``size`` bytes."""
    return struct.pack("<II", _SKIPPABLE_MAGIC, size)


def _scan_frame(data: Archive, offset: int) -> tuple[int, int]:
    """Return the magic number and length of the frame at ``offset``, reading only headers."""
    magic = _read_uint_le(data, offset, 4)
    if magic & ~0xF == _SKIPPABLE_MAGIC:
        length = 8 + _read_uint_le(data, offset + 4, 4)
    elif magic == _DATA_MAGIC:
        frame_header = data[offset : offset + _MAX_FRAME_HEADER_BYTES]
        length = zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last:
            block_header = _read_uint_le(data, offset + length, 3)
            is_last = block_header & 1
            block_type = block_header >> 1 & 3
            block_size = block_header >> 3
            length += 3 + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
        length += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise ArchiveError("no Zstandard frame starts here")
    if offset + length > len(data):
        raise ArchiveError("the archive ends inside a frame")
    return magic, length


def _read_uint_le(data: Archive, offset: int, size: int) -> int:
    if offset + size > len(data):
        raise ArchiveError("the archive ends inside a frame")
    return int.from_bytes(data[offset : offset + size], "little")


def _create_decoder(
    data: Archive, offset: int | None, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decompressor, loading the dictionary frame at ``offset`` if one is given."""
    if offset is None:
        return zstandard.ZstdDecompressor()
    dictionary = data[offset + 8 : offset + _scan_frame(data, offset)[1]]
    if _read_uint_le(dictionary, 0, 4) == _DATA_MAGIC:
        dictionary = _decompress_frame(
            dictionary, zstandard.ZstdDecompressor(), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(dictionary)))


def _decompress_frame(
    frame: bytes, decoder: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if 0 <= zstandard.frame_content_size(frame) <= max_bytes:
        return decoder.decompress(frame)
    content = bytearray()
    for chunk in decoder.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise ArchiveError(f"the frame holds more than {max_bytes} bytes")
    return bytes(content)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    head, _, rest = record.partition(_BLANK_LINE)
    headers = _parse_headers(head.decode(errors="replace"))
    length = int(headers["content-length"])
    block = rest[:length]
    if rest[length:] != _BLANK_LINE:
        raise ArchiveError(
            f"the frame does not end after the Content-Length of {length}"
        )
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), block):
        raise ArchiveError("the block does not match its WARC-Block-Digest")
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return headers, None, block
    http_head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return headers, http_head, b"".join(payload)


def _parse_headers(head: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head).split("\r\n")
    if version not in _VERSIONS:
        raise ArchiveError("the record does not start with a known WARC version")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not _FIELD_NAME.fullmatch(name):
            raise ArchiveError(f"malformed header line {line[:80]!r}")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name, pattern in _MANDATORY_HEADERS.items():
        if not pattern.fullmatch(headers.get(name, "")):
            raise ArchiveError(f"the {name} header is missing or malformed")
    for name in _MANDATORY_HEADERS_BY_TYPE.get(headers["warc-type"].lower(), []):
        if not headers.get(name):
            raise ArchiveError(
                f"a {headers['warc-type']} record needs the {name} header"
            )
    return headers


def _is_digest_mismatch(labelled_digest: str, content: bytes) -> bool:
    """Return whether an ``algorithm:value`` digest, in Base32 or hex, does not match ``content``.

    Unknown algorithms are never reported as a mismatch.
    """
    label, _, expected = labelled_digest.lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return expected.rstrip("=") not in encoded_digests
