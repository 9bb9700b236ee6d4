"""Serialize and parse WARC 1.1 records, following "Zstandard Compression for WARC Files 1.0".

A file starts with a skippable frame containing a dictionary. Each record is compressed in its own frame,
which allows random access by offset. The dictionary compensates for the lost compression context.
"""

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO

import zstandard

# The magic numbers of the dictionary's skippable frame and of an ordinary Zstandard frame.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

_MAX_DICTIONARY_BYTES = 110 * 1024
_MIN_DICTIONARY_BYTES = 1024
_MIN_SAMPLES = 16
_READ_CHUNK_BYTES = 2**14
_DOUBLE_CRLF = b"\r\n\r\n"


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode(),
            _DOUBLE_CRLF,
            block,
            _DOUBLE_CRLF,
        ]
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = header.decode(errors="replace").split("\r\n")[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def train_dictionary(records: list[bytes], level: int) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary. The trainer rejects too few samples, so records are repeated if needed."""
    size = min(
        max(sum(map(len, records)) // 16, _MIN_DICTIONARY_BYTES), _MAX_DICTIONARY_BYTES
    )
    samples = records * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level)


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def read_records(file: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield the offset, fields and block of each record. A corrupt or truncated file raises an error."""
    for offset, content in _iter_frames(file):
        header, separator, body = content.partition(_DOUBLE_CRLF)
        fields = parse_fields(header)
        length = int(fields.get("content-length", -1))
        if not (
            header.startswith(b"WARC/")
            and separator
            and length >= 0
            and body[length:] == _DOUBLE_CRLF
        ):
            raise ValueError(
                f"The frame at offset {offset} is not one whole WARC record."
            )
        yield offset, fields, body[:length]


def _iter_frames(file: BinaryIO) -> Iterator[tuple[int, bytes]]:
    decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(file))
    buffer = b""
    while buffer := buffer or file.read(_READ_CHUNK_BYTES):
        offset = file.tell() - len(buffer)
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (chunk := file.read(_READ_CHUNK_BYTES)):
                raise ValueError(
                    f"The archive ends inside the frame at offset {offset}."
                )
            parts.append(frame.decompress(chunk))
        buffer = frame.unused_data
        if any(parts):
            yield offset, b"".join(parts)


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    header = file.read(8)
    magic, size = struct.unpack("<II", header.ljust(8))
    if magic != DICTIONARY_MAGIC:
        file.seek(-len(header), io.SEEK_CUR)
        return None
    dict_data = file.read(size)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(dict_data)
        if dict_data.startswith(_FRAME_MAGIC)
        else dict_data
    )
