"""Zstandard container format: a dictionary in a skippable frame, then one frame per record."""

import struct
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a data frame and for the skippable frame that holds the dictionary. Other
# skippable frames differ from the latter only in the lowest four bits.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
_READ_BYTES = 1 << 20
_DICTIONARY_BYTES = 1 << 16


class Frame(NamedTuple):
    """A frame's position in its file, with either its decompressed content or an error message."""

    offset: int
    length: int
    content: bytes | None
    error: str | None = None


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on sample records, or return None if there are too few."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def write_frames(
    stream: BinaryIO,
    records: Iterable[bytes],
    dictionary: zstandard.ZstdCompressionDict | None,
) -> int:
    """Write an archive and return the number of records written."""
    if dictionary is not None:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        stream.write(struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return sum(stream.write(compressor.compress(record)) > 0 for record in records)


def read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Decode an archive, holding one frame in memory at a time.

    After a corrupt frame or one larger than ``max_bytes``, resume at the next frame magic number.
    """
    source = _PeekableStream(stream, max_bytes)
    decompressor = zstandard.ZstdDecompressor()
    while header := source.peek(0, _SKIPPABLE_HEADER_BYTES):
        offset = source.offset
        magic, skippable_size = struct.unpack(
            "<II", header.ljust(_SKIPPABLE_HEADER_BYTES, b"\0")
        )
        try:
            if magic >> 4 == DICTIONARY_MAGIC >> 4:
                content = source.exactly(_SKIPPABLE_HEADER_BYTES, skippable_size)
                if offset == 0 and magic == DICTIONARY_MAGIC:
                    decompressor = _load_dictionary(content, max_bytes)
                source.advance(_SKIPPABLE_HEADER_BYTES + skippable_size)
            else:
                frame = source.exactly(0, _frame_length(source))
                yield Frame(
                    offset,
                    len(frame),
                    _decompress_frame(decompressor, frame, max_bytes),
                )
                source.advance(len(frame))
        except zstandard.ZstdError as error:
            source.skip_to(FRAME_MAGIC)
            yield Frame(offset, source.offset - offset, None, str(error))


class _PeekableStream:
    """A buffered stream that supports peeking at bytes without consuming them."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream = stream
        self._max_bytes = max_bytes
        self._buffer = bytearray()
        self.offset = 0

    def peek(self, start: int, count: int) -> bytes:
        while len(self._buffer) < start + count and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._buffer += chunk
        return bytes(self._buffer[start : start + count])

    def exactly(self, start: int, count: int) -> bytes:
        if start + count > self._max_bytes:
            raise zstandard.ZstdError("the frame is too large")
        if len(content := self.peek(start, count)) < count or len(self._buffer) < start:
            raise zstandard.ZstdError("the frame is cut short")
        return content

    def advance(self, count: int) -> None:
        del self._buffer[:count]
        self.offset += count

    def skip_to(self, marker: bytes) -> None:
        """Advance by at least one byte, to the next marker or the end of the stream."""
        self.advance(1)
        while (index := self._buffer.find(marker)) < 0:
            self.advance(max(len(self._buffer) - len(marker) + 1, 0))
            if not self.peek(len(self._buffer), 1):
                index = len(self._buffer)
                break
        self.advance(index)


def _frame_length(source: _PeekableStream) -> int:
    """Compute the next frame's length from its block headers (RFC 8878, section 3.1.1)."""
    header = source.peek(0, _MAX_FRAME_HEADER_BYTES)
    has_checksum = zstandard.get_frame_parameters(header).has_checksum
    length = zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        block_header = int.from_bytes(source.exactly(length, 3), "little")
        is_last = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        length += 3 + (1 if is_rle_block else block_header >> 3)
    return length + 4 * has_checksum


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise zstandard.ZstdError("the frame is too large")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
