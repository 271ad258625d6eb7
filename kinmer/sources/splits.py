"""Read a byte range of a plain or gzipped text file, so that tasks can process a large file in parallel.

A plain file can be read from any offset, but gzip only from the start of a member. BGZF, the blocked gzip that
`bgzip` writes, marks each of its small members with a fixed header, so a task scans its range for the first such
header and decompresses from there. The tasks' start and stop offsets form the file's block index and must be
contiguous: a false header match inside another block shows up as a gap. Other gzip files are read by a single split.
"""

import io
import re
import zlib
from collections.abc import Iterator

from kinmer.workspace import arrow_storage

GZIP_MAGIC = b"\x1f\x8b"
# A deflated gzip member whose only extra field is `BC`, the block's size (SAM specification, section 4.1).
BGZF_HEADER = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00", re.DOTALL)
BGZF_HEADER_BYTES = 16
PIECE_BYTES = 1 << 16
BUFFER_BYTES = 1 << 22


class Split:
    """A byte range of a file, from `start` to `end`. An `end` of None means the end of the file.

    For a gzipped file, reading sets `first_block` to the offset where decompression started, if any, and `next_block`
    to the offset of the first block that belongs to a later split.
    """

    def __init__(self, path: str, start: int, end: int | None):
        self.path = path
        self.start = start
        self.end = float("inf") if end is None else end
        self.first_block = self.next_block = None

    def pieces(self) -> Iterator[tuple[bytes, bool]]:
        """Yield non-empty byte strings from this split onward, each with a flag for whether it is within the split.

        Raises EOFError for truncated gzip data and zlib.error for corrupt gzip data.
        """
        fs, fs_path = arrow_storage(self.path)
        with fs.open_input_file(fs_path) as raw_file:
            header = raw_file.read(BGZF_HEADER_BYTES)
            file = io.BufferedReader(raw_file, min(BUFFER_BYTES, raw_file.size() + 1))
            if not header.startswith(GZIP_MAGIC):
                yield from self._copy(file)
            elif BGZF_HEADER.match(header):
                self.first_block = self._find_block(file)
                if self.first_block is not None:
                    yield from self._unpack(file, self.first_block, self.end)
            elif self.start == 0:
                self.first_block = 0
                yield from self._unpack(file, 0, float("inf"))

    def _copy(self, file: io.BufferedReader) -> Iterator[tuple[bytes, bool]]:
        file.seek(position := self.start)
        while data := file.read(
            min(PIECE_BYTES, self.end - position)
            if position < self.end
            else PIECE_BYTES
        ):
            yield data, position < self.end
            position += len(data)

    def _find_block(self, file: io.BufferedReader) -> int | None:
        """Return the offset of the first BGZF header that starts in this split, or None if there is none."""
        position = self.start
        while position < self.end:
            file.seek(position)
            buffer = file.read(PIECE_BYTES + BGZF_HEADER_BYTES)
            if match := BGZF_HEADER.search(buffer):
                return (
                    position + match.start()
                    if position + match.start() < self.end
                    else None
                )
            if len(buffer) <= BGZF_HEADER_BYTES:
                return None
            position += PIECE_BYTES
        return None

    def _unpack(
        self, file: io.BufferedReader, position: int, end: float
    ) -> Iterator[tuple[bytes, bool]]:
        """Decompress consecutive gzip members, verifying each checksum and skipping zero padding between members."""
        file.seek(position)
        compressed = b""
        while True:
            while len(compressed := compressed.lstrip(b"\0")) < BGZF_HEADER_BYTES and (
                data := file.read(PIECE_BYTES)
            ):
                compressed += data
            if not compressed:
                return
            offset = file.tell() - len(compressed)
            if (
                self.next_block is None
                and offset >= end
                and BGZF_HEADER.match(compressed)
            ):
                self.next_block = offset

            decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
            while not decompressor.eof:
                compressed = compressed or file.read(PIECE_BYTES)
                decompressed = decompressor.decompress(compressed, 16 * PIECE_BYTES)
                if not (decompressed or compressed or decompressor.eof):
                    raise EOFError("the gzip data breaks off")
                compressed = (
                    decompressor.unused_data
                    if decompressor.eof
                    else decompressor.unconsumed_tail
                )
                if decompressed:
                    yield decompressed, self.next_block is None
