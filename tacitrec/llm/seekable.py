"""Support for the Zstandard seekable format: independent frames followed by a skippable frame listing their sizes.

Any Zstandard reader can stream these files; readers that parse the seek table also get random access to frames.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and binary layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SIZES_FORMAT = "<II"
_FOOTER_FORMAT = "<IBI"


def build_seek_table(frame_sizes: Sequence[tuple[int, int]]) -> bytes:
    """Build the seek table from each frame's compressed and decompressed size."""
    entries = b"".join(struct.pack(_SIZES_FORMAT, *sizes) for sizes in frame_sizes)
    body = entries + struct.pack(_FOOTER_FORMAT, len(frame_sizes), 0, _SEEKABLE_MAGIC)
    return struct.pack(_SIZES_FORMAT, _SKIPPABLE_MAGIC, len(body)) + body


class SeekableReader:
    """Reads individual frames from an open file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - struct.calcsize(_FOOTER_FORMAT)
        num_frames, flags, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(struct.calcsize(_FOOTER_FORMAT), footer_offset)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a Zstandard seek table")
        entry_format = _SIZES_FORMAT + ("I" if flags & _CHECKSUM_FLAG else "")
        entries_size = num_frames * struct.calcsize(entry_format)
        entries = struct.iter_unpack(
            entry_format, file.read_at(entries_size, footer_offset - entries_size)
        )
        self._starts = list(
            accumulate((compressed_size for compressed_size, *_ in entries), initial=0)
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        start, stop = self._starts[index : index + 2]
        return zstandard.decompress(self._file.read_at(stop - start, start))
