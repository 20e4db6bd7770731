"""Reader for multi-member gzip streams, as used in web archives, that allows resuming after a corrupt member."""

import io
import re
import zlib

MEMBER_START = re.compile(rb"\x1f\x8b\x08")

_PADDING = re.compile(rb"\x00*")
_CHUNK_BYTES = 1 << 14


class GzipMembers(io.RawIOBase):
    """Decompressed stream of all members from ``start``. Reading a corrupt or truncated one raises ``zlib.error``."""

    def __init__(self, archive: memoryview, start: int):
        self.archive = archive
        self._begin_member(start)

    def _begin_member(self, start: int) -> None:
        self.member_start = self.position = _PADDING.match(self.archive, start).end()
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and self.member_start < len(self.archive):
            chunk = self.archive[self.position : self.position + _CHUNK_BYTES]
            decompressed = self.inflater.decompress(chunk, len(buffer))
            if self.inflater.eof:
                self._begin_member(
                    self.position + len(chunk) - len(self.inflater.unused_data)
                )
            elif chunk or decompressed:
                self.position += len(chunk) - len(self.inflater.unconsumed_tail)
            else:
                raise zlib.error("the last member is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
