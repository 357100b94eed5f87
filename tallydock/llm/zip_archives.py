"""Locate ZIP members from the central directory and local headers, using a few range reads and no extraction."""

import io
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from tallydock.llm.tasks import locate

STORED, DEFLATED = 0, 8

# The signature and struct layout of each ZIP record type. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<32xQQQ")
_CENTRAL_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_FIELD = 1
_IN_ZIP64_FIELD = 0xFFFFFFFF
_ENCRYPTED = 1
_UTF8_NAME = 1 << 11
_LONGEST_COMMENT = 0xFFFF

_READ_BYTES = 1 << 20


class InvalidArchiveError(ValueError):
    """Raised when an archive is truncated, corrupt or in a format that cannot be read in place."""


@dataclass(frozen=True)
class ZipMember:
    name: str
    method: int
    size: int
    stored_size: int
    header_offset: int


def _unpack_fields(
    record_format: tuple[bytes, struct.Struct], content: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record_format
    if not content.startswith(signature, offset) or len(content) < offset + layout.size:
        raise InvalidArchiveError(f"a ZIP record {signature!r} is missing or cut short")
    return layout.unpack_from(content, offset)


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those in the entry's ZIP64 extra field."""
    zip64_values = iter(())
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
        extra = extra[4 + length :]
    return [
        next(zip64_values, value) if value == _IN_ZIP64_FIELD else value
        for value in values
    ]


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._pending = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        pending = self._pending or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(pending))
        buffer[:size], self._pending = pending[:size], pending[size:]
        return size


class ZipArchive:
    """A random-access reader for a ZIP file on any filesystem accessible to executors."""

    def __init__(self, location: str):
        filesystem, path = locate(location)
        self._location = location
        self._file = filesystem.open_input_file(path)

    def __enter__(self) -> "ZipArchive":
        return self

    def __exit__(self, kind, error, traceback) -> None:
        self._file.close()
        if isinstance(error, InvalidArchiveError):
            error.add_note(f"in {self._location}")

    def read(self, offset: int, length: int) -> bytes:
        if not 0 <= offset <= offset + length <= self._file.size():
            raise InvalidArchiveError(
                f"{length} bytes at {offset} lie outside the file"
            )
        return self._file.read_at(length, offset)

    def _directory(self) -> tuple[int, int, int]:
        """Return the central directory's entry count, length and offset."""
        file_size = self._file.size()
        eocd_size = _EOCD[1].size
        locator_size = _ZIP64_EOCD_LOCATOR[1].size
        tail_size = min(file_size, locator_size + eocd_size + _LONGEST_COMMENT)
        tail = self.read(file_size - tail_size, tail_size)
        pos = max(tail_size - eocd_size + 1, 0)
        # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
        while (pos := tail.rfind(_EOCD[0], 0, pos + 3)) >= 0:
            disk_number, *directory_info, comment_length = _unpack_fields(
                _EOCD, tail, pos
            )
            if pos + eocd_size + comment_length != tail_size:
                continue
            if pos >= locator_size and tail.startswith(
                _ZIP64_EOCD_LOCATOR[0], pos - locator_size
            ):
                (offset,) = _unpack_fields(
                    _ZIP64_EOCD_LOCATOR, tail, pos - locator_size
                )
                return _unpack_fields(
                    _ZIP64_EOCD, self.read(offset, _ZIP64_EOCD[1].size)
                )
            if disk_number:
                raise InvalidArchiveError(
                    "archives split over several files are not supported"
                )
            return tuple(directory_info)
        raise InvalidArchiveError("there is no end of central directory")

    def members(self) -> dict[str, ZipMember]:
        count, length, offset = self._directory()
        directory = self.read(offset, length)
        pos = 0
        members = {}
        for _ in range(count):
            entry = _unpack_fields(_CENTRAL_DIRECTORY_ENTRY, directory, pos)
            (
                flags,
                method,
                stored_size,
                size,
                name_length,
                extra_length,
                comment_length,
                header_offset,
            ) = entry
            extra_pos = pos + _CENTRAL_DIRECTORY_ENTRY[1].size + name_length
            name = directory[extra_pos - name_length : extra_pos].decode(
                "utf-8" if flags & _UTF8_NAME else "cp437"
            )
            if flags & _ENCRYPTED:
                raise InvalidArchiveError(f"{name} is encrypted")
            extra = directory[extra_pos : extra_pos + extra_length]
            members[name] = ZipMember(
                name,
                method,
                *_apply_zip64_extra((size, stored_size, header_offset), extra),
            )
            pos = extra_pos + extra_length + comment_length
        return members

    def data_offset(self, member: ZipMember) -> int:
        """Return the offset of a member's data, which can only be determined from its local header."""
        size = _LOCAL_HEADER[1].size
        return (
            member.header_offset
            + size
            + sum(_unpack_fields(_LOCAL_HEADER, self.read(member.header_offset, size)))
        )

    def open(self, member: ZipMember) -> io.BufferedReader:
        """Open a stored or deflated member as a stream."""
        if member.method not in (STORED, DEFLATED):
            raise InvalidArchiveError(
                f"{member.name} has compression method {member.method}"
            )
        start = self.data_offset(member)
        end = start + member.stored_size
        chunks = (
            self.read(offset, min(_READ_BYTES, end - offset))
            for offset in range(start, end, _READ_BYTES)
        )
        if member.method == DEFLATED:
            chunks = map(zlib.decompressobj(-zlib.MAX_WBITS).decompress, chunks)
        return io.BufferedReader(_ChunkStream(chunks))
