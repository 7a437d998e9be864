"""Locate the members of a ZIP file with a few range reads, without extracting anything."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyarrow import NativeFile

# Signatures and layouts of the ZIP records; unused fields are skipped as padding.
_EOCD = (b"PK\x05\x06", struct.Struct("<4xH4xHIIH"))
_ZIP64_LOCATOR = (b"PK\x06\x07", struct.Struct("<8xQ4x"))
_ZIP64_EOCD = (b"PK\x06\x06", struct.Struct("<16xI12xQQQ"))
_CENTRAL_HEADER = (b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI"))
_LOCAL_HEADER = (b"PK\x03\x04", struct.Struct("<26xHH"))
_ZIP64_FIELD = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
STORED, DEFLATED = 0, 8

_READ_BYTES = 1 << 18


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or its format doesn't support range reads."""


@dataclass(frozen=True)
class Member:
    """A central directory entry."""

    name: str
    method: int
    checksum: int
    stored_size: int
    header_offset: int


def read_directory(file: NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory, resolving ZIP64 sizes and offsets."""
    n_entries, size, offset = _find_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(n_entries):
        fields = _unpack(_CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            crc,
            stored_size,
            raw_size,
            n_name,
            n_extra,
            n_comment,
            header_pos,
        ) = fields
        pos += _CENTRAL_HEADER[1].size
        name = directory[pos : pos + n_name].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ArchiveError(f"member {name} is encrypted")
        extra = directory[pos + n_name : pos + n_name + n_extra]
        _, stored_size, header_pos = _resolve_zip64_values(
            [raw_size, stored_size, header_pos], extra
        )
        yield Member(name, method, crc, stored_size, header_pos)
        pos += n_name + n_extra + n_comment


def data_offset(file: NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header may be longer than its central header."""
    size = _LOCAL_HEADER[1].size
    n_name, n_extra = _unpack(
        _LOCAL_HEADER, read_range(file, member.header_offset, size)
    )
    return member.header_offset + size + n_name + n_extra


def read_member(file: NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the content of a stored or deflated member in chunks, then verify its CRC-32."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"member {member.name} uses compression method {member.method}"
        )
    start = data_offset(file, member)
    end = start + member.stored_size
    chunks = (
        read_range(file, pos, min(_READ_BYTES, end - pos))
        for pos in range(start, end, _READ_BYTES)
    )
    checksum = 0
    for chunk in (
        chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)
    ):
        checksum = zlib.crc32(chunk, checksum)
        yield chunk
    if checksum != member.checksum:
        raise ArchiveError(f"member {member.name} fails its checksum")


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Incrementally decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def read_range(file: NativeFile, offset: int, size: int) -> bytes:
    """Read exactly `size` bytes at `offset`, raising `ArchiveError` on a short read."""
    content = file.read_at(size, offset)
    if len(content) != size:
        raise ArchiveError(f"the file ends before byte {offset + size}")
    return content


def _find_directory(file: NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    (signature, layout), locator_size = _EOCD, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The signature may also appear in the archive comment; the real record's comment ends at EOF.
    pos = tail.rfind(signature, 0, max(tail_size - layout.size + len(signature), 0))
    while (
        pos >= 0 and pos + layout.size + layout.unpack_from(tail, pos)[-1] != tail_size
    ):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ArchiveError("there is no end of central directory")
    disk, *directory, _ = layout.unpack_from(tail, pos)
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
        disk, *directory = _unpack(
            _ZIP64_EOCD, read_range(file, offset, _ZIP64_EOCD[1].size)
        )
    if disk:
        raise ArchiveError("the archive spans several files")
    return tuple(directory)


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit sentinel with the next 64-bit value from the ZIP64 extra field."""
    n_sentinels = values.count(_ZIP64_SENTINEL)
    while n_sentinels and len(extra) >= 4 + 8 * n_sentinels:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{n_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack(
    record: tuple[bytes, struct.Struct], content: bytes, pos: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not content.startswith(signature, pos) or len(content) < pos + layout.size:
        raise ArchiveError(f"expected a record with the signature {signature!r}")
    return layout.unpack_from(content, pos)
