"""Locate ZIP members with a few range reads by parsing the central directory, including ZIP64 extensions."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signatures and struct layouts of the ZIP records. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", "<4x6xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4x4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<4x28xQQQ"
_DIRECTORY_ENTRY = b"PK\x01\x02", "<4x4xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<4x22xHH"
_ZIP64_EXTRA = 0x0001
_IN_ZIP64_EXTRA = 0xFFFFFFFF
_ENCRYPTED = 0x0001
_MAX_COMMENT = 0xFFFF

_CHUNK_BYTES = 1 << 18


class ZipMember(NamedTuple):
    """Name, byte range and compression method of a ZIP member."""

    name: str
    offset: int
    length: int
    method: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield members in central directory order. Raise :class:`ValueError` if the file is corrupt or encrypted."""
    n_entries, length, offset = _find_directory(file)
    directory = memoryview(file.read_at(length, offset))
    pos = 0
    for _ in range(n_entries):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack(_DIRECTORY_ENTRY, directory[pos:])
        pos += _record_size(_DIRECTORY_ENTRY)
        name = str(directory[pos : pos + name_len], "utf-8", "replace")
        if flags & _ENCRYPTED:
            raise ValueError(f"The ZIP member {name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset],
            directory[pos + name_len : pos + name_len + extra_len],
        )
        pos += name_len + extra_len + comment_len
        # The name and extra field lengths in the local header may differ from those in the central directory.
        local_lengths = _unpack(
            _LOCAL_HEADER, file.read_at(_record_size(_LOCAL_HEADER), header_offset)
        )
        yield ZipMember(
            name,
            header_offset + _record_size(_LOCAL_HEADER) + sum(local_lengths),
            compressed_size,
            method,
        )


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the non-empty lines of a stored or deflated member, which may itself be gzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The ZIP member {member.name} has the unknown compression {member.method}"
        )
    stop = member.offset + member.length
    chunks = (
        file.read_at(min(_CHUNK_BYTES, stop - pos), pos)
        for pos in range(member.offset, stop, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from filter(None, lines)
    if partial_line:
        yield partial_line


def _record_size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _unpack(
    record_spec: tuple[bytes, str], data: bytes | memoryview
) -> tuple[int, ...]:
    signature, layout = record_spec
    if len(data) < _record_size(record_spec) or data[:4] != signature:
        raise ValueError(
            f"Damaged ZIP file: no record {signature!r} where one should be"
        )
    return struct.unpack_from(layout, data)


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, length and offset. A valid EOCD is followed only by its comment."""
    eocd_size = _record_size(_EOCD)
    locator_size = _record_size(_ZIP64_LOCATOR)
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail)
    while (pos := tail.rfind(_EOCD[0], 0, pos)) >= 0:
        if (
            len(tail) - pos >= eocd_size
            and (eocd := _unpack(_EOCD, tail[pos:]))[-1] == len(tail) - pos - eocd_size
        ):
            if pos < locator_size or not tail.startswith(
                _ZIP64_LOCATOR[0], pos - locator_size
            ):
                return eocd[:-1]
            (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail[pos - locator_size :])
            return _unpack(
                _ZIP64_EOCD, file.read_at(_record_size(_ZIP64_EOCD), zip64_eocd_offset)
            )
    raise ValueError("Not a ZIP file, or a truncated one: it has no end record")


def _apply_zip64_extra(fields: list[int], extra: memoryview) -> list[int]:
    """Replace fields that overflowed 32 bits with their 64-bit values, read in order from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{fields.count(_IN_ZIP64_EXTRA)}Q", extra, 4)
            )
            return [
                next(zip64_values) if field == _IN_ZIP64_EXTRA else field
                for field in fields
            ]
        extra = extra[4 + length :]
    return fields


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
