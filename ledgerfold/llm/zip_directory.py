"""List ZIP archive members from the central directory using ranged reads (PKWARE APPNOTE, section 4.3)."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def read(self, data: bytes, offset: int = 0) -> tuple:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(
                f"a record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self.layout, data, offset)[1:]


# ZIP record signatures and struct layouts. Unused fields are skipped as padding.
_END = _RecordFormat(b"PK\x05\x06", "<4s6xHIIH")
_LOCATOR64 = _RecordFormat(b"PK\x06\x07", "<4s4xQ4x")
_END64 = _RecordFormat(b"PK\x06\x06", "<4s28xQQQ")
_CENTRAL = _RecordFormat(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
_LOCAL = _RecordFormat(b"PK\x03\x04", "<4s22xHH")
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT = 0xFFFF


class Member(NamedTuple):
    """A ZIP entry: compression ``method``, data offset ``start``, compressed ``length`` and uncompressed ``size``."""

    name: str
    method: int
    start: int
    length: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP or ZIP64 archive. Raise ValueError if it is corrupt or encrypted."""
    member_count, length, directory_offset = _locate_directory(file)
    directory = file.read_at(length, directory_offset)
    offset = 0
    for _ in range(member_count):
        flags, method, length, size, *field_lengths, header_offset = _CENTRAL.read(
            directory, offset
        )
        name_offset = offset + _CENTRAL.size
        extra_offset = name_offset + field_lengths[0]
        offset = name_offset + sum(field_lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the member {name} is encrypted")
        size, length, header_offset = _apply_zip64_extra(
            [size, length, header_offset],
            directory[extra_offset : extra_offset + field_lengths[1]],
        )
        # The local header repeats the name, but its extra field length may differ from the central directory's.
        local_field_lengths = _LOCAL.read(file.read_at(_LOCAL.size, header_offset))
        yield Member(
            name,
            method,
            header_offset + _LOCAL.size + sum(local_field_lengths),
            length,
            size,
        )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the member count, length and offset of the central directory."""
    tail_size = min(file.size(), _LOCATOR64.size + _END.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, so find the record whose comment ends exactly at EOF.
    offset = tail.rfind(
        _END.signature, 0, max(len(tail) - _END.size + len(_END.signature), 0)
    )
    while offset >= 0 and offset + _END.size + _END.read(tail, offset)[-1] != len(tail):
        offset = tail.rfind(_END.signature, 0, offset)
    if offset < 0:
        raise ValueError("there is no end of a central directory")
    locator_offset = offset - _LOCATOR64.size
    if locator_offset >= 0 and tail.startswith(_LOCATOR64.signature, locator_offset):
        return _END64.read(
            file.read_at(_END64.size, *_LOCATOR64.read(tail, locator_offset))
        )
    return _END.read(tail, offset)[:3]


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_IN_ZIP64_EXTRA)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        extra = extra[4 + length :]
    return values
