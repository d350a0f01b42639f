"""Binary serialization of token sequences for record files.

Records use TFRecord framing, but with zlib's CRC-32. All numbers are little-endian::

    uint64 length | uint32 masked CRC of length | payload | uint32 masked CRC of payload
    payload:  int64 doc_id | bool has_id | uint8 bytes per id (2 or 4) | unsigned token ids
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<q?B")
# Standard CRC masking constant, as used by TFRecord.
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def pack_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    header = _HEAD.pack(doc_id or 0, doc_id is not None, width)
    payload = header + ids.astype(f"<u{width}").tobytes()
    length = _LENGTH.pack(len(payload))
    return (
        length
        + _compute_masked_checksum(length)
        + payload
        + _compute_masked_checksum(payload)
    )


def unpack_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Validate and deserialize exactly one record, returning its ``doc_id`` and token ids."""
    payload_start = _LENGTH.size + _CHECKSUM.size
    length = record[: _LENGTH.size]
    payload = record[payload_start : -_CHECKSUM.size]
    if record[_LENGTH.size : payload_start] != _compute_masked_checksum(length):
        raise CorruptRecordError("The length of a record is damaged.")
    if length != _LENGTH.pack(len(payload)):
        raise CorruptRecordError("A record isn't as long as it says.")
    if record[-_CHECKSUM.size :] != _compute_masked_checksum(payload):
        raise CorruptRecordError("The content of a record is damaged.")
    doc_id, has_id, width = _HEAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEAD.size
    )


def _compute_masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset because a plain CRC is weak on data containing CRCs."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)
