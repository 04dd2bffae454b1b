"""Length-delimited records in the TFRecord format.

A record consists of the payload length (8 bytes), a checksum of the length (4 bytes), the payload, and a
checksum of the payload (4 bytes). Integers are little-endian. Checksums are CRC-32C, masked so that they
stay reliable for data that itself contains checksums.
"""

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from feedcheck.llm.arrays import group_offsets

HEAD_BYTES, TAIL_BYTES = 12, 4

# The reflected Castagnoli polynomial and the TFRecord masking constant.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_LANE_POWER = 5
_LANE_BYTES = 4 << _LANE_POWER


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a record with its length and checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    return list(
        map(
            b"".join,
            zip(
                lengths,
                _masked_checksums(lengths),
                payloads,
                _masked_checksums(payloads),
            ),
        )
    )


def unframe_records(records: Sequence[bytes], locations: Sequence) -> list[bytes]:
    """Return each record's payload. Raises `CorruptRecordError` with the corrupt record's entry in `locations`."""
    payloads = [record[HEAD_BYTES:-TAIL_BYTES] for record in records]
    for record, expected, location in zip(records, frame_records(payloads), locations):
        if record != expected:
            raise CorruptRecordError(f"the record at {location} is damaged")
    return payloads


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A CRC is linear, and leading zeros have no effect when the register starts at 0. Messages can therefore
    be left-padded and split into equal-size lanes, whose CRCs are computed in one vectorized pass. Each
    lane's CRC is then advanced past the remaining lanes of its message, and the results are XORed.
    """
    if not messages:
        return np.zeros(0, np.uint32)
    prefix = _crc_init_prefix()
    lane_counts = [
        -(-(len(prefix) + len(message)) // _LANE_BYTES) for message in messages
    ]
    padded = b"".join(
        (prefix + message).rjust(count * _LANE_BYTES, b"\0")
        for message, count in zip(messages, lane_counts)
    )
    lane_offsets = group_offsets(lane_counts)
    crcs = np.zeros(lane_offsets[-1], np.uint32)
    for column in np.frombuffer(padded, "<u4").reshape(len(crcs), -1).T:
        crcs = _advance_crc(crcs ^ column, 0)
    remaining_lanes = (
        np.repeat(lane_offsets[1:], lane_counts) - np.arange(len(crcs)) - 1
    )
    for bit in range(int(remaining_lanes.max()).bit_length()):
        crcs = np.where(
            remaining_lanes >> bit & 1, _advance_crc(crcs, _LANE_POWER + bit), crcs
        )
    return ~np.bitwise_xor.reduceat(crcs, lane_offsets[:-1])


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    crcs = crc32c(messages)
    return (
        ((crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA))
        .astype("<u4")
        .view("V4")
        .tolist()
    )


def _advance_crc(registers: np.ndarray, power: int) -> np.ndarray:
    """Advance the CRC registers over `4 << power` zero bytes."""
    low_table, high_table = _crc_advance_tables(power)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _crc_advance_tables(power: int) -> np.ndarray:
    if power:
        return _advance_crc(_crc_advance_tables(power - 1), power - 1)
    registers = np.arange(1 << 16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers


@cache
def _crc_init_prefix() -> bytes:
    """Return the four bytes that take a register from 0 to the CRC-32C initial value of all ones."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return struct.pack("<I", register)
