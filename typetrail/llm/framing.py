"""Length-delimited records with masked checksums, as in the TFRecord format.

The record layout is ``length (8 bytes), length checksum (4), payload, payload checksum (4)``, all little-endian.
Each checksum is a CRC-32C, masked (rotated and offset) so that it stays reliable for data with embedded checksums.
"""

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from typetrail.llm.arrays import lengths_to_offsets

# The reflected Castagnoli polynomial, and the offset added when masking a CRC.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_OFFSET = np.uint32(0xA282EAD8)
_LANE_BYTES = 64


class CorruptRecord(ValueError):
    """Raised when a record fails length or checksum validation."""


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a record with a length prefix and checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    checksums = zip(masked_crc32c(lengths).tolist(), masked_crc32c(payloads).tolist())
    return [
        b"".join(
            [
                length,
                struct.pack("<I", length_crc),
                payload,
                struct.pack("<I", payload_crc),
            ]
        )
        for length, payload, (length_crc, payload_crc) in zip(
            lengths, payloads, checksums
        )
    ]


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Validate the length and both checksums of each record, and return the payloads."""
    payloads = [record[12:-4] for record in records]
    if frame_records(payloads) != list(records):
        raise CorruptRecord("A record does not match its length or its checksums.")
    return payloads


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the masked CRC-32C of each message."""
    crc = crc32c(messages)
    return ((crc >> 15) | (crc << 17)) + _MASK_OFFSET


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A CRC is linear, so messages are split into short lanes for vectorized processing. Each lane's CRC is then advanced
    by the number of bytes that follow it, and the results are XORed. Leading zero padding does not affect the result.
    """
    lengths = np.array([len(message) for message in messages], np.int64)
    padded = b"".join(
        bytes(_LANE_BYTES - len(message) % _LANE_BYTES) + message
        for message in messages
    )
    lanes = np.frombuffer(padded, "<u4").reshape(-1, _LANE_BYTES // 4)
    states = np.zeros(len(lanes), np.uint32)
    for word in lanes.T:
        states = _advance_crc_pow2(states ^ word, 2)
    offsets = lengths_to_offsets(lengths // _LANE_BYTES + 1)
    remaining_lanes = (
        np.repeat(offsets[1:], np.diff(offsets)) - 1 - np.arange(len(lanes))
    )
    raw_crcs = np.bitwise_xor.reduceat(
        _advance_crc_by_zeros(states, remaining_lanes * _LANE_BYTES), offsets[:-1]
    )
    return ~(
        raw_crcs
        ^ _advance_crc_by_zeros(np.full(len(lengths), 0xFFFFFFFF, np.uint32), lengths)
    )


def _advance_crc_by_zeros(states: np.ndarray, n_zero_bytes: np.ndarray) -> np.ndarray:
    for power in range(int(n_zero_bytes.max(initial=0)).bit_length()):
        indices = np.flatnonzero(n_zero_bytes & (1 << power))
        states[indices] = _advance_crc_pow2(states[indices], power)
    return states


def _advance_crc_pow2(states: np.ndarray, power: int) -> np.ndarray:
    """Return the CRC states advanced by ``2**power`` zero bytes."""
    low_table, high_table = _build_crc_advance_table(power)
    return low_table.take(states & 0xFFFF) ^ high_table.take(states >> 16)


@cache
def _build_crc_advance_table(power: int) -> np.ndarray:
    if power:
        return _advance_crc_pow2(_build_crc_advance_table(power - 1), power - 1)
    half_words = np.arange(2**16, dtype=np.uint32)
    states = np.stack([half_words, half_words << 16])
    for _ in range(8):
        states = (states >> 1) ^ (states & 1) * _POLYNOMIAL
    return states
