"""Vectorized CRC-32 of byte strings, and of their concatenations without rereading the bytes.

CRCs are linear: the CRC of ``a + b`` is the CRC of ``a``, *shifted* by the length of ``b``, XOR the CRC
of ``b``. The shift is a fixed linear map for each length, so it takes one table lookup per byte of the CRC.
"""

import zlib
from functools import cache

import numpy as np

# Shifts are applied one base-64 digit of the length at a time, with one lookup table per digit value.
_DIGIT_BITS = 6
_RADIX = 1 << _DIGIT_BITS


def _apply_shift_tables(
    tables: np.ndarray, digits: np.ndarray | int, crcs: np.ndarray
) -> np.ndarray:
    row_offsets = digits * 1024
    shifted = np.zeros(np.broadcast(digits, crcs).shape, np.uint32)
    for byte_index in range(4):
        shifted ^= tables.ravel()[256 * byte_index :].take(
            row_offsets + (crcs >> 8 * byte_index & 0xFF)
        )
    return shifted


@cache
def _build_shift_tables(place: int) -> np.ndarray:
    """Build one table per digit that shifts each possible CRC byte by ``digit * _RADIX**place`` bytes."""
    identity = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    ).ravel()
    if place == 0:
        unit_shift = np.array(
            [
                zlib.crc32(b"\0", value) ^ zlib.crc32(b"\0")
                for value in identity.tolist()
            ],
            np.uint32,
        )
    else:
        unit_shift = _apply_shift_tables(
            _build_shift_tables(place - 1), 1, _build_shift_tables(place - 1)[-1]
        )
    tables = [identity]
    while len(tables) < _RADIX:
        tables.append(_apply_shift_tables(unit_shift, 0, tables[-1]))
    return np.stack(tables)


def _shift_crcs(crcs: np.ndarray, lengths: np.ndarray, place: int = 0) -> np.ndarray:
    shifted = _apply_shift_tables(
        _build_shift_tables(place), lengths & _RADIX - 1, crcs
    )
    if len(long_rows := np.flatnonzero(lengths >= _RADIX)):
        shifted[long_rows] = _shift_crcs(
            shifted[long_rows], lengths[long_rows] >> _DIGIT_BITS, place + 1
        )
    return shifted


def combine_crcs(
    left_crcs: np.ndarray | int, right_crcs: np.ndarray, right_lengths: np.ndarray
) -> np.ndarray:
    """Return the CRCs of concatenated strings, given the CRCs of both parts and the length of the right part."""
    return _shift_crcs(np.asarray(left_crcs, np.uint32), right_lengths) ^ right_crcs


@cache
def _build_byte_tables() -> np.ndarray:
    """Build a table of each byte's contribution to a short string's CRC, indexed by (trailing bytes, byte value)."""
    byte_crcs = np.array(
        [zlib.crc32(bytes([value])) for value in range(256)], np.uint32
    )
    return _apply_shift_tables(
        _build_shift_tables(0), np.arange(_RADIX)[:, None], byte_crcs
    )


def compute_crcs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC of each string in ``data``, as delimited by ``offsets``. All strings must be non-empty."""
    lengths = np.diff(offsets)
    table_indices = np.repeat(offsets[1:].astype(np.int32), lengths)
    table_indices -= np.arange(1, len(data) + 1, dtype=np.int32)
    np.minimum(table_indices, _RADIX - 1, out=table_indices)
    table_indices <<= 8
    table_indices |= data
    crcs = np.bitwise_xor.reduceat(
        _build_byte_tables().take(table_indices), offsets[:-1]
    )
    for row in np.flatnonzero(lengths > _RADIX).tolist():
        crcs[row] = zlib.crc32(data[offsets[row] : offsets[row + 1]])
    return crcs
