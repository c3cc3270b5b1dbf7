"""Bit-packed and Elias-Fano encoded integer sequences with vectorized lookups."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from termtide.llm.arrays import sliding_uint64_view

# A field must fit within the 64-bit word that starts at its first byte.
_MAX_WIDTH = 56
_HEADER_DTYPE = np.dtype([("size", "<i8"), ("width", "<i8"), ("low_bytes", "<i8")])


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value contiguously, followed by one 64-bit word of padding."""
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    return np.append(np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8))


def read_bits(packed: np.ndarray, width: int, positions: np.ndarray) -> np.ndarray:
    """Read the values at the given positions of a bit-packed sequence."""
    bit_offsets = positions * width
    return (
        sliding_uint64_view(packed).view("<i8")[bit_offsets >> 3] >> (bit_offsets & 7)
        & (1 << width) - 1
    )


class EliasFano:
    """A non-decreasing sequence of ``n`` integers below ``u``, stored in about ``2 + log2(u / n)`` bits each.

    The low bits of each value are bit-packed. The high bits select a bucket, and bucket sizes are unary encoded.
    The low bits are read in place; the select index over the unary part is built lazily.
    """

    def __init__(self, encoded: np.ndarray):
        self.size, self._width, low_bytes = (
            encoded[: _HEADER_DTYPE.itemsize].view(_HEADER_DTYPE)[0].tolist()
        )
        self._low, self._unary = np.split(
            encoded[_HEADER_DTYPE.itemsize :], [low_bytes]
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-decreasing sequence of non-negative integers as a byte array."""
        mean_gap = int(values.max(initial=0)) // max(1, len(values))
        width = min(_MAX_WIDTH, max(0, mean_gap.bit_length() - 1))
        set_bit_positions = (values >> width) + np.arange(len(values))
        unary = np.zeros(set_bit_positions.max(initial=0) + 2, bool)
        unary[set_bit_positions] = True
        packed_low = pack_bits(values, width)
        header = np.array([(len(values), width, len(packed_low))], _HEADER_DTYPE).view(
            np.uint8
        )
        return np.concatenate([header, packed_low, np.packbits(unary)])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._ones[positions] - positions << self._width | read_bits(
            self._low, self._width, positions
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or ``size`` if there is none."""
        buckets = targets >> self._width
        low_bits = targets & (1 << self._width) - 1
        positions, bucket_ends = (
            self._bucket_starts.take(buckets + offset, mode="clip") for offset in (0, 1)
        )
        active = np.flatnonzero(positions < bucket_ends)
        start = positions[active]
        stop = bucket_ends[active]
        low_bits = low_bits[active]
        while len(active):
            middle = start + stop >> 1
            too_small = read_bits(self._low, self._width, middle) < low_bits
            positions[active] = start = np.where(too_small, middle + 1, start)
            stop = np.where(too_small, stop, middle)
            remaining = np.flatnonzero(start < stop)
            active = active[remaining]
            start = start[remaining]
            stop = stop[remaining]
            low_bits = low_bits[remaining]
        return positions

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._unary).view(bool))

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = np.flatnonzero(np.unpackbits(~self._unary).view(bool))
        return np.append(0, zero_positions - np.arange(len(zero_positions)))
