"""Elias-Fano coding of a non-decreasing sequence of integers.

Of n values up to u, each keeps its lowest log2(u / n) bits as they are; the rest is stored
in unary in a bit string with one set bit per value. That takes at most 2 + log2(u / n)
bits a value, and value i is found from the place of the i-th set bit.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QQB")


def encode(values: np.ndarray) -> bytes:
    values = np.asarray(values, np.uint64)
    n, top = len(values), int(values[-1]) if len(values) else 0
    width = max(0, (top // n).bit_length() - 1) if n else 0
    ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
    upper = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    upper[ones] = 1
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    return (_HEAD.pack(n, len(upper), width) + np.packbits(upper, bitorder="little").tobytes()
            + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes())


class EliasFano:
    """Reads values out of an encoded sequence; only set-bit counts per block are derived."""

    BLOCK = 64  # bytes of the upper part between two counts

    def __init__(self, data: bytes | memoryview):
        self.n, self.upper_bits, self.width = _HEAD.unpack_from(data)
        end = _HEAD.size + -(-self.upper_bits // 8)
        self.size = end + -(-self.n * self.width // 8)
        self.upper = np.frombuffer(data, np.uint8, end - _HEAD.size, _HEAD.size)
        self.low = np.frombuffer(data, np.uint8, self.size - end, end)
        counts = np.add.reduceat(np.bitwise_count(self.upper), np.arange(0, len(self.upper), self.BLOCK),
                                 dtype=np.int64) if len(self.upper) else np.zeros(0, np.int64)
        self.before = np.concatenate([[0], np.cumsum(counts)])

    def __getitem__(self, i: int) -> int:
        """Value ``i``: selects the i-th set bit of the upper part and adds the low bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.upper[block * self.BLOCK:(block + 1) * self.BLOCK], bitorder="little")
        place = block * self.BLOCK * 8 + int(np.flatnonzero(bits)[i - self.before[block]])
        first = i * self.width
        raw = int.from_bytes(self.low[first // 8:(first + self.width + 7) // 8].tobytes(), "little")
        return (place - i << self.width) + (raw >> first % 8 & (1 << self.width) - 1)

    def all(self) -> np.ndarray:
        """Every value, in order."""
        ones = np.flatnonzero(np.unpackbits(self.upper, count=self.upper_bits, bitorder="little"))
        bits = np.unpackbits(self.low, count=self.n * self.width, bitorder="little")
        low = bits.reshape(self.n, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))
        return (ones - np.arange(self.n) << self.width) + low
